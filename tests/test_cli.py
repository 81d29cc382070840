import subprocess
import sys
from pathlib import Path

import pytest

import glyphmill
from glyphmill import cli
from tests.support import read_arrow


@pytest.fixture
def run(spark, small_dir, out):
    def run_command(command):
        delivery_args = f"--scans {small_dir}/raw_images.parquet --labels {small_dir}/raw_labels.parquet"
        args = cli.parse_args(
            command.format(data=small_dir, out=out, delivery=delivery_args).split()
        )
        result = args.run(spark, args)
        return None if result is None else result.collect()

    return run_command


def test_saved_model_can_be_evaluated_without_retraining(run):
    (trained,) = run(
        "train-and-test {delivery} --output {out}/full --epochs 2 --workers 3 --seed 5"
    )
    (reloaded,) = run("test {delivery} --model {out}/full/model --output {out}/again")
    assert (reloaded.n_images, reloaded.n_correct) == (trained.n, trained.n_correct)


def test_training_resumes_from_saved_state(run):
    command = "train {delivery} --output {out} --start-from {data} --model-name digits_slim --state {out}/state --epochs "
    initial = run(command + "1")
    resumed = run(command + "2")
    assert [row.epoch for row in resumed] == [1, 2] and resumed[0] == initial[0]


def test_ingest_and_merge(run, spark, small_dir, out):
    rejected = dict(run("ingest {delivery} --output {out}/delivery"))
    table_args = "--table {out}/table --create-from {data}/examples.parquet"
    merged = dict(run("merge {delivery} --quarantine {out}/rejected " + table_args))
    assert merged["kept"] + merged["updated"] == len(read_arrow(small_dir, "examples"))
    assert rejected and rejected == dict(
        spark.read.parquet(f"{out}/rejected").groupBy("reason").count().collect()
    )


def test_adding_keys_does_not_change_scores(run):
    model_args = "--model {data} --model-name digits_slim --output {out}/predictions"
    run("add-keys --images {data}/keyless_images.parquet --output {out}/keyed")
    keyless_result = run("score --images {data}/keyless_images.parquet " + model_args)
    assert (
        keyless_result == run("score --images {out}/keyed " + model_args)
        and keyless_result[0].accuracy_pct > 80
    )


def test_score_days(run):
    command = "score-days --scans {data}/raw_images.parquet --model {data} --model-name digits_slim --output {out}"
    first_result = dict(run(command + " --before 2025-04-01"))
    second_result = dict(run(command))
    assert second_result[1] == first_result[1] and second_result[2] > 0
    assert dict(run(command + " --closed")) == {**second_result, 3: 1}


def test_evaluate_command_matches_query(run, spark, out):
    run("query evaluate_predictions --data {data} --save {out}")
    paths = "--predictions {data}/past_predictions.parquet --labels {data}/raw_labels.parquet"
    assert set(run("evaluate --runs {data}/scoring_runs.parquet " + paths)) == set(
        spark.read.parquet(out).collect()
    )


def test_query_parameters_can_be_set(run):
    (estimate,) = run(
        "query estimate_accuracy --data {data} --set model=digits_slim --set sample_size=20"
    )
    assert estimate.n_sampled == 20


@pytest.mark.parametrize(
    "command",
    [
        "ingest {delivery} --output {out}",
        "add-keys --images {data}/keyless_images.parquet --output {out}",
        "score --images {data}/examples.parquet --model {data} --model-name digits_linear --output {out}",
        "query write_examples --data {data} --work {out}",
    ],
)
def test_preserves_unrelated_files_in_output_directory(run, out, command):
    Path(out).mkdir()
    Path(out, "notes.txt").write_text("keep")
    run(command)
    assert Path(out, "notes.txt").read_text() == "keep"


def test_rerunning_drained_stream_is_idempotent(run):
    first = run(
        "stream training_progress --data {data} --output {out} --files-per-batch 1"
    )
    assert first and set(first) == set(
        run("stream training_progress --data {data} --output {out}")
    )


def test_executors_do_not_need_package_installed(small_dir, tmp_path):
    root = str(Path(glyphmill.__file__).parents[1])
    script = f"import sys; sys.path.insert(0, {root!r}); from glyphmill.cli import main; main()"
    args = ["--master", "local[2]", "query", "vector_accuracy", "--data", small_dir]
    result = subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == 0 and b"|500|       54|        10.8|" in result.stdout
