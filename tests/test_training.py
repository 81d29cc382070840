"""Training tests on a tiny network: results must not depend on partitioning or interruptions."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import array_repeat, col, expr, lit, when

from glyphmill.network import Conv2D, Dense, Flatten, MaxPool, Network, Topology
from glyphmill.training import (
    Averaged,
    FullBatch,
    LargeBatches,
    Recipe,
    StateStore,
    Synchronous,
    TrainingState,
    exchange,
    fit,
    fit_classifier,
    schedules,
    shares,
)
from glyphmill.training.estimator import NetworkClassifier
from glyphmill.training.trainer import train_sync_rounds
from tests.support import assert_same_table

TOPOLOGY = Topology(
    (6, 6, 1),
    (
        Conv2D(3, (3, 3), "relu"),
        MaxPool(),
        Flatten(),
        Dense(8, "relu"),
        Dense(3, "softmax"),
    ),
)
INITIAL_NETWORK = Network.random(TOPOLOGY, seed=1)
N_ROWS = 70
Y = np.random.default_rng(1).integers(0, 3, N_ROWS)
# Random noise plus a bright horizontal bar whose vertical position encodes the class.
X = np.random.default_rng(2).random((N_ROWS, 36)) + 4 * (
    np.arange(36) // 12 == Y[:, None]
)


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory):
    rows = [
        (1000 * i - 9000, X[i].tolist(), int(Y[i])) for i in reversed(range(N_ROWS))
    ]
    path = str(tmp_path_factory.mktemp("bars") / "examples")
    spark.createDataFrame(
        rows, "image_id long, data array<double>, label int"
    ).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def make_float64_recipe(schedule, epochs=1):
    return Recipe(schedule, epochs, precision="float64")


def assert_weights(state, expected):
    np.testing.assert_allclose(
        state.network.weights,
        np.concatenate([w.ravel() for w in expected.w]),
        atol=1e-11,
    )


def test_empty_batches_skip_optimizer_step(spark, examples):
    state = fit(
        examples.where("image_id < -6000"),
        INITIAL_NETWORK,
        make_float64_recipe(LargeBatches(8)),
    )
    steps_df = state.history(spark, ("step", "interval")).select(
        "step", "interval", "n"
    )
    assert sorted(steps_df.collect()) == [(1, 0, 1), (2, 2, 1), (3, 5, 1)]


def test_each_segment_is_written_by_separate_task(spark, examples, monkeypatch):
    monkeypatch.setattr(shares, "CACHED_ROWS_PER_WORKER", 8)
    with Averaged(workers=2, average_every=None).deal(examples, TOPOLOGY):
        files = list(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("segments-*/*/*/part-*")
        )
    assert len(files) == len({file.name.split("-")[1] for file in files}) == 10


@pytest.mark.parametrize("workers", [1, 3])
def test_large_shards_collect_one_model_per_epoch(
    spark, examples, monkeypatch, fetched_pieces, workers
):
    recipe = Recipe(Averaged(4, workers=workers, average_every=24 // workers), epochs=2)
    cached = fit(examples, INITIAL_NETWORK, recipe)
    fetched_pieces.clear()
    monkeypatch.setattr(shares, "CACHED_ROWS_PER_WORKER", 16)
    spilled = fit(examples, INITIAL_NETWORK, recipe)
    assert sum("model" in chunks["name"].to_pylist() for chunks in fetched_pieces) == 2
    assert np.array_equal(spilled.network.weights, cached.network.weights)
    assert np.array_equal(spilled.moments, cached.moments) and np.array_equal(
        spilled.reports(), cached.reports()
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("exchange-*"))


def test_mid_epoch_stop_returns_and_checkpoints_spilled_model(
    spark, examples, out, monkeypatch
):
    recipe = Recipe(Averaged(4, workers=2, average_every=8))
    cached = fit(examples, INITIAL_NETWORK, recipe, max_exchanges=2)
    monkeypatch.setattr(shares, "CACHED_ROWS_PER_WORKER", 16)
    fit(examples, INITIAL_NETWORK, recipe, StateStore(spark, out), max_exchanges=2)
    for stopped in (
        fit(examples, INITIAL_NETWORK, recipe, max_exchanges=2),
        StateStore(spark, out).load(),
    ):
        assert np.array_equal(stopped.network.weights, cached.network.weights)
        assert np.array_equal(stopped.moments, cached.moments)


def test_training_fails_fast_when_spilled_model_diverges(spark, examples, monkeypatch):
    monkeypatch.setattr(shares, "CACHED_ROWS_PER_WORKER", 16)
    overflow_df = examples.withColumn("data", array_repeat(lit(1e300), 36))
    with pytest.raises(FloatingPointError, match="by step 2;"):
        fit(
            overflow_df,
            INITIAL_NETWORK,
            Recipe(Averaged(4, workers=2, average_every=8)),
        )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("exchange-*"))


def test_task_retries_do_not_change_results(examples, monkeypatch, tmp_path):
    recipe = Recipe(Averaged(4, workers=3), epochs=2)
    original_adam_step = schedules.adam_step
    baseline = fit(examples, INITIAL_NETWORK, recipe)

    def flaky_adam_step(weights, moments, gradient, step, learning_rate):
        original_adam_step(weights, moments, gradient, step, learning_rate)
        task = TaskContext.get()
        if step % 3 == 0 and task.partitionId() == 1 and task.attemptNumber() == 0:
            (tmp_path / f"died-{step}").touch()
            raise OSError("worker lost for the test")

    monkeypatch.setattr(schedules, "adam_step", flaky_adam_step)
    retried = fit(examples, INITIAL_NETWORK, recipe)
    assert len(list(tmp_path.glob("died-*"))) == 2
    assert np.array_equal(retried.network.weights, baseline.network.weights)
    assert np.array_equal(retried.reports(), baseline.reports())


def simulate_executor_loss(spark):
    """Drop all cached blocks and unregister all shuffle outputs, as if every executor had been replaced."""
    spark_env = spark.sparkContext._jsc.sc().env()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "schedule", [Averaged(4, workers=3, average_every=12), FullBatch()]
)
def test_executor_loss_between_sync_rounds_does_not_change_weights(
    spark, examples, schedule
):
    recipe = Recipe(schedule, epochs=2)
    state = TrainingState.start(INITIAL_NETWORK, "float32")
    with schedule.deal(examples, TOPOLOGY) as shards:
        for _ in train_sync_rounds(state, shards, recipe):
            simulate_executor_loss(spark)
    assert np.array_equal(
        state.network.weights, fit(examples, INITIAL_NETWORK, recipe).network.weights
    )


@pytest.mark.parametrize("stop_after", [1, 2, 3])
def test_resumed_training_exactly_matches_uninterrupted_run(
    spark, examples, out, stop_after
):
    recipe = Recipe(Averaged(8, workers=3, average_every=16), epochs=2)
    fit(
        examples,
        INITIAL_NETWORK,
        recipe,
        StateStore(spark, out, every_seconds=3600),
        max_exchanges=stop_after,
    )
    # Simulate a partially written checkpoint.
    (Path(out) / "version=1").mkdir()
    (Path(out) / "version=1" / "part-0.parquet").write_text("cut short")
    resumed = fit(examples, INITIAL_NETWORK, recipe, StateStore(spark, out))
    baseline = fit(examples, INITIAL_NETWORK, recipe)
    assert np.array_equal(resumed.network.weights, baseline.network.weights)
    assert (
        np.array_equal(resumed.moments, baseline.moments)
        and resumed.step == baseline.step
    )
    assert_same_table(
        *(
            state.history(spark, ("epoch", "worker")).toArrow()
            for state in (resumed, baseline)
        )
    )


def test_resume_rejects_changed_settings_or_examples(spark, examples, out):
    recipe = make_float64_recipe(LargeBatches(2))
    fit(examples, INITIAL_NETWORK, recipe, StateStore(spark, out), max_exchanges=1)
    with pytest.raises(ValueError, match="settings"):
        fit(
            examples,
            INITIAL_NETWORK,
            replace(recipe, learning_rate=0.1),
            StateStore(spark, out),
        )
    with pytest.raises(ValueError, match="70 examples"):
        fit(
            examples.where("image_id > 0"),
            INITIAL_NETWORK,
            recipe,
            StateStore(spark, out),
        )


@pytest.mark.parametrize(
    ("column", "value"),
    [("label", "3"), ("label", "null"), ("data", "null"), ("data", "array(1d)")],
)
def test_invalid_example_raises_instead_of_being_skipped(examples, column, value):
    invalid_df = examples.withColumn(
        column, when(col("image_id") == 0, expr(value)).otherwise(col(column))
    )
    with pytest.raises(PythonException, match="every training"):
        fit(invalid_df, INITIAL_NETWORK, make_float64_recipe(FullBatch()))


def test_worker_count_ignores_row_count_and_spilling_preserves_weights(
    spark, examples, monkeypatch
):
    recipe = Recipe(Averaged(2), epochs=2)
    subset_state, full_state = (
        fit(df, INITIAL_NETWORK, recipe)
        for df in (examples.where("image_id < 0"), examples)
    )
    assert (
        subset_state.layout.workers
        == full_state.layout.workers
        == max(2, spark.sparkContext.defaultParallelism)
    )
    monkeypatch.setattr(shares, "CACHED_ROWS_PER_WORKER", 3)
    assert np.array_equal(
        fit(examples, INITIAL_NETWORK, recipe).network.weights,
        full_state.network.weights,
    )


def test_long_history_spills_in_chunks_and_survives_restart(
    spark, examples, out, monkeypatch
):
    recipe = make_float64_recipe(Synchronous(10))
    in_memory = fit(examples, INITIAL_NETWORK, recipe)
    monkeypatch.setattr("glyphmill.training.state.MAX_HELD_TALLIES", 3)
    fit(
        examples,
        INITIAL_NETWORK,
        recipe,
        StateStore(spark, out, every_seconds=3600),
        max_exchanges=4,
    )
    spilled = fit(
        examples, INITIAL_NETWORK, recipe, StateStore(spark, out, every_seconds=3600)
    )
    assert (spilled.n_pieces, len(spilled.tallies), spilled.loss_sum) == (
        2,
        1,
        in_memory.loss_sum,
    )
    assert_same_table(
        *(state.history(spark, ("step",)).toArrow() for state in (spilled, in_memory))
    )


def test_float32_overflow_suggests_float64_and_trains_with_it(spark):
    data = array_repeat(lit(3e38).cast("float"), 784)
    overflow_df = spark.range(2).select(
        col("id").alias("image_id"), data.alias("data"), lit(1).alias("label")
    )
    with pytest.raises(FloatingPointError, match="precision='float64'"):
        fit_classifier(overflow_df, epochs=1, workers=2)
    assert (
        fit_classifier(overflow_df, epochs=1, workers=2, precision="float64").n_trained
        == 2
    )


def test_estimator_trains_in_pipeline_and_supports_persistence(examples, out):
    renamed_df = examples.toDF("key", "pixels", "digit")
    classifier = NetworkClassifier(
        topology=TOPOLOGY.to_json(),
        keyCol="key",
        featuresCol="pixels",
        labelCol="digit",
        epochs=4,
        batchSize=4,
    )
    classifier.set(classifier.workers, 2)
    Pipeline(stages=[classifier]).save(f"{out}/unfitted")
    pipeline = Pipeline.load(f"{out}/unfitted")
    pipeline_model = pipeline.fit(
        renamed_df, {pipeline.getStages()[0].learningRate: 0.02}
    )
    pipeline_model.save(f"{out}/fitted")
    scored_df = PipelineModel.load(f"{out}/fitted").transform(renamed_df)
    assert (
        MulticlassClassificationEvaluator(
            labelCol="digit", metricName="accuracy"
        ).evaluate(scored_df)
        > 0.95
    )
    assert_same_table(
        scored_df.toArrow(), pipeline_model.transform(renamed_df).toArrow()
    )


def test_same_seed_gives_the_same_classifier(examples):
    first, second = (
        fit_classifier(df, TOPOLOGY, epochs=2, seed=7)
        for df in (examples, examples.repartition(5))
    )
    assert np.array_equal(first.network.weights, second.network.weights)
