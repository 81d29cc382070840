"""Storage tests: writes round-trip, and partial writes are never visible to readers."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from glyphmill.network import Network
from glyphmill.plans import models
from glyphmill.sources import folders, images
from glyphmill.sources.models import (
    IncompleteModelError,
    ModelFolder,
    load_model,
    save_model,
    tensor_table,
)
from glyphmill.sources.versions import KeyedTable
from tests.support import assert_rows, get_file_mtimes

CORRUPT_MODEL_FAULTS = {
    "trial_a": "wrong_tensors",
    "trial_b": "wrong_shape",
    "trial_d": "not_finite",
    "trial_e": "wrong_length",
    "trial_f": "no_topology",
    "not_json": "no_topology",
    "no_layers": "no_topology",
    "unknown_layer": "no_topology",
    "unknown_activation": "no_topology",
    "kernel_too_large": "no_topology",
    "no_tensors": "wrong_tensors",
    "extra_tensor": "wrong_tensors",
    "null_weight": "not_finite",
    "null_in_shape": "wrong_shape",
}


def test_failed_save_preserves_previous_model(spark, small_dir, out, monkeypatch):
    first, second = (
        load_model(spark, small_dir, name) for name in ("vectors_small", "digits_slim")
    )
    folder = ModelFolder(spark, out)
    folder.save(first)
    failing_shape = when(col("tensor_no") < 5, col("shape")).otherwise(
        raise_error("lost")
    )
    failing_df = (
        tensor_table(spark, second).repartition(2).withColumn("shape", failing_shape)
    )
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr("glyphmill.sources.models.tensor_table", lambda *_: failing_df)
        folder.save(second)
    assert np.array_equal(load_model(spark, out).weights, first.weights)

    original_mtimes = get_file_mtimes(f"{out}/version=0")
    save_model(spark, second, out)
    assert np.array_equal(load_model(spark, out).weights, second.weights)
    assert get_file_mtimes(f"{out}/version=0") == original_mtimes
    assert np.array_equal(load_model(spark, f"{out}/version=0").weights, first.weights)


def test_invalid_model_does_not_replace_valid_model(spark, small_dir, out):
    valid_model = load_model(spark, small_dir, "vectors_small")
    save_model(spark, valid_model, out)
    with pytest.raises(IncompleteModelError):
        save_model(
            spark, Network(valid_model.topology, valid_model.weights * np.nan), out
        )
    assert np.array_equal(load_model(spark, out).weights, valid_model.weights)


def test_image_table_preserves_shape_metadata_and_prunes_partitions(
    spark, out, tmp_path
):
    rows = [(1, [1.0] * 4, 0, "train"), (2, [2.0] * 4, 1, "test"), (3, None, None, "")]
    examples = spark.createDataFrame(
        rows, "image_id long, data array<double>, label int, split string"
    )
    images.write_examples(examples, out, (2, 2, 1))
    assert images.read_examples(spark, out).schema["data"].metadata["shape"] == [
        2,
        2,
        1,
    ]
    with pytest.raises(ValueError, match="shape"):
        images.read_examples(spark, out, (28, 28, 1))

    # Add a corrupt file to the train partition: reading another split succeeds only if that partition is pruned.
    (tmp_path / "out" / "split_folder=train" / "broken.parquet").write_text(
        "not parquet"
    )
    assert_rows(images.load_split(spark, out, "test"), rows[1:2])
    assert_rows(images.load_split(spark, out, ""), rows[2:])


def test_nested_integer_arrays_are_stored_as_flat_float_arrays(spark, out):
    schema = "image_id int, data array<array<smallint>>, label long, split string"
    images.write_examples(
        spark.createDataFrame([(1, [[1, 2], [3, 255]], 7, "test")], schema),
        out,
        (2, 2, 1),
    )
    assert_rows(images.read_examples(spark, out), [(1, [1, 2, 3, 255], 7, "test")])


def test_write_predictions_overwrites_existing_output(spark, out):
    for image_id in (1, 2):
        scored_df = spark.createDataFrame(
            [(image_id, [0.5, 0.5])], "image_id long, prediction array<double>"
        )
        images.write_predictions(scored_df, out)
    assert_rows(images.read_predictions(spark, out), [(2, None, [0.5, 0.5])])


def test_keyed_table_applies_upserts_across_compactions(spark, out):
    table = KeyedTable(spark, out, "id bigint, value int", "id", fold_after=3)
    expected = {}
    assert not table.exists() and table.read().count() == 0
    for value in range(7):
        table.upsert(
            spark.range(value, 3 * value + 2, 2).withColumn("value", lit(value))
        )
        expected |= dict.fromkeys(range(value, 3 * value + 2, 2), value)
        assert_rows(table.read(), expected.items())
    table.replace(spark.range(1).withColumn("value", lit(-1)))
    assert_rows(table.read(), [(0, -1)])


def test_failed_upsert_leaves_previous_version_readable(spark, out):
    table = KeyedTable(spark, out, "id bigint, value int", "id")
    table.replace(spark.range(3).withColumn("value", lit(0)))
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(8).withColumn(
                "value", when(col("id") < 7, 1).otherwise(raise_error("lost"))
            )
        )
    spark.range(9).withColumn("value", lit(9)).write.mode("append").parquet(
        f"{out}/upserts/version=1"
    )
    assert_rows(table.read(), [(0, 0), (1, 0), (2, 0)])
    table.upsert(spark.range(2, 4).withColumn("value", lit(2)))
    assert_rows(table.read(), [(0, 0), (1, 0), (2, 2), (3, 2)])


def test_unique_paths_are_under_session_checkpoint_dir(spark):
    assert folders.make_unique_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/trial-"
    )


def test_checkpoint_dir_is_optional_only_in_local_mode(monkeypatch, tmp_path):
    def make_stub_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert str(tmp_path) in folders.get_shared_folder(make_stub_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(make_stub_session("yarn"))


def test_publish_is_atomic(spark, tmp_path, out):
    with pytest.raises(PySparkException):
        folders.publish(
            spark.range(8).select(
                when(col("id") < 7, 1).otherwise(raise_error("stop"))
            ),
            out,
        )
    assert list(tmp_path.iterdir()) == [] and not folders.has_success_marker(spark, out)
    folders.publish(spark.range(8), out)
    with pytest.raises(FileExistsError):
        folders.publish(spark.range(1), out)
    assert (
        folders.has_success_marker(spark, out) and spark.read.parquet(out).count() == 8
    )
