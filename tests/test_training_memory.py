"""Memory tests: each training task runs one Python process and loads only a small part of its shard at a time."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from glyphmill.functions.batches import BATCH_BYTES_CONF_KEY, small_batches
from glyphmill.plans import models, streams, training
from glyphmill.training import blocks, shares


@pytest.fixture
def python_steps(spark, monkeypatch):
    """Record the Arrow batch size limit and the number of Python processes per task for each ``mapInArrow`` call."""
    dataframe_cls, calls = type(spark.range(0)), []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, *args):
        mapped_df = original_map_in_arrow(df, *args)
        stage = re.split(
            "Exchange|InMemoryTableScan",
            mapped_df._jdf.queryExecution().executedPlan().toString(),
        )[0]
        max_batch_bytes = df.sparkSession.conf.get(
            "spark.sql.execution.arrow.maxBytesPerBatch", None
        )
        calls.append(
            (max_batch_bytes, len(re.findall("MapInArrow|ArrowEvalPython", stage)))
        )
        return mapped_df

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return calls


@pytest.fixture
def no_batch_limit(spark):
    original_limit = spark.conf.get(BATCH_BYTES_CONF_KEY, None)
    spark.conf.unset(BATCH_BYTES_CONF_KEY)
    yield
    spark.conf.unset(BATCH_BYTES_CONF_KEY)
    if original_limit:
        spark.conf.set(BATCH_BYTES_CONF_KEY, original_limit)


@pytest.mark.usefixtures("no_batch_limit")
@pytest.mark.parametrize(
    ("query", "chosen"),
    [
        (training.fit_large_batch, {"workers": 2, "epochs": 1, "batches_per_epoch": 2}),
        (models.save_model, {"workers": 2}),
        (training.fit_softmax, {"steps": 1}),
        (streams.stream_train_classifier, {"workers": 2}),
    ],
)
def test_tasks_run_one_python_process_on_small_batches(
    spark, small_dir, monkeypatch, python_steps, query, chosen
):
    monkeypatch.setattr(shares, "CACHED_ROWS_PER_WORKER", 32)
    query(spark, small_dir, **chosen)
    assert set(python_steps) == {("4000000", 1)}
    assert spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None


@pytest.mark.usefixtures("no_batch_limit")
def test_existing_session_batch_limit_is_preserved(spark):
    spark.conf.set(BATCH_BYTES_CONF_KEY, "12345")
    with small_batches(spark):
        assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "12345"
    assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "12345"


def test_segment_is_read_one_row_group_at_a_time(tmp_path):
    width = 10_000
    segment_dir = tmp_path / "worker=3" / "segment=0"
    segment_dir.mkdir(parents=True)
    labels = [np.int32(i).tobytes() for i in range(100)]
    segment = pa.table(
        {
            "interval": range(100),
            "labels": labels,
            "rows": [bytes([i]) * width for i in range(100)],
        }
    )
    pq.write_table(segment, segment_dir / "part-0.parquet", row_group_size=4)
    shard = {
        "worker": 3,
        "folder": f"file:{tmp_path}",
        "segments": [0, 2],
        "intervals": [5, 98],
    }
    baseline_bytes = pa.total_allocated_bytes()
    actual = []
    for block in blocks.unpack_blocks([pa.RecordBatch.from_pylist([shard])], width):
        actual.append((block.worker, block.labels[0], block.rows[0, -1]))
        assert pa.total_allocated_bytes() - baseline_bytes < segment.nbytes / 4
    assert actual == [(3, i, i) for i in range(5, 98)]
