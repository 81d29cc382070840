"""Streaming tests: output tables must not depend on micro-batch boundaries or restarts."""

import shutil
import time
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from glyphmill.sources import versions
from glyphmill.sources.models import load_model
from glyphmill.streaming.files import deduplicate_within_batches

STREAMED_TABLES = (
    "raw_images",
    "raw_labels",
    "past_predictions",
    "step_reports",
    "examples",
)
N_PARTS = 3


def inject_failure_at_marker(patch, after):
    """Fail the job just before or after it writes a version's completion marker, leaving the batch uncommitted."""
    write_marker = versions.write_text

    def failing_write(*args):
        if after:
            write_marker(*args)
        raise OSError("stopped for the test")

    patch.setattr(versions, "write_text", failing_write)


def test_deduplicates_within_batches_before_shuffle(spark):
    df = spark.range(9000, numPartitions=3).selectExpr("if(id % 3 = 0, -1, id) AS key")
    deduplicated_keys = (
        deduplicate_within_batches(df, ["key"]).toArrow()["key"].to_numpy()
    )
    assert np.sum(deduplicated_keys == -1) == 3 and len(set(deduplicated_keys)) == 6001
