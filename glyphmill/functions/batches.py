"""Arrow batch size limits for sending wide rows to Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# A Python worker holds several copies of each Arrow batch and retains the memory allocated for its largest batch.
BATCH_BYTES = 4_000_000
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit."""
    with ExitStack() as cleanup:
        if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
            spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
            cleanup.callback(spark.conf.unset, BATCH_BYTES_CONF_KEY)
        yield
