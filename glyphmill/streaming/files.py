"""Shared streaming utilities for reading file sources, deduplicating rows and starting queries."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from glyphmill.sources.folders import is_file
from glyphmill.sources.tables import read_table, spread

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
DEFAULT_SHUFFLE_PARTITIONS = 200


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default config for stateful queries: a RocksDB state store with changelog checkpointing.

    The number of state partitions is fixed when a query first starts, so it is based on the core count. A cluster
    may still be scaling up at that point, so it gets at least Spark's default number of shuffle partitions.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else DEFAULT_SHUFFLE_PARTITIONS
    return {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(min_partitions, sc.defaultParallelism)),
    }


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings.

    ``every`` is the trigger interval, e.g. '1 minute'. If unset, the query processes the available files and stops.
    """

    files_per_batch: int = 1000
    every: str | None = None

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        if is_file(spark, path):
            # The file source requires a directory or glob, so build a glob that matches only this file.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(path)
        )

    def read_spread(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a stream, repartitioning as needed for expensive per-row processing."""
        return spread(
            self.read(spark, path, schema), sized_like=read_table(spark, path, schema)
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
    ) -> StreamingQuery:
        """Start a query with ``state_settings`` as defaults for unset options, then restore the session config."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with ExitStack() as cleanup:
            for name, value in state_settings(spark).items():
                if spark.conf.get(name, None) is None:
                    spark.conf.set(name, value)
                    cleanup.callback(spark.conf.unset, name)
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )


AVAILABLE_NOW = Pace()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def deduplicate_within_batches(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch. Only the key columns are sent to Python.

    Stateful operators have no map-side combine. Without this step, all duplicates of a hot key would
    be shuffled to a single task.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        indexed = pa.Table.from_struct_array(keys).append_column(
            "_row", pa.array(np.arange(len(keys)))
        )
        first_indices = indexed.group_by(list(key_cols), use_threads=False).aggregate(
            [("_row", "min")]
        )["_row_min"]
        return pc.is_in(indexed["_row"], first_indices).combine_chunks()

    return df.where(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(
            struct(*key_cols)
        )
    )


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, however late the duplicates arrive. Only keys are kept in the state store."""
    return deduplicate_within_batches(df, key_cols).dropDuplicates(list(key_cols))
