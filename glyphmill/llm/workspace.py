"""Materialize intermediate tables on shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    greatest,
    lit,
    octet_length,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from glyphmill.sources.folders import checkpointed, scratch_folder

MAX_BROADCAST_BYTES = 24 << 20
FILE_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 16


class MaterializedTable(NamedTuple):
    """A materialized DataFrame with its row count and estimated in-memory size, collected during the write."""

    df: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame to use in a join, with a broadcast hint if it is small enough.

        Otherwise both sides are reshuffled, which lets adaptive query execution (AQE) split skewed partitions.
        """
        return broadcast(self.df) if self.n_bytes <= MAX_BROADCAST_BYTES else self.df

    def union(self, other: MaterializedTable) -> MaterializedTable:
        return MaterializedTable(
            self.df.union(other.df),
            self.n_rows + other.n_rows,
            self.n_bytes + other.n_bytes,
        )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size. Arrays are assumed to contain numbers or structs of numbers."""
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(ROW_OVERHEAD_BYTES),
        )
    if isinstance(kind, (StringType, BinaryType)):
        return 8 + greatest(octet_length(value), lit(0)).cast("long")
    if isinstance(kind, ArrayType):
        item_bytes = (
            ROW_OVERHEAD_BYTES + 8 * len(kind.elementType)
            if isinstance(kind.elementType, StructType)
            else 8
        )
        return 24 + item_bytes * greatest(size(value), lit(0)).cast("long")
    return lit(8)


class Workspace:
    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._n_files: int | None = None

    def store(self, df: DataFrame, compact: bool = True) -> MaterializedTable:
        """Materialize ``df`` as Parquet in the workspace.

        The size of the first table sets the target file count. If that count is small, ``compact`` repartitions later
        tables to it, to avoid writing one small file per task. Large jobs rely on AQE to coalesce partitions.
        """
        spark = df.sparkSession
        path = f"{self.folder}/{uuid.uuid4().hex}"
        observation = Observation()
        if (
            compact
            and self._n_files
            and self._n_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
        ):
            df = df.repartition(self._n_files)
        row_bytes = _estimate_bytes(struct(*df.columns), df.schema)
        observed_df = df.observe(
            observation, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
        observed_df.write.option("parquet.enable.dictionary", False).parquet(path)
        n_rows = observation.get["rows"]
        n_bytes = observation.get["bytes"] or 0
        self._n_files = self._n_files or n_bytes // FILE_BYTES + 1
        return MaterializedTable(
            spark.read.schema(df.schema).parquet(path), n_rows, n_bytes
        )

    def export(self, df: DataFrame) -> MaterializedTable:
        """Store and checkpoint ``df`` so that it remains readable after the workspace is deleted."""
        table = self.store(df)
        return table._replace(df=checkpointed(table.df))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a temporary workspace. Its tables are deleted on exit, so export any result that depends on them."""
    with scratch_folder(spark, purpose) as folder:
        yield Workspace(folder)
