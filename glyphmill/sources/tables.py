"""Read the standard tables in a data folder, each stored as a Parquet file or folder named NAME.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from glyphmill.network import Network
from glyphmill.sources import schemas
from glyphmill.sources.models import ModelRegistry

ROW_GROUP_VALUES = 1 << 21


def wide_row_options(values_per_row: int) -> dict:
    """Return Parquet options that limit row group size for wide rows, as readers may decode a whole group at once."""
    return {
        "parquet.block.row.count.limit": max(1, ROW_GROUP_VALUES // values_per_row),
        "parquet.enable.dictionary": False,
    }


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def spread(df: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores if the input has too few non-empty splits to use more than half of them.

    Images compress so well that one split can take minutes of model computation. Large inputs have enough splits
    and are returned unchanged. A stream has no splits yet, so the batch DataFrame ``sized_like`` is checked instead.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_splits = _has_enough_nonempty_splits(
        df if sized_like is None else sized_like, n_cores // 2 + 1
    )
    return df if has_enough_splits else df.repartition(n_cores)


def _has_enough_nonempty_splits(df: DataFrame, min_splits: int) -> bool:
    """Check whether the input has at least ``min_splits`` non-empty splits.

    Files are split by byte range, but each row group is read by a single split, which can leave the others empty.
    """
    if df.rdd.getNumPartitions() < min_splits:
        return False
    # Counting non-empty partitions triggers a Spark job, although it reads no columns.
    return (
        len(df.inputFiles()) >= min_splits
        or df.select(spark_partition_id()).distinct().count() >= min_splits
    )


class Tables:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.SCHEMAS_BY_TABLE[name])

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if needed to parallelize expensive per-row work."""
        return spread(self.read(name))

    def registry(self) -> ModelRegistry:
        return ModelRegistry.in_folder(self.spark, self.folder)

    def model(self, name: str) -> Network:
        return self.registry().load(name)
