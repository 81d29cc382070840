"""Assign examples to mini-batches and worker shards in key order, without a global sort."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from glyphmill.functions.scalars import integer_divide
from glyphmill.functions.tensors import array_sum
from glyphmill.sources.folders import checkpointed

# Keys that differ only in this many low bits share a bucket, which caps a bucket at 4,096 rows regardless of skew.
BUCKET_BITS = 12
# Offsets for up to this many buckets are computed on the driver and broadcast. Above it, buckets are coarsened first.
MAX_LOCAL_BUCKETS = 4096

SHARDS_SCHEMA = (
    "image_id bigint, data array<float>, label int, batch_no bigint, worker int"
)


class RankedRows(NamedTuple):
    rows: DataFrame
    count: int


def rank_by_key(df: DataFrame, key: str = "image_id") -> RankedRows:
    """Add a contiguous, zero-based ``rank`` in ascending key order. The key must be a unique, non-null integer.

    A row's rank is its bucket's offset plus its index within the bucket. Buckets are derived from the keys
    alone, with no sampling, so a recomputed partition gets the same ranks.
    """
    bucketed = df.withColumn("_bucket", shiftright(col(key).cast("long"), BUCKET_BITS))
    offsets, count = _bucket_offsets(
        bucketed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    )
    ranked_in_bucket = bucketed.withColumn(
        "rank", row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    )
    ranked = ranked_in_bucket.join(offsets, "_bucket").withColumn(
        "rank", col("_start") + col("rank")
    )
    return RankedRows(ranked.drop("_bucket", "_start"), count)


def _bucket_offsets(sizes: DataFrame) -> tuple[DataFrame, int]:
    """Return each bucket's starting row offset and the total row count, given (_bucket, _size) rows."""
    sizes = checkpointed(sizes)
    if sizes.count() <= MAX_LOCAL_BUCKETS:
        local_sizes = sizes.toArrow().sort_by("_bucket")
        if local_sizes["_bucket"].null_count:
            raise ValueError("rows with a null key cannot be ranked")
        counts = local_sizes["_size"].to_numpy()
        offsets = pa.table(
            {
                "_bucket": local_sizes["_bucket"].to_numpy(),
                "_start": np.cumsum(counts) - counts,
            }
        )
        return broadcast(sizes.sparkSession.createDataFrame(offsets)), int(counts.sum())

    grouped = sizes.withColumns(
        {"_fine": col("_bucket"), "_bucket": shiftright("_bucket", BUCKET_BITS)}
    )
    coarse_offsets, count = _bucket_offsets(
        grouped.groupBy("_bucket").agg(F.sum("_size").alias("_size"))
    )
    relative_offset = F.sum("_size").over(
        Window.partitionBy("_bucket").orderBy("_fine")
    ) - col("_size")
    offsets = grouped.withColumn("_before", relative_offset).join(
        coarse_offsets, "_bucket"
    )
    return (
        offsets.select(
            col("_fine").alias("_bucket"),
            (col("_start") + col("_before")).alias("_start"),
        ),
        count,
    )


def _require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def assign_batches(
    examples: DataFrame, key: str = "image_id", batch_size: int = 32
) -> DataFrame:
    """Add ``batch_no`` and ``slot`` to form consecutive batches in key order. A final partial batch is kept."""
    _require_positive(batch_size=batch_size)
    rank = col("rank")
    batch_columns = {
        "batch_no": integer_divide(rank, batch_size),
        "slot": (rank % batch_size).cast("int"),
    }
    return rank_by_key(examples, key).rows.withColumns(batch_columns).drop("rank")


def shard_examples(
    examples: DataFrame, key: str = "image_id", workers: int = 2, batch_size: int = 32
) -> DataFrame:
    """Add ``batch_no`` and ``worker``. Rows are assigned round-robin, so shard sizes differ by at most one."""
    _require_positive(workers=workers, batch_size=batch_size)
    rank = col("rank")
    shard_columns = {
        "batch_no": integer_divide(rank, batch_size),
        "worker": (rank % workers).cast("int"),
    }
    return rank_by_key(examples, key).rows.withColumns(shard_columns).drop("rank")


def write_shards(shards: DataFrame, path: str) -> None:
    """Write shards partitioned by worker. Each task writes its own files, so no shard is shuffled to a single task."""
    output = shards.select("image_id", "data", "label", "batch_no", "worker")
    output.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("worker").parquet(path)


def read_shards(spark: SparkSession, path: str, worker: int | None = None) -> DataFrame:
    """Read all shards, or only the given worker's partition."""
    shards = spark.read.schema(SHARDS_SCHEMA).parquet(path)
    return shards if worker is None else shards.where(col("worker") == worker)


def describe_shards(shards: DataFrame) -> DataFrame:
    """Return the image ids, labels and pixel sum per worker and batch. Array lengths are bounded by the batch size."""
    grouped = shards.groupBy("worker", "batch_no").agg(
        sort_array(collect_list(struct("image_id", "label"))).alias("members"),
        F.sum(array_sum(col("data"))).alias("pixel_sum"),
    )
    return grouped.select(
        "worker",
        "batch_no",
        col("members.image_id").alias("image_ids"),
        col("members.label").alias("labels"),
        "pixel_sum",
    )
