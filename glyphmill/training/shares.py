"""Shard the training examples across workers once, and read them in order for any number of epochs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id

from glyphmill.functions.batches import small_batches
from glyphmill.functions.scalars import integer_divide
from glyphmill.network import Topology
from glyphmill.operators.batching import rank_by_key
from glyphmill.sources.folders import qualify_path, scratch_folder
from glyphmill.sources.tables import wide_row_options
from glyphmill.training.blocks import (
    BLOCK_ROWS,
    compact_examples,
    cast_for_caching,
    pack_blocks,
    within,
)

# Maximum rows of a shard that one task sorts or caches (50 MB of digit images). Larger shards are written to shared
# storage in parallel, in segments of this size, and each worker streams its own segments from there.
CACHED_ROWS_PER_WORKER = 65_536


@dataclass(frozen=True)
class ShardLayout:
    """Assign the example with rank r (by image_id) to worker ``r % workers`` and interval ``r // interval_size``."""

    n_rows: int
    workers: int
    interval_size: Fraction

    @property
    def n_intervals(self) -> int:
        return (self.n_rows - 1) // self.interval_size + 1 if self.n_rows else 0

    def ranks_in(self, span: range) -> range:
        return range(
            ceil(span.start * self.interval_size),
            min(ceil(span.stop * self.interval_size), self.n_rows),
        )

    def rows_in(self, span: range) -> int:
        return len(self.ranks_in(span))

    def share_size(self, worker: int, interval: int) -> int:
        ranks = self.ranks_in(range(interval, interval + 1))
        return len(ranks[(worker - ranks.start) % self.workers :: self.workers])


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist ``df`` unless it is already cached. Lineage is kept, so lost partitions are recomputed."""
    with ExitStack() as cleanup:
        if df.storageLevel == StorageLevel.NONE:
            cleanup.callback(df.persist().unpersist)
        yield df


@dataclass(frozen=True)
class Shards:
    """Examples packed into blocks. ``blocks_in`` returns an interval span's blocks in order, partitioned by worker."""

    spark: SparkSession
    layout: ShardLayout
    blocks_in: Callable[[range], DataFrame]
    are_stored: bool = False

    def spans(
        self, start: int, stop: int, get_span_length: Callable[[], int]
    ) -> Iterator[tuple[range, DataFrame]]:
        """Yield consecutive spans of up to ``get_span_length()`` intervals with their blocks, skipping empty spans."""
        while start < stop:
            span = range(start, min(stop, start + get_span_length()))
            if self.layout.rows_in(span):
                yield span, self.blocks_in(span)
            start = span.stop


def _write_segments(
    df: DataFrame,
    topology: Topology,
    layout: ShardLayout,
    segment_ranks: int,
    path: str,
) -> None:
    """Write Parquet blocks partitioned by worker and segment, with one task sorting and writing each partition."""
    segmented = df.withColumn("segment", integer_divide(col("rank"), segment_ranks))
    part_cols = ["worker", "segment"]
    n_tasks = layout.workers * ceil(layout.n_rows / segment_ranks)
    task_id = (col("segment") * layout.workers + col("worker")).cast("int")
    blocks = pack_blocks(
        segmented.repartitionById(n_tasks, task_id).sortWithinPartitions(
            *part_cols, "rank"
        ),
        topology,
    )
    # A partitioned write adds a sort on the partition columns unless the plan already has that ordering.
    writer = blocks.sortWithinPartitions(*part_cols, "rank").write.partitionBy(
        *part_cols
    )
    writer.options(**wide_row_options(BLOCK_ROWS * topology.n_inputs)).parquet(path)


def _block_locations(
    spark: SparkSession, layout: ShardLayout, segment_ranks: int, uri: str, span: range
) -> DataFrame:
    """Return one row per worker with the storage location of its blocks.

    A Spark scan would split and reorder the files, requiring a shuffle to restore the layout. Instead, each worker
    reads its files directly in the Python process that trains on them.
    """
    ranks = layout.ranks_in(span)
    return spark.range(layout.workers, numPartitions=layout.workers).select(
        col("id").cast("int").alias("worker"),
        lit(uri).alias("folder"),
        lit([ranks[0] // segment_ranks, ranks[-1] // segment_ranks + 1]).alias(
            "segments"
        ),
        lit([span.start, span.stop]).alias("intervals"),
    )


@contextmanager
def dealt_in_key_order(
    examples: DataFrame, topology: Topology, layout_for: Callable[[int], ShardLayout]
) -> Iterator[Shards]:
    """Rank the examples and shard them by ``layout_for(n_rows)``. Cached and stored shards give the same results."""
    spark = examples.sparkSession
    ranked, n_rows = rank_by_key(
        compact_examples(examples.select("image_id", "data", "label"), topology)
    )
    layout, rank = layout_for(n_rows), col("rank")
    assigned = ranked.drop("image_id").withColumns(
        {
            "interval": integer_divide(
                rank * layout.interval_size.denominator, layout.interval_size.numerator
            ),
            "worker": (rank % layout.workers).cast("int"),
        }
    )
    segment_ranks = layout.workers * CACHED_ROWS_PER_WORKER
    if n_rows <= segment_ranks:
        partitioned = assigned.repartitionById(
            layout.workers, "worker"
        ).sortWithinPartitions("rank")
        with small_batches(spark), cached(
            cast_for_caching(pack_blocks(partitioned, topology))
        ) as blocks:
            yield Shards(spark, layout, partial(within, blocks))
    else:
        with small_batches(spark), scratch_folder(spark, "segments") as path:
            _write_segments(assigned, topology, layout, segment_ranks, path)
            get_blocks = partial(
                _block_locations,
                spark,
                layout,
                segment_ranks,
                qualify_path(spark, path),
            )
            yield Shards(spark, layout, get_blocks, are_stored=True)


@contextmanager
def dealt_where_they_lie(examples: DataFrame, topology: Topology) -> Iterator[Shards]:
    """Use each existing partition as a shard and the whole table as one interval. No keys or shuffle are needed."""
    shard_cols = {"interval": lit(0).cast("bigint"), "worker": spark_partition_id()}
    assigned = examples.select("data", "label").withColumns(shard_cols)
    with small_batches(examples.sparkSession), cached(
        cast_for_caching(pack_blocks(assigned, topology))
    ) as blocks:
        n_rows, max_worker_id = blocks.agg(
            F.sum(integer_divide(length("labels"), 4)), F.max("worker")
        ).first()
        layout = ShardLayout(
            n_rows or 0, (max_worker_id or 0) + 1, Fraction(n_rows or 1)
        )
        yield Shards(examples.sparkSession, layout, partial(within, blocks))
