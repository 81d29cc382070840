"""Deterministic range partitioning by id that splits hot keys across partitions to handle skew.

In contrast, ``repartitionByRange`` rescans every column to sample its bounds, picks different bounds on each run, and
keeps equal keys in one partition.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, pmod, when, xxhash64

from glyphmill.llm.numerics import hash_to_uniform, array_literal
from glyphmill.llm.ragged import sizes_to_offsets

MAX_SHARDS = 1 << 17
SAMPLES_PER_SHARD = 32
ID_LIMITS = np.iinfo(np.int64)


class ShardRanges(NamedTuple):
    """Id ranges defined by ascending, inclusive lower ``bounds``. Null ids fall in the range before the first bound.

    ``widths`` is the number of shards per range. Only single-id ranges can have more than one shard.
    """

    bounds: np.ndarray
    widths: np.ndarray

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        id_col: str,
        weight: Column,
        total_weight: int,
        n_shards: int,
    ) -> ShardRanges:
        """Compute ranges for about ``n_shards`` shards of equal weight.

        ``weight`` must be an integer column that sums to ``total_weight``.
        """
        load = (F.sum(weight) * (min(n_shards, MAX_SHARDS) / total_weight)).alias(
            "load"
        )
        loads_df = df.groupBy(col(id_col).alias("id")).agg(load)
        # Sample ids in proportion to their load (in shards), which bounds the sample size and includes every hot key.
        sample = (
            loads_df.where(hash_to_uniform("id") < col("load") * SAMPLES_PER_SHARD)
            .toArrow()
            .sort_by("id")
        )
        is_hot = pc.field("load") >= 2
        hot_widths = {
            row["id"]: int(row["load"]) for row in sample.filter(is_hot).to_pylist()
        }

        splits = _balanced_boundaries(
            sample.filter(~is_hot),
            max(min(n_shards, MAX_SHARDS) - sum(hot_widths.values()), 1),
        )
        hot_range_ends = (
            ID_LIMITS.min if key is None else key + 1
            for key in hot_widths
            if key != ID_LIMITS.max
        )
        bounds = sorted({*splits, *hot_widths, *hot_range_ends} - {None})
        return cls(
            np.array(bounds, np.int64),
            np.array([hot_widths.get(bound, 1) for bound in (None, *bounds)]),
        )

    def deal(self, df: DataFrame, id_col: str, salt: Column) -> DataFrame:
        """Repartition into one partition per shard, by ascending id. Hot keys are split by a hash of ``salt``."""
        indexed_df = df.withColumn("range_no", self._number(col(id_col)))
        range_no = col("range_no")
        offset = array_literal(sizes_to_offsets(self.widths))[range_no]
        width = array_literal(self.widths)[range_no]
        shard_id = offset + when(width > 1, pmod(xxhash64(salt), width)).otherwise(0)
        return indexed_df.repartitionById(
            int(self.widths.sum()), shard_id.cast("int")
        ).select(df.columns)

    def _number(self, row_id: Column) -> Column:
        """Return the range index of ``row_id`` (the number of bounds at or below it) using binary search."""
        bounds = array_literal(self.bounds)
        steps = array_literal(1 << np.arange(len(self.bounds).bit_length())[::-1])

        def advance_search(acc: Column, step: Column) -> Column:
            candidate = (acc + step).cast("int")
            return when(get(bounds, candidate - 1) <= row_id, candidate).otherwise(acc)

        return aggregate(steps, lit(0), advance_search)


def _balanced_boundaries(sample: pa.Table, n_partitions: int) -> list[int]:
    """Return the ids that split the sample into equal loads. Low-load ids are upweighted to represent unsampled ids."""
    sample = sample.drop_null()
    loads = np.maximum(sample["load"].to_numpy(), 1 / SAMPLES_PER_SHARD)
    partition_ids = (np.cumsum(loads) - loads) * n_partitions // loads.sum()
    return sample["id"].to_numpy()[np.diff(partition_ids, prepend=0) > 0].tolist()
