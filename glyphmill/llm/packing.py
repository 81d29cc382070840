"""Split documents into sequences, bucket them by length to minimise padding, and batch them within a token budget."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from glyphmill.functions.scalars import integer_divide
from glyphmill.llm.batches import ChunkFunction, add_columns, text_column
from glyphmill.llm.numerics import array_literal
from glyphmill.llm.ragged import Ragged, sizes_to_offsets
from glyphmill.llm.tokenizer import broadcast_file, build_text_encoder
from glyphmill.llm.workspace import Workspace, workspace

# Buckets are ranked in blocks of about this many sequences, so even a skewed bucket is spread across tasks.
BLOCK_SEQUENCES = 1 << 8
# Caps the blocks per bucket, which bounds the prefix sum over their sizes. Past the cap, blocks grow larger instead.
MAX_BLOCK_BITS = 20


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``: the untruncated token count plus one EOS token. Null text is treated as empty."""
    tokenizer_file = broadcast_file(docs.sparkSession, tokenizer_path)

    def make_token_counter() -> ChunkFunction:
        encode = build_text_encoder(tokenizer_file.value)
        return lambda texts: {"n_tokens": encode(Ragged.of_text(texts)).sizes + 1}

    return add_columns(
        docs, text_column(text_col), "n_tokens bigint", make_token_counter
    )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Choose up to ``n_buckets`` bucket boundaries that minimise padding. ``lengths`` must be distinct and ascending.

    ``cost[k, j]`` is the minimum padded size of the first ``j`` lengths in ``k`` buckets. Ties are broken in favour of
    the lowest boundaries.
    """
    n_buckets = min(n_buckets, len(lengths))
    prefix_counts = sizes_to_offsets(counts)
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for end in range(1, len(lengths) + 1):
        candidate_costs = cost[:-1, :end] + lengths[end - 1] * (
            prefix_counts[end] - prefix_counts[:end]
        )
        backpointers[1:, end] = candidate_costs.argmin(axis=1)
        cost[1:, end] = candidate_costs.min(axis=1)

    boundary_indices, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundary_indices.append(end - 1)
        end = backpointers[bucket, end]
    return lengths[boundary_indices[::-1]]


def pack_by_length(
    docs: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65536,
    seed: int = 0,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
) -> DataFrame:
    """Return one row per sequence, with its ``doc_id``, ``token_start``, ``n_tokens`` and batch assignment.

    Documents longer than ``max_length`` are split into multiple sequences rather than truncated. Each sequence is
    padded to the ``padded_length`` of its ``bucket``. Within a bucket, sequences are shuffled by ``seed`` and assigned
    consecutive ``slot`` values in batches of at most ``batch_tokens`` padded tokens; only the last batch can be
    partial. ``batch_id`` is numbered from 0 across all buckets, and the result is independent of partitioning.

    Documents with a null or non-positive length produce no sequences. Null ids and duplicate rows are packed normally,
    empty input produces no rows, and other columns are ignored.
    """
    if not 1 <= max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "max_length must be from 1 to batch_tokens, and n_buckets at least 1"
        )
    with workspace(docs.sparkSession, "packing") as work:
        sequences = work.store(
            _split_into_sequences(docs, max_length, id_col, length_col)
        ).df
        # Safe to collect: the histogram has at most max_length rows.
        histogram = sequences.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
        lengths = histogram["n_tokens"].to_numpy()
        counts = histogram["count"].to_numpy()
        boundaries = optimal_boundaries(lengths, counts, n_buckets)
        bucket_sizes = np.diff(
            np.cumsum(counts)[np.searchsorted(lengths, boundaries)], prepend=0
        )
        batch_offsets = sizes_to_offsets(
            -(-bucket_sizes // (batch_tokens // boundaries))
        )

        bucket = size(
            F.filter(
                array_literal(boundaries), lambda boundary: boundary < col("n_tokens")
            )
        )
        ranked_df = _rank_in_buckets(
            sequences.withColumn("bucket", bucket),
            int(bucket_sizes.max(initial=0)),
            seed,
            work,
        )
        padded_length = array_literal(boundaries)[col("bucket")]
        batch_size = floor(batch_tokens / padded_length)
        batch_id = array_literal(batch_offsets)[col("bucket")] + floor(
            col("rank") / batch_size
        )
        batched_df = ranked_df.select(
            *sequences.columns,
            "bucket",
            padded_length.alias("padded_length"),
            batch_id.alias("batch_id"),
            (col("rank") % batch_size).cast("int").alias("slot"),
        )
        return work.export(batched_df).df


def _split_into_sequences(
    docs: DataFrame, max_length: int, id_col: str, length_col: str
) -> DataFrame:
    doc_lengths = docs.select(
        col(id_col).alias("doc_id"), col(length_col).cast("long").alias("total")
    )
    part_indices = sequence(lit(0), integer_divide(col("total") - 1, max_length))
    parts = doc_lengths.where(col("total") > 0).withColumn(
        "part", explode(part_indices)
    )
    start = col("part") * max_length
    length = least(col("total") - start, lit(max_length))
    return parts.select("doc_id", start.alias("token_start"), length.alias("n_tokens"))


def _rank_in_buckets(
    sequences: DataFrame, max_bucket_size: int, seed: int, work: Workspace
) -> DataFrame:
    """Add a per-bucket ``rank`` by seeded hash. Blocks are hash prefixes, so their count does not affect the order."""
    block_bits = min(
        max((max_bucket_size // BLOCK_SEQUENCES).bit_length(), 1), MAX_BLOCK_BITS
    )
    sort_key = xxhash64(lit(seed), "doc_id", "token_start")
    hashed_df = sequences.withColumns(
        {"draw": sort_key, "block": shiftright(sort_key, 64 - block_bits)}
    )

    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("block")) - col(
        "count"
    )
    block_offsets = work.store(
        hashed_df.groupBy("bucket", "block")
        .count()
        .select("bucket", "block", offset.alias("earlier"))
    )
    rank_in_block = (
        row_number().over(
            Window.partitionBy("bucket", "block").orderBy("draw", *sequences.columns)
        )
        - 1
    )
    ranked_df = hashed_df.withColumn("place", rank_in_block).join(
        block_offsets.lookup, ["bucket", "block"]
    )
    return ranked_df.withColumn("rank", col("earlier") + col("place"))
