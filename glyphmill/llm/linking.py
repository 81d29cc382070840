"""Cluster text spans (whole documents or paragraphs) by the exact Jaccard similarity of their shingle sets.

Locality-sensitive hashing (LSH) on banded sketches finds candidates, without capping buckets or listing all pairs:

1. Spans with identical sets are deduplicated into one node.
2. Every node is verified against the pivot (most central node) of each of its buckets. This is linear in the bucket
   size and connects a group of near-duplicates of any size.
3. A bucket whose non-pivot nodes still span multiple components may contain more edges. For those nodes, prefix
   filtering prunes pairs that only share boilerplate, with no false negatives.
4. The remaining candidates are verified in rounds of increasing size, skipping nodes that are already connected.
   These rounds are slow only for a large group of texts that all fall just below the threshold.

Shingles are compared by 64-bit hashes and sets by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from glyphmill.functions.scalars import integer_divide
from glyphmill.llm.batches import add_columns
from glyphmill.llm.components import connected_components, join_components
from glyphmill.llm.numerics import hash_to_uniform
from glyphmill.llm.ragged import Ragged
from glyphmill.llm.sketches import Banding
from glyphmill.llm.words import Words, lower_ascii, shingle_sets, split_words
from glyphmill.llm.workspace import MaterializedTable, Workspace

# Composite key that distinguishes rows with duplicate ids.
ROW_KEY = ["doc_id", "text_hash"]
FINGERPRINT_SCHEMA = "size bigint, digest binary, buckets array<bigint>"
SETS_PER_SKETCH = 4096
MIN_SETS_PER_FILE = 4096
ROUND_GROWTH = 32


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``ROW_KEY`` and ``text``, casting the text to binary because spans are measured in bytes."""
    text = col(text_col).cast("string")
    return docs.select(
        col(id_col).cast("long"), xxhash64(text), text.cast("binary")
    ).toDF(*ROW_KEY, "text")


def split_lowercase_words(texts: pa.Array) -> Words:
    """Tokenize texts for comparison by lowercasing ASCII letters and splitting on ASCII whitespace."""
    return split_words(lower_ascii(Ragged.of_text(texts)))


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least ``threshold``."""

    shingle_words: int
    threshold: float

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(self, part: Column, total: Column) -> Column:
        return part * self.ratio.denominator >= total * self.ratio.numerator

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size`` given at most ``overlap`` shared shingles."""
        return (
            integer_divide(
                overlap * (self.ratio.numerator + self.ratio.denominator),
                self.ratio.numerator,
            )
            - size
        )


def compute_fingerprints(
    sets: Ragged, sketch_fn: Callable[[Ragged, int], np.ndarray], banding: Banding
) -> dict:
    """Compute the ``FINGERPRINT_SCHEMA`` columns for each set."""
    n_sets = len(sets.sizes)
    buckets = np.empty((n_sets, banding.bands), np.int64)
    for start in range(0, n_sets, SETS_PER_SKETCH):
        offsets = sets.offsets[start : start + SETS_PER_SKETCH + 1]
        batch = Ragged(sets.values[offsets[0] : offsets[-1]], offsets - offsets[0])
        buckets[start : start + SETS_PER_SKETCH] = banding.buckets(
            sketch_fn(batch, banding.bands * banding.rows)
        )
    return {
        "size": sets.sizes,
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets.rows()), pa.binary()),
        "buckets": Ragged(
            buckets.ravel(), np.arange(n_sets + 1) * banding.bands
        ).to_lists(),
    }


def cluster_spans(
    spans: DataFrame, texts: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Label each span with ``first_doc_id``, the smallest doc_id in its connected component.

    ``spans`` must be materialized, with a unique ``node``, ``ROW_KEY``, the byte ``start`` and ``length`` in that row
    of ``texts``, and the ``FINGERPRINT_SCHEMA`` columns. A span with an empty set or a null doc_id never matches.
    """
    is_eligible = (col("size") > 0) & col("doc_id").isNotNull()
    by_digest = (
        spans.where(is_eligible)
        .groupBy("digest")
        .agg(F.min("node").alias("original"), count("*").alias("n"))
    )
    duplicates = work.store(by_digest.where(col("n") > 1).drop("n"))
    matched = spans.withColumn("digest", when(is_eligible, col("digest"))).join(
        duplicates.lookup, "digest", "left"
    )
    matched = matched.withColumn("original", coalesce("original", "node"))

    deduplicated = matched.where(is_eligible & (col("node") == col("original")))
    components = _find_components(deduplicated, texts, similarity, work)
    clustered = join_components(matched.withColumn("node", col("original")), components)
    id_ranges = clustered.groupBy("component").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")
    )
    min_ids = work.store(
        id_ranges.where(col("first_doc_id") < col("last")).drop("last")
    )
    first_doc_id = coalesce("first_doc_id", "doc_id").alias("first_doc_id")
    return clustered.join(min_ids.lookup, "component", "left").select(
        *ROW_KEY, "start", "length", "size", first_doc_id
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> MaterializedTable:
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = work.store(
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .where(col("crowd") > 1)
    )
    # The node with the most bucket collisions is the most likely original in a group of near-duplicates.
    centrality = F.sum("crowd").over(Window.partitionBy("node")) + hash_to_uniform(
        "node"
    )
    members = work.store(
        node_buckets.join(bucket_sizes.lookup, "bucket").withColumn(
            "centrality", centrality
        )
    ).df
    pivots = work.store(
        members.groupBy("bucket").agg(max_by("node", "centrality").alias("pivot"))
    )
    non_pivots = members.join(pivots.lookup, "bucket").where(
        col("node") != col("pivot")
    )

    graph = _SimilarityGraph(
        _build_shingle_sets(nodes, members, texts, similarity, work), similarity, work
    )
    graph.verify(non_pivots.select("pivot", "node"))

    labelled = join_components(non_pivots.where(col("crowd") > 2), graph.components)
    unresolved = work.store(
        labelled.groupBy("bucket")
        .agg(_has_multiple_values("component").alias("varies"))
        .where("varies")
    )
    if unresolved.n_rows:
        candidates = work.store(
            labelled.join(unresolved.lookup, "bucket", "left_semi")
            .select("node")
            .distinct()
        )
        _verify_in_rounds(_build_prefix_index(candidates, graph), graph)
    return graph.components


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _build_shingle_sets(
    nodes: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    work: Workspace,
) -> DataFrame:
    """Recompute shingle sets only for nodes with a bucket collision, since the sets are larger than their texts."""
    candidates = work.store(
        nodes.join(members, "node", "left_semi").select(
            "node", *ROW_KEY, "start", "length"
        )
    )
    span = substring("text", (col("start") + 1).cast("int"), col("length").cast("int"))
    span_texts = (
        texts.join(candidates.lookup, ROW_KEY)
        .select("node", span.alias("span"))
        .distinct()
    )

    def compute_shingles(spans: pa.Array) -> dict:
        sets = shingle_sets(
            split_lowercase_words(spans).hashes(), similarity.shingle_words
        )
        return {
            "shingles": sets.holding(sets.values.view(np.int64)).to_lists(),
            "size": sets.sizes,
        }

    sets = add_columns(
        span_texts,
        col("span"),
        "shingles array<bigint>, size bigint",
        lambda: compute_shingles,
    )
    return work.store(
        sets.drop("span").coalesce(candidates.n_rows // MIN_SETS_PER_FILE + 1),
        compact=False,
    ).df


class _SimilarityGraph:
    """Tracks the connected components of the edges verified so far."""

    def __init__(
        self, sets: DataFrame, similarity: SimilarityConfig, work: Workspace
    ) -> None:
        self.sets = sets
        self.similarity = similarity
        self.work = work
        self.components: MaterializedTable | None = None

    def verify(self, pairs: DataFrame) -> None:
        """Check the exact Jaccard similarity of each node pair and merge the components of those that match."""
        candidates = self.work.store(pairs.toDF("a", "b").distinct()).lookup
        for side in ("b", "a"):
            sets = self.sets.select("node", "shingles", "size").toDF(
                side, f"shingles_{side}", f"size_{side}"
            )
            candidates = candidates.join(sets.hint("merge"), side)
        overlap = F.size(array_intersect("shingles_a", "shingles_b")).cast("long")
        matches = candidates.where(
            self.similarity.largest_partner(col("size_a"), overlap) >= col("size_b")
        )
        new_edges = self.work.store(matches.select("a", "b"))
        if self.components is None:
            self.components = connected_components(new_edges, self.work)
        elif new_edges.n_rows:
            self.components = connected_components(
                new_edges.union(self.components), self.work
            )


def _build_prefix_index(
    candidates: MaterializedTable, graph: _SimilarityGraph
) -> MaterializedTable:
    """Build a ``(shingle, node, size, reach)`` index in which any two similar nodes from different components share a
    shingle, and neither node's size exceeds the other's ``reach`` (its maximum matching set size).

    Shingles are ordered rarest first, excluding those found in only one component. Two sets share nothing before their
    first common shingle, so the suffix length from there bounds their overlap, and therefore the size of a match.
    """
    sets = join_components(graph.sets.join(candidates.lookup, "node"), graph.components)
    shingles = sets.select(
        "node", "size", "component", explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("frequency"), _has_multiple_values("component").alias("varies")
    )
    shared = graph.work.store(shingle_stats.where("varies").drop("varies"))

    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("frequency"), desc("shingle"))
    )
    max_match_size = graph.similarity.largest_partner(
        col("size"), suffix_length.cast("long")
    )
    entries = shingles.join(shared.lookup, "shingle").select(
        "shingle", "node", "size", max_match_size.alias("reach")
    )
    return graph.work.store(
        entries.where(graph.similarity.reached(col("reach"), col("size")))
    )


def _verify_in_rounds(prefix_index: MaterializedTable, graph: _SimilarityGraph) -> None:
    """Rank each shingle's nodes by hash (``turn``) and verify each against all later nodes from other components.

    The first round covers few ranks. If the nodes are similar it connects them, leaving no work for later rounds.
    Once all remaining pairs fit in a round of the current size, they are verified in a single final pass.
    """
    start_rank, end_rank = 0, ROUND_GROWTH
    while prefix_index.n_rows:
        entries = join_components(prefix_index.df, graph.components)
        component_stats = entries.groupBy("shingle", "component").agg(
            count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.sum("n").alias("crowd"),
            max_by("component", "n").alias("main"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            _has_multiple_values("component").alias("varies"),
        )
        unresolved = graph.work.store(
            shingle_stats.where(col("varies") & (col("crowd") > start_rank))
        )
        can_match = (col("reach") >= col("least_size")) & (
            col("size") <= col("most_reach")
        )
        rows = entries.join(unresolved.lookup, "shingle").withColumn(
            "turn", hash_to_uniform("node") * col("crowd")
        )
        rows = rows.where(can_match & (col("turn") >= start_rank))
        max_pairs = count("*").cast("double") * count_if(
            col("component") != col("main")
        )
        remaining_pairs = (
            rows.groupBy("shingle").agg(max_pairs.alias("n")).agg(F.sum("n")).first()[0]
        )
        is_last_round = (remaining_pairs or 0) <= end_rank * prefix_index.n_rows
        if remaining_pairs:
            graph.verify(
                _generate_candidate_pairs(
                    rows, prefix_index.n_rows if is_last_round else end_rank
                )
            )
        if is_last_round:
            return
        start_rank = end_rank
        end_rank = end_rank * ROUND_GROWTH


def _generate_candidate_pairs(rows: DataFrame, end_rank: int) -> DataFrame:
    """Self-join rows into candidate pairs. The join key avoids pairing nodes within a shingle's largest component."""
    in_largest = col("component") == col("main")
    entry = struct("turn", "node", "component", "size", "reach")
    sides = explode(when(in_largest, lit([False])).otherwise(lit([False, True])))
    left = rows.where(col("turn") < end_rank).select(
        "shingle", sides.alias("side"), entry.alias("a")
    )
    right = rows.select("shingle", in_largest.alias("side"), entry.alias("b"))
    a, b = col("a"), col("b")
    can_match = (
        (a["component"] != b["component"])
        & (a["size"] <= b["reach"])
        & (b["size"] <= a["reach"])
    )
    return (
        left.join(right, ["shingle", "side"])
        .where((a < b) & can_match)
        .select(a["node"], b["node"])
    )
