"""Find passages, at any offset, that appear verbatim in an earlier document.

Comparing every sliding window of words would shuffle one row per word in the corpus. Instead, each window is
fingerprinted by its anchor, the minimum hash of its shorter n-grams. Identical windows have identical anchors, and
adjacent windows usually share one, so there are few distinct anchors (winnowing: Schleimer, Wilkerson and Aiken, 2003).
Only windows whose anchor occurs in at least two documents are then compared, which introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, size, when

from glyphmill.llm.batches import iter_chunks, map_batches
from glyphmill.llm.linking import ROW_KEY, split_lowercase_words
from glyphmill.llm.ragged import Ragged
from glyphmill.llm.words import Words, distinct_in_rows, window_hashes, window_starts
from glyphmill.llm.workspace import MaterializedTable, Workspace

OUTLINE_SCHEMA = "struct<start int, end int, digest binary, anchors array<bigint>>"
WINDOWS_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int, window bigint, is_intact boolean"


def _window_anchors(hashes: Ragged, width: int) -> Ragged:
    ngram_size = -(-width // 3)
    ngram_hashes = window_hashes(hashes, ngram_size)
    ngrams_per_window = width - ngram_size + 1
    min_hashes = ngram_hashes.values.view(np.int64)
    n_covered = 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    starts = window_starts(ngram_hashes, ngrams_per_window)
    return starts.holding(min_hashes[starts.values])


def compute_outlines(
    text: Ragged, words: Words, hashes: Ragged, width: int
) -> pa.Array:
    """Return each text's byte span from first to last word, its digest, and its ``width``-word window anchors."""
    has_words = hashes.sizes > 0
    starts = text.offsets[:-1].copy()
    ends = text.offsets[:-1].copy()
    starts[has_words] = words.starts[words.offsets[:-1][has_words]]
    ends[has_words] = words.ends[words.offsets[1:][has_words] - 1]
    columns = {
        "start": starts - text.offsets[:-1],
        "end": ends - text.offsets[:-1],
        "digest": pa.array(map(xxhash.xxh3_128_digest, text.rows()), pa.binary()),
        "anchors": distinct_in_rows(_window_anchors(hashes, width)).to_lists(),
    }
    return pa.record_batch(columns).to_struct_array()


def find_repeated_passages(
    outlines: DataFrame,
    texts: DataFrame,
    removed_spans: MaterializedTable,
    width: int,
    work: Workspace,
) -> DataFrame:
    """Return ``(start, end)`` byte spans, keyed by ``ROW_KEY``, covering windows that also occur in a smaller doc_id.

    ``outlines`` contains each row's outline fields. ``removed_spans`` contains the ``spans`` already marked for
    removal; a window that overlaps one cannot be the retained copy. Exact duplicates of a whole text are reported
    without comparing their windows.
    """
    eligible_df = outlines.where(size("anchors") > 0)
    id_ranges = eligible_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined_df = eligible_df.join(
        work.store(id_ranges.where(col("first") < col("last"))).lookup, "digest", "left"
    )
    is_duplicate = col("doc_id") > coalesce("first", "doc_id")
    windows = _find_repeated_windows(
        joined_df.where(~is_duplicate), texts, removed_spans, width, work
    )
    return windows.union(joined_df.where(is_duplicate).select(windows.columns))


def _find_repeated_windows(
    outlines: DataFrame,
    texts: DataFrame,
    removed_spans: MaterializedTable,
    width: int,
    work: Workspace,
) -> DataFrame:
    anchors = outlines.select(*ROW_KEY, explode("anchors").alias("anchor"))
    anchor_flags = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_anchors = work.store(anchor_flags.where("is_shared").select("anchor"))
    grouped_by_row = anchors.join(shared_anchors.lookup, "anchor").groupBy(*ROW_KEY)
    shared_anchors_by_row = work.store(
        grouped_by_row.agg(collect_set("anchor").alias("shared"))
    )
    candidates = texts.join(shared_anchors_by_row.lookup, ROW_KEY).join(
        removed_spans.lookup, ROW_KEY, "left"
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_candidate_windows(chunk, width) for chunk in iter_chunks(batches))

    # Partial aggregation collapses hot keys (e.g. a window in a third of all documents), and Spark can split the
    # skewed join.
    windows = work.store(
        map_batches(candidates, extract_windows, WINDOWS_SCHEMA), compact=False
    ).df
    id_ranges = windows.groupBy("window").agg(
        F.min(when(col("is_intact"), col("doc_id"))).alias("holder"),
        F.max("doc_id").alias("last"),
    )
    canonical_docs = work.store(
        id_ranges.where(col("holder") < col("last")).drop("last")
    )
    # Force a sort-merge join: with a row per repeated word in the corpus, this table is unsafe to broadcast.
    duplicates = windows.join(canonical_docs.df.hint("merge"), "window").where(
        col("doc_id") > col("holder")
    )
    return duplicates.select(*ROW_KEY, "start", "end")


def _find_candidate_windows(chunk: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return windows with a shared anchor, excluding those fully contained in a span already marked for removal."""
    text_starts = Ragged.of_text(chunk["text"]).offsets
    words = split_lowercase_words(chunk["text"])
    hashes = words.hashes()
    is_candidate = pc.is_in(
        _window_anchors(hashes, width).values, chunk["shared"].flatten()
    ).to_numpy(False)
    first_words = window_starts(hashes, width).where(is_candidate)
    rows = first_words.owners
    starts = words.starts[first_words.values]
    ends = words.ends[first_words.values + width - 1]

    # Removed spans are sorted and disjoint, so counting preceding starts and ends detects overlap and containment.
    removed_spans = chunk["spans"].flatten()
    span_offsets = text_starts[pc.list_parent_indices(chunk["spans"])]
    removed_starts, removed_ends = (
        span_offsets + removed_spans.field(name).to_numpy() for name in ("start", "end")
    )
    is_intact = np.searchsorted(removed_starts, ends) == np.searchsorted(
        removed_ends, starts, side="right"
    )
    is_removed = np.searchsorted(
        removed_starts, starts, side="right"
    ) > np.searchsorted(removed_ends, ends)
    columns = {
        **{name: chunk[name].take(rows) for name in ROW_KEY},
        "start": (starts - text_starts[rows]).astype(np.int32),
        "end": (ends - text_starts[rows]).astype(np.int32),
        "window": window_hashes(hashes, width).values[is_candidate].view(np.int64),
        "is_intact": is_intact,
    }
    return pa.record_batch(columns).filter(~is_removed)
