"""Deduplicate paragraphs and passages across documents, keeping those in the earliest document."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from glyphmill.llm import linking, passages
from glyphmill.llm.batches import add_columns
from glyphmill.llm.linking import ROW_KEY
from glyphmill.llm.ragged import Ragged
from glyphmill.llm.sketches import Banding, minhash_sketch
from glyphmill.llm.words import shingle_sets
from glyphmill.llm.workspace import Workspace, workspace

SKETCH_SCHEMA = f"paragraphs array<struct<start int, length int, {linking.FINGERPRINT_SCHEMA}>>, outline {passages.OUTLINE_SCHEMA}"


class SubstringDedup:
    """Deduplicate paragraphs with MinHash LSH, and other passages with exact substring matching.

    A paragraph is a line of at least ``min_words`` words. LSH candidate pairs are linked if the exact Jaccard
    similarity of their shingles is at least ``threshold``. Bands are tuned to find a pair at the threshold with
    probability ``recall``. In each connected component, only the paragraphs with the smallest doc_id are kept.

    Paragraph matching misses passages embedded in another paragraph or split across short lines. With
    ``inside_paragraphs``, any ``min_words`` consecutive words are also removed if a document with a smaller doc_id
    contains them outside its own removed paragraphs. Exact duplicates of whole texts that long are removed too.

    Words are split on ASCII whitespace and ASCII letters are lowercased. Duplicates within a document are not removed.
    """

    def __init__(
        self,
        min_words: int = 50,
        shingle_words: int = 5,
        threshold: float = 0.75,
        sketch_size: int = 80,
        recall: float = 0.999,
        inside_paragraphs: bool = True,
    ) -> None:
        if min_words < 1:
            raise ValueError(f"min_words must be at least 1, not {min_words}")
        self.min_words = min_words
        self.inside_paragraphs = inside_paragraphs
        self.similarity = linking.SimilarityConfig(shingle_words, threshold)
        self.banding = Banding.tuned(sketch_size, threshold, recall)

    def apply(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return every row with its deduplicated text, ``removed_chars`` and ``removed_spans``.

        Spans are byte offsets into the original text, and the whitespace around them is preserved. Null or empty texts
        and rows with a null id are unchanged. Rows that share an id are not deduplicated against each other. Texts are
        never truncated, and empty input gives empty output. Other columns are preserved unless their names conflict
        with the two new columns.
        """
        with workspace(docs.sparkSession, "substring-dedup") as work:
            removals = work.export(
                self._removals(linking.select_keyed_texts(docs, id_col, text_col), work)
            )

        temp_col = f"_{uuid.uuid4().hex}"
        text = col(text_col)
        removal = col(temp_col)
        join_condition = (col(id_col) == removal["doc_id"]) & (
            xxhash64(text) == removal["text_hash"]
        )
        joined_df = docs.join(
            removals.lookup.select(struct("*").alias(temp_col)), join_condition, "left"
        )
        spans = coalesce(removal["spans"], array())
        removed_text = _concat_byte_ranges(text, spans["start"], spans["end"])
        removed_chars = (
            when(removal.isNull(), 0).otherwise(length(removed_text)).cast("long")
        )
        # Use two projections: in a single one, the lambdas would resolve to the updated text instead of the original.
        annotated_df = joined_df.withColumns(
            {"removed_chars": removed_chars, "removed_spans": spans}
        )
        deduped_text = when(removal.isNull(), text).otherwise(
            _remove_spans(text, spans)
        )
        return annotated_df.withColumn(text_col, deduped_text).drop(temp_col)

    def _removals(self, texts: DataFrame, work: Workspace) -> DataFrame:
        texts = texts.where(col("doc_id").isNotNull())
        sketch_df = add_columns(texts, col("text"), SKETCH_SCHEMA, lambda: self._sketch)
        # Use a single table with one row per paragraph, storing each document's outline on its first row.
        exploded_df = sketch_df.select(
            *ROW_KEY,
            "outline",
            posexplode_outer("paragraphs").alias("place", "paragraph"),
        )
        outline = when(zeroifnull("place") == 0, col("outline")).alias("outline")
        node_id = monotonically_increasing_id().alias("node")
        staged_df = work.store(
            exploded_df.select(*ROW_KEY, "paragraph.*", outline, node_id)
        ).df

        paragraphs_df = staged_df.where(col("size").isNotNull()).drop("outline")
        clustered_df = linking.cluster_spans(
            paragraphs_df, texts, self.similarity, work
        )
        duplicates_df = clustered_df.where(col("doc_id") > col("first_doc_id"))
        removals = work.store(
            _merge_overlapping_spans(
                duplicates_df.withColumn("end", col("start") + col("length"))
            )
        )
        if not self.inside_paragraphs:
            return removals.df
        outlines_df = staged_df.select(*ROW_KEY, "outline.*")
        passages_df = passages.find_repeated_passages(
            outlines_df, texts, removals, self.min_words, work
        )
        return _merge_overlapping_spans(
            passages_df.unionByName(removals.df.select(*ROW_KEY, inline("spans")))
        )

    def _sketch(self, texts: pa.Array) -> dict:
        text_bytes = Ragged.of_text(texts)
        words = linking.split_lowercase_words(texts)
        word_hashes = words.hashes()
        line_breaks = np.searchsorted(
            words.starts, np.flatnonzero(text_bytes.values == ord("\n"))
        )
        lines = Ragged(word_hashes.values, np.union1d(line_breaks, words.offsets))
        paragraph_indices = np.flatnonzero(lines.sizes >= self.min_words)
        first_words = lines.offsets[paragraph_indices]
        last_words = lines.offsets[paragraph_indices + 1] - 1
        starts = Ragged(
            words.starts[first_words], np.searchsorted(first_words, words.offsets)
        )

        shingles = shingle_sets(
            lines.take(paragraph_indices), self.similarity.shingle_words
        )
        paragraphs = {
            "start": starts.values - text_bytes.offsets[starts.owners],
            "length": words.ends[last_words] - starts.values,
            **linking.compute_fingerprints(shingles, minhash_sketch, self.banding),
        }
        return {
            "paragraphs": starts.holding(
                pa.record_batch(paragraphs).to_struct_array()
            ).to_lists(),
            "outline": passages.compute_outlines(
                text_bytes, words, word_hashes, self.min_words
            ),
        }


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping spans into a sorted ``spans`` array per row key. Its size is bounded by the text length."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked_df = spans_df.withColumn(
        "opens", when(col("start") > coalesce(prev_end, lit(-1)), col("start"))
    )
    by_span = marked_df.withColumn("start", F.max("opens").over(window)).groupBy(
        *ROW_KEY, "start"
    )
    by_row = by_span.agg(F.max("end").alias("end")).groupBy(*ROW_KEY)
    return by_row.agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))


def _concat_byte_ranges(text: Column, starts: Column, ends: Column) -> Column:
    """Concatenate the ``[start, end)`` byte ranges of ``text`` into one string.

    Spark copies the whole text for each column reference, so it is referenced once and bound to a lambda variable.
    """

    def extract_ranges(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(transform(array(text.cast("binary")), extract_ranges)[0], "")


def _remove_spans(text: Column, spans: Column) -> Column:
    return _concat_byte_ranges(
        text,
        array_prepend(spans["end"], 0),
        array_append(spans["start"], octet_length(text)),
    )
