"""Find groups of near-duplicate documents with fast similarity sketches, LSH banding and exact verification."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from glyphmill.llm import linking
from glyphmill.llm.batches import add_columns
from glyphmill.llm.sketches import Banding, fast_similarity_sketch
from glyphmill.llm.words import shingle_sets
from glyphmill.llm.workspace import Workspace, workspace


class NearDuplicates:
    """Groups documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Every match is verified on the full sets. Bands are tuned so that a pair exactly at the threshold is found with
    probability at least ``recall``; more similar pairs are missed far less often.

    Texts are ASCII-lowercased, split on ASCII whitespace and never truncated. A text with fewer words than a shingle
    forms one shingle. Rows with a null id, null text or no words never match. Rows with duplicate ids are each
    compared by their own text, and empty input returns no rows.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.75,
        sketch_size: int = 128,
        recall: float = 0.99999,
    ) -> None:
        self.similarity = linking.SimilarityConfig(shingle_words, threshold)
        self.banding = Banding.tuned(sketch_size, threshold, recall)

    def groups(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``
        (whether the row has that id) for each row of ``docs``. Other input columns are ignored.
        """
        with workspace(docs.sparkSession, "near-duplicates") as work:
            grouped = self._cluster(docs, id_col, text_col, work).select(
                "doc_id",
                col("size").alias("n_shingles"),
                col("first_doc_id").alias("component_id"),
                col("doc_id").eqNullSafe(col("first_doc_id")).alias("kept"),
            )
            return work.export(grouped).df

    def drop(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Deduplicate to the rows with the smallest id in each group, preserving all columns regardless of name."""
        with workspace(docs.sparkSession, "near-duplicates") as work:
            duplicates = self._cluster(docs, id_col, text_col, work).where(
                col("doc_id") > col("first_doc_id")
            )
            drop_keys = work.export(duplicates.select(*linking.ROW_KEY)).lookup
        join_condition = (docs[id_col] == drop_keys["doc_id"]) & (
            xxhash64(docs[text_col]) == drop_keys["text_hash"]
        )
        return docs.join(drop_keys, join_condition, "left_anti")

    def _cluster(
        self, docs: DataFrame, id_col: str, text_col: str, work: Workspace
    ) -> DataFrame:
        texts = linking.select_keyed_texts(docs, id_col, text_col)
        fingerprinted = add_columns(
            texts, col("text"), linking.FINGERPRINT_SCHEMA, lambda: self._fingerprint
        )
        span_columns = {
            "node": monotonically_increasing_id(),
            "start": lit(0),
            "length": length("text"),
        }
        spans = work.store(fingerprinted.withColumns(span_columns).drop("text")).df
        return linking.cluster_spans(spans, texts, self.similarity, work)

    def _fingerprint(self, texts: pa.Array) -> dict:
        sets = shingle_sets(
            linking.split_lowercase_words(texts).hashes(), self.similarity.shingle_words
        )
        return linking.compute_fingerprints(sets, fast_similarity_sketch, self.banding)
