"""Queries that run each corpus operator with production settings, given a SparkSession and a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size

from glyphmill.llm import chat, language, packing, pieces, quality, token_files, warc
from glyphmill.llm.near_duplicates import NearDuplicates
from glyphmill.llm.neighbours import NeighbourIndex
from glyphmill.llm.substring_dedup import SubstringDedup
from glyphmill.llm.tables import read_corpus
from glyphmill.llm.tokenizer import resolve_tokenizer_path
from glyphmill.sources.folders import table_path
from glyphmill.sources.tables import spread

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus(spark, data_dir, "documents"))


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write all documents as token files, then read them back to report each document's offset, length and checksum."""
    output_dir = table_path(spark, output, "tokens")
    docs = read_corpus(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return chat.format_chats(read_corpus(spark, data_dir, "conversations"))


def length_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document's token sequences to a length bucket, batch and slot."""
    counts_df = packing.count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return packing.pack_by_length(counts_df)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that appear in an earlier document, and report the removed spans."""
    deduped_df = SubstringDedup().apply(_read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "text", "removed_chars", "removed_spans")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% ``held_out`` split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = language.fit_language_model(
        read_corpus(spark, data_dir, "documents").where(~is_held_out)
    )
    predictions_df = language.identify_language(_read_documents(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return NearDuplicates().groups(_read_documents(spark, data_dir))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each embedding whose id is divisible by ``query_every``.

    Self-matches are excluded.
    """
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    index = NeighbourIndex.build(vectors_df)
    queries_df = vectors_df.where(col("vec_id") % query_every == 0)
    tuning = index.tune(queries_df, k)
    return index.search(queries_df, k, tuning.probes).withColumn(
        "measured_recall", lit(tuning.recall)
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, then read back each page's record metadata."""
    output_dir = table_path(spark, output, "archive")
    warc.WarcWriter().write(read_corpus(spark, data_dir, "pages"), output_dir)
    records_df = warc.read_archive(spark, output_dir, with_html=False)
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.judge_quality(_read_documents(spark, data_dir), report=report)
    base_failed = quality.too_few_words(quality_df) | quality.repeats_itself(quality_df)
    return quality_df.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of the ids and the decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = pieces.encode_pieces(
        _read_documents(spark, data_dir), model_path, add_end=True, round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
