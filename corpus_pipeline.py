"""Corpus preprocessing pipeline: filter, deduplicate and pack raw documents into training batches.

Each stage takes a SparkSession, the previous stage's output and the corpus directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from glyphmill.llm import language, packing, quality
from glyphmill.llm.near_duplicates import NearDuplicates
from glyphmill.llm.queries import BYTE_TOKENIZER
from glyphmill.llm.substring_dedup import SubstringDedup
from glyphmill.llm.tables import read_corpus
from glyphmill.llm.tokenizer import resolve_tokenizer_path
from glyphmill.sources.folders import has_success_marker, make_unique_path, publish
from glyphmill.sources.tables import spread

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts fail the minimum word count."""
    return quality.judge_quality(spread(docs)).where("kept").select(DOCUMENT_COLUMNS)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the documents' labels and keep the documents it classifies confidently.

    A null ``lang`` is filled with the prediction. Texts with no letters are dropped. If no document is labelled, all
    other texts are kept.
    """
    predictions = language.identify_language(
        spread(docs), language.fit_language_model(docs)
    )
    accepted_docs = predictions.where(~col("rejected"))
    return accepted_docs.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of exact or near duplicates. Rows with no ID or no words pass through."""
    return NearDuplicates().drop(spread(docs)).select(DOCUMENT_COLUMNS)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Other rows, including those with a null text or ID, are unchanged.
    """
    deduplicated_docs = SubstringDedup().apply(spread(docs))
    is_changed = col("removed_chars") > 0
    filtered_docs = deduplicated_docs.where(~is_changed | col("text").rlike(r"\S"))
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return filtered_docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's token sequences to batch positions. A null text yields only the EOS token."""
    return packing.pack_by_length(
        packing.count_tokens(spread(docs), resolve_tokenizer_path(BYTE_TOKENIZER))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_batches),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes to its own subdirectory of ``output`` (by
    default a new shared directory), which the next stage reads. Non-document columns are dropped, and empty input
    produces an empty result.

    Existing stage output is an error unless ``resume`` is set. In that case it is assumed to come from an interrupted
    run on the same documents, and only the remaining stages are run.
    """
    output_dir = output or make_unique_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        resume = resume and has_success_marker(spark, path)
        if not resume:
            publish(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="a folder with documents.parquet")
    parser.add_argument(
        "output", help="the folder in which each stage stores its result"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the stages that a stopped run finished",
    )
    args = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    ).getOrCreate() as spark:
        run(spark, args.corpus, args.output, args.resume)


if __name__ == "__main__":
    main()
