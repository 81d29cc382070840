"""Schemas and reader for the corpus tables, each stored as a Parquet file or directory named NAME.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphmill.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name])
