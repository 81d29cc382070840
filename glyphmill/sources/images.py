"""Read and write the image and prediction tables as Parquet."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from glyphmill.functions.classes import extract_label
from glyphmill.functions.tensors import array_depth, flattened
from glyphmill.network import DIGIT_CLASSES, DIGIT_SHAPE, Shape
from glyphmill.sources import schemas
from glyphmill.sources.folders import read_text, write_text

SPLITS = ("train", "test")
SHAPE_FILE = "_image_shape.json"


def split_partition_value(split: Column) -> Column:
    """Return a split's partition value. Unknown splits map to ``other`` to keep dirty values out of folder names."""
    return when(split.isin(*SPLITS), split).otherwise("other")


def write_shape(spark: SparkSession, path: str, shape: Shape) -> None:
    write_text(spark, f"{path}/{SHAPE_FILE}", json.dumps(list(shape)))


def read_shape(spark: SparkSession, path: str) -> Shape | None:
    text = read_text(spark, f"{path}/{SHAPE_FILE}")
    return tuple(json.loads(text)) if text else None


def _resolve_shape(spark: SparkSession, path: str, shape: Shape | None) -> Shape:
    stored_shape = read_shape(spark, path)
    if stored_shape and shape and stored_shape != tuple(shape):
        raise ValueError(
            f"{path} holds images of shape {stored_shape}, not {tuple(shape)}"
        )
    return stored_shape or shape or DIGIT_SHAPE


def write_examples(
    examples: DataFrame, path: str, shape: Shape = DIGIT_SHAPE, mode: str = "overwrite"
) -> None:
    """Write (image_id, data, label, split) and the image shape, partitioned by split to enable partition pruning.

    ``data`` may be nested and of any numeric type; it is stored as flat, unscaled floats.
    """
    spark = examples.sparkSession
    if mode != "overwrite":
        _resolve_shape(spark, path, shape)
    flat_data = flattened(col("data"), array_depth(examples.schema["data"].dataType))
    output_df = examples.select(
        col("image_id").cast("bigint"),
        flat_data.cast("array<float>").alias("data", metadata={"shape": list(shape)}),
        col("label").cast("int"),
        "split",
        split_partition_value(col("split")).alias("split_folder"),
    )
    output_df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(
        "split_folder"
    ).parquet(path)
    write_shape(spark, path, shape)


def read_examples(
    spark: SparkSession, path: str, shape: Shape | None = None, split: str | None = None
) -> DataFrame:
    """Read an image table, with the image shape in the ``data`` column metadata. Fails on a shape mismatch.

    Digit tables with the legacy schema are also supported. Their keys and splits are null, so they can be scored
    and evaluated as is, but need keys for joins or training.
    """
    stored_df = spark.read.schema(f"{schemas.EXAMPLES}, y_true array<float>").parquet(
        path
    )
    if split is not None:
        stored_df = stored_df.where(col("split") == split)
        if "split_folder" in stored_df.columns:
            stored_df = stored_df.where(
                col("split_folder") == split_partition_value(lit(split))
            )
    label = coalesce("label", extract_label(col("y_true"))).alias("label")
    examples = stored_df.select("image_id", "data", label, "split")
    return examples.withMetadata(
        "data", {"shape": list(_resolve_shape(spark, path, shape))}
    )


def load_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read the rows that exactly match ``split``. Other partitions are pruned."""
    return read_examples(spark, path, split=split)


def read_keyless(
    spark: SparkSession, path: str, n_classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Read a table with the legacy (data, y_true) schema as (data, label)."""
    stored_df = spark.read.schema(schemas.KEYLESS_IMAGES).parquet(path)
    return stored_df.select(
        "data", extract_label(col("y_true"), n_classes).alias("label")
    )


def write_predictions(scored_df: DataFrame, path: str) -> None:
    """Write each probability vector with its key and label, if present, overwriting any existing output."""
    passthrough_cols = [
        name for name in ("image_id", "label") if name in scored_df.columns
    ]
    scored_df.select(
        *passthrough_cols, col("prediction").cast("array<float>")
    ).write.mode("overwrite").parquet(path)


def read_predictions(spark: SparkSession, path: str, by_run: bool = False) -> DataFrame:
    """Read stored predictions as (image_id, label, prediction); missing columns are read as null.

    Set ``by_run`` for a table with multiple scoring runs to include ``run_id``, which is part of its key.
    """
    return spark.read.schema(
        f"run_id bigint, {schemas.PREDICTIONS}" if by_run else schemas.PREDICTIONS
    ).parquet(path)
