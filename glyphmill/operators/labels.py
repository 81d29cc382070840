"""Resolve each image's current label from a history of labels and corrections, and join labels to images by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    unix_micros,
    when,
)

from glyphmill.functions.classes import is_valid_label
from glyphmill.network import DIGIT_CLASSES


def label_precedence(classes: int = DIGIT_CLASSES) -> Column:
    """Return a numeric sort key that orders label rows by timestamp, then label; null for an invalid label.

    The key modulo ``classes`` is the label. Taking the maximum of a number allows hash aggregation,
    whereas the maximum of a (timestamp, label) struct would sort every row.
    """
    return when(
        is_valid_label(col("label"), classes),
        unix_micros("labelled_at") * classes + col("label"),
    )


def _current_label(classes: int) -> Column:
    return (
        pmod(F.max(label_precedence(classes)), lit(classes)).cast("int").alias("label")
    )


def current_labels(label_history: DataFrame, classes: int = DIGIT_CLASSES) -> DataFrame:
    """Return (image_id, label) with each image's latest valid label, the largest on a tie. Supports streaming input."""
    return (
        label_history.where(is_valid_label(col("label"), classes))
        .groupBy("image_id")
        .agg(_current_label(classes))
    )


def attach_labels(
    df: DataFrame, labels: DataFrame, key: str = "image_id", how: str = "inner"
) -> DataFrame:
    """Join labels on ``key``, independent of row order. ``labels`` must have one row per key.

    Both sides grow with the data, so the join strategy is left to Spark.
    """
    return df.join(labels.select(key, "label"), key, how)


def label_coverage(
    images: DataFrame, label_history: DataFrame, classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Return the current label, distinct valid label count and status of each image_id in either table."""
    label = col("label")
    label_bit = call_function("shiftleft", lit(1).cast("long"), label % 64)
    n_distinct_labels = sum(
        bit_count(
            bit_or(
                when(
                    label.between(offset, min(offset + 64, classes) - 1), label_bit
                ).otherwise(0)
            )
        )
        for offset in range(0, classes, 64)
    )
    labels = label_history.groupBy("image_id").agg(
        _current_label(classes), n_distinct_labels.alias("n_labels")
    )
    image_ids = images.select("image_id").distinct().withColumn("delivered", lit(True))
    status = (
        when(col("delivered").isNull(), "no_image")
        .when(label.isNull(), "unlabelled")
        .otherwise("labelled")
    )
    return image_ids.join(labels, "image_id", "full").select(
        "image_id",
        "label",
        coalesce("n_labels", lit(0)).alias("n_labels"),
        status.alias("status"),
    )
