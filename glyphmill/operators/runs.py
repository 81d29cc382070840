"""Operators on stored predictions from multiple scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
)

from glyphmill.operators.evaluation import with_accuracy_pct
from glyphmill.operators.labels import attach_labels
from glyphmill.operators.scoring import decode_class

MAX_BROADCAST_BYTES = 32 << 20
TAG_ROW_BYTES = 32
NUM_SALT_BUCKETS = 256


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate by run and image. Each image then has at most one row per run, which prevents join skew."""
    return predictions.dropDuplicates(["run_id", "image_id"])


def distinct_prediction_vectors(predictions: DataFrame) -> DataFrame:
    """Deduplicate prediction vectors, leaving them partitioned by image so a label join does not reshuffle them.

    As in ``distinct_predictions``, duplicates are dropped before the shuffle. Each image's array has one entry per run.
    """
    by_image = predictions.groupBy("image_id").agg(
        collect_set(struct("run_id", "prediction")).alias("vectors")
    )
    return by_image.select("image_id", inline("vectors"))


def decoded_predictions(predictions: DataFrame) -> DataFrame:
    """Replace each vector with its class and confidence before deduplicating, so vectors are never shuffled."""
    return distinct_predictions(decode_class(predictions).drop("prediction"))


def with_model_tags(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each run's ``model_tag``; null for a run that is missing from ``runs``.

    Predictions may be heavily skewed by run, so they are never shuffled on run_id alone: the tags are broadcast if
    their estimated size is small enough, and otherwise the join is salted.
    """
    tags = runs.select("run_id", "model_tag")
    estimated_bytes = tags.agg(
        F.sum(coalesce(octet_length("model_tag"), lit(0)) + TAG_ROW_BYTES)
    ).first()[0]
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        return predictions.join(broadcast(tags), "run_id", "left")
    salted_predictions = predictions.withColumn(
        "_salt", pmod(F.hash("image_id"), lit(NUM_SALT_BUCKETS))
    )
    replicated_tags = tags.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_predictions.join(replicated_tags, ["run_id", "_salt"], "left").drop(
        "_salt"
    )


def run_accuracy(
    predictions: DataFrame, labels: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Compute the scored, labelled and correctly classified image counts and accuracy_pct for each run.

    If ``runs`` is given, model_tag is added and runs with no predictions appear with zero counts.
    """
    counts = (
        attach_labels(decoded_predictions(predictions), labels, how="left")
        .groupBy("run_id")
        .agg(
            count("*").alias("n_predictions"),
            count("label").alias("n"),
            count_if(col("predicted") == col("label")).alias("n_correct"),
        )
    )
    if runs is not None:
        counts = (
            runs.select("run_id", "model_tag")
            .join(counts, "run_id", "full")
            .fillna(0, counts.columns[1:])
        )
    return with_accuracy_pct(counts)


def prediction_changes(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Count, per run, changes from each image's previous prediction, and how many are fixes or regressions."""
    predicted = col("predicted")
    previous = col("previous")
    label = col("label")
    decoded = distinct_predictions(
        decode_class(predictions).drop("prediction").where(predicted.isNotNull())
    )
    window = Window.partitionBy("image_id").orderBy("scored_at", "run_id")
    with_previous = decoded.withColumn("previous", lag(predicted).over(window))
    has_changed = predicted != previous
    return (
        attach_labels(with_previous, labels, how="left")
        .groupBy("run_id")
        .agg(
            count("*").alias("n"),
            count(previous).alias("n_compared"),
            count_if(has_changed).alias("n_changed"),
            count_if(has_changed & (predicted == label)).alias("n_repaired"),
            count_if(has_changed & (previous == label)).alias("n_broken"),
        )
    )
