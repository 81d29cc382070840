"""Batch inference. Images are scored in their input partitions; only the narrow result rows are shuffled."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    forall,
    lit,
    transform,
    when,
    zip_with,
)

from glyphmill.functions.classes import confidence, predicted_class
from glyphmill.functions.inference import MAX_WEIGHTS, probabilities_udf
from glyphmill.network import Network
from glyphmill.operators.ingest import deduplicate_images
from glyphmill.operators.tensors import require_length


def predict(
    images: DataFrame,
    network: Network,
    column: str = "data",
    output: str = "prediction",
    strict: bool = False,
    copies_by: str | None = None,
) -> DataFrame:
    """Add each image's class probabilities in double precision, preserving all other columns.

    ``column`` holds flattened images or 2D pixel arrays. An image with the wrong size or a null or non-finite value
    is invalid and gets a null prediction without affecting other rows. With ``strict``, a flattened image of the
    wrong length raises an error with the actual and expected sizes. ``copies_by`` names a key column that identifies
    duplicates, so a heavily duplicated image is scored once per batch instead of once per row. Also supports
    streaming DataFrames.
    """
    if strict:
        images = require_length(images, column, network.topology.input_shape)
    udf_args = (column, copies_by) if copies_by else (column,)
    return images.withColumn(
        output, probabilities_udf(images.sparkSession, network)(*udf_args)
    )


def _check_weight_limit(networks: Iterable[Network]) -> None:
    if sum(network.topology.n_weights for network in networks) > MAX_WEIGHTS:
        raise ValueError(
            f"together the networks exceed the {MAX_WEIGHTS} weights that a task may hold"
        )


def predict_per_network(
    images: DataFrame,
    networks: Sequence[Network],
    column: str = "data",
    output: str = "predictions",
) -> DataFrame:
    """Add an array with one probability vector per network in a single pass, dropping invalid images."""
    _check_weight_limit(networks)
    vectors = [
        probabilities_udf(images.sparkSession, network)(col(column))
        for network in networks
    ]
    return images.withColumn(output, array(*vectors)).where(
        forall(output, lambda vector: vector.isNotNull())
    )


def predict_with_selected_network(
    spark: SparkSession,
    networks: Mapping[Hashable, Network],
    key_column: str,
    copies_by: str | None = None,
) -> Column:
    """Return class probabilities for ``data`` from the network selected by ``key_column``, or null if none matches.

    The weights are broadcast once, even if the column is reused across DataFrames. See ``predict`` for ``copies_by``.
    """
    _check_weight_limit(networks.values())
    vectors = [
        probabilities_udf(spark, network)(
            when(col(key_column) == key, col("data")), *filter(None, [copies_by])
        )
        for key, network in networks.items()
    ]
    return coalesce(*vectors, lit(None).cast("array<double>"))


def decode_class(scored: DataFrame, column: str = "prediction") -> DataFrame:
    """Add ``predicted`` (argmax, lowest index on ties) and ``confidence`` (maximum probability)."""
    return scored.withColumns(
        {
            "predicted": predicted_class(col(column)),
            "confidence": confidence(col(column)),
        }
    )


def classify(images: DataFrame, network: Network, column: str = "data") -> DataFrame:
    """Add ``prediction``, ``predicted`` and ``confidence``; all are null for an invalid image."""
    return decode_class(predict(images, network, column))


def classify_usable(
    images: DataFrame,
    network: Network,
    column: str = "data",
    copies_by: str | None = None,
) -> DataFrame:
    """Like ``classify``, but drop invalid images. Scoring already detects them, so no pixel-level filter is needed."""
    return decode_class(
        predict(images, network, column, copies_by=copies_by).where(
            col("prediction").isNotNull()
        )
    )


def classify_scans(
    scans: DataFrame, network: Network, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per valid raw image with image_id, the ``carry`` columns, predicted and confidence.

    Deduplication runs after scoring because scoring a few images twice is far cheaper than shuffling all pixel data.
    """
    classified = classify_usable(scans, network, "pixels", copies_by="image_id")
    return deduplicate_images(
        classified.select("image_id", *carry, "predicted", "confidence")
    )


def ensemble_predict(
    images: DataFrame, networks: Sequence[Network], column: str = "data"
) -> DataFrame:
    """Classify valid images by mean probability; ``n_agree`` counts the networks that also predicted that class."""
    class_counts = {network.topology.n_outputs for network in networks}
    if len(class_counts) != 1:
        raise ValueError(
            "an ensemble needs at least one network, and the same classes in all"
        )
    member_predictions = col("_members")
    probability_sums = aggregate(
        member_predictions,
        array_repeat(lit(0.0), class_counts.pop()),
        lambda acc, vector: zip_with(acc, vector, lambda left, right: left + right),
    )
    averaged = predict_per_network(images, networks, column, "_members").withColumns(
        {
            "prediction": transform(
                probability_sums, lambda value: value / len(networks)
            ),
            "_votes": transform(member_predictions, predicted_class),
        }
    )
    n_agree = array_size(F.filter("_votes", lambda vote: vote == col("predicted")))
    return (
        decode_class(averaged).withColumn("n_agree", n_agree).drop("_members", "_votes")
    )
