"""Transform incoming pixel grids into rows of the image table."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from glyphmill.functions.classes import is_valid_label
from glyphmill.functions.tensors import (
    flatten_grid,
    grid_validation_error,
    is_valid_input,
)
from glyphmill.network import DIGIT_CLASSES, DIGIT_SHAPE, Shape
from glyphmill.operators.labels import attach_labels
from glyphmill.sources.images import SPLITS

# Target task size (about 100 MB of digit images). Deduplicating and writing by split both sort the pixel data.
IMAGES_PER_TASK = 32_768


def deduplicate_images(rows: DataFrame) -> DataFrame:
    """Deduplicate by image_id. Duplicates are also dropped before the shuffle, so hot keys stay cheap."""
    return rows.dropDuplicates(["image_id"])


def filter_valid_scans(scans: DataFrame, shape: Shape = DIGIT_SHAPE) -> DataFrame:
    """Keep scans with the expected shape and no null pixels, adding ``data`` as flat floats. Does not deduplicate."""
    return scans.where(grid_validation_error(col("pixels"), shape).isNull()).withColumn(
        "data", flatten_grid(col("pixels"))
    )


def find_invalid_images(scans: DataFrame, shape: Shape = DIGIT_SHAPE) -> DataFrame:
    """Return the size and first validation error of each image that is invalid for this input shape."""
    n_values = aggregate(
        "pixels", lit(0), lambda acc, row: acc + coalesce(array_size(row), lit(0))
    )
    validated = scans.select(
        "image_id",
        array_size("pixels").alias("n_rows"),
        n_values.alias("n_values"),
        grid_validation_error(col("pixels"), shape).alias("fault"),
    )
    return validated.where(col("fault").isNotNull()).distinct()


def _rejection_reason(shape: Shape) -> Column:
    """Return a scan's rejection reason: its grid validation error, else 'split' for an unknown split; null if valid."""
    is_known_split = coalesce(col("split").isin(*SPLITS), lit(False))
    return coalesce(
        grid_validation_error(col("pixels"), shape), when(~is_known_split, "split")
    )


def _deduplicate_and_label(scans: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate scans and join labels. Both steps share one shuffle, while the pixels are still small integers.

    Pixels compress so well that tasks sized by stored or shuffled bytes would sort gigabytes, so the partition count
    is derived from the key counts instead. Hot keys, with enough duplicates to fill much of a task, are deduplicated
    before the shuffle.
    """
    grids = scans.select("image_id", "pixels", "split")
    key_counts = grids.groupBy("image_id").count()
    is_hot_key = col("count") > IMAGES_PER_TASK // 4
    n_rows, n_hot_keys = key_counts.agg(
        F.sum(when(is_hot_key, 1).otherwise(col("count"))), count_if(is_hot_key)
    ).first()
    if n_hot_keys:
        hot_keys = broadcast(
            key_counts.where(is_hot_key).select(col("image_id").alias("_frequent"))
        )
        join_condition = col("image_id").eqNullSafe(col("_frequent"))
        hot_key_grids, other_grids = (
            grids.join(hot_keys, join_condition, how) for how in ("semi", "anti")
        )
        grids = other_grids.unionByName(deduplicate_images(hot_key_grids))
    n_partitions = max(
        scans.sparkSession.sparkContext.defaultParallelism,
        ceil((n_rows or 0) / IMAGES_PER_TASK),
    )
    images = deduplicate_images(grids.repartition(n_partitions, "image_id"))
    return attach_labels(
        images, labels.repartition(n_partitions, "image_id"), how="left"
    )


def get_accepted_images(
    scans: DataFrame, labels: DataFrame, shape: Shape = DIGIT_SHAPE
) -> DataFrame:
    """Return (image_id, data, label, split) for each valid image whose split is exactly 'train' or 'test'."""
    grids = _deduplicate_and_label(
        scans.where(_rejection_reason(shape).isNull()), labels
    )
    return grids.select(
        "image_id", flatten_grid(col("pixels")).alias("data"), "label", "split"
    )


def get_rejected_images(scans: DataFrame, shape: Shape = DIGIT_SHAPE) -> DataFrame:
    """Return (image_id, reason, split, pixels) for each image with an invalid grid or split."""
    validated = scans.select(
        "image_id", _rejection_reason(shape).alias("reason"), "split", "pixels"
    )
    return deduplicate_images(validated.where(col("reason").isNotNull()))


def validate_images(
    images: DataFrame, shape: Shape = DIGIT_SHAPE, require_label: bool = False
) -> DataFrame:
    """Mark each (image_id, pixels, label, split) row as accepted or rejected, so both can be written in one pass.

    An accepted image gets flattened ``data`` and a null ``reason``. A rejected one keeps its ``pixels`` and gets the
    first reason that applies: its grid validation error, 'split' or, if labels are required, 'unlabelled'.
    """
    reason = _rejection_reason(shape)
    if require_label:
        reason = coalesce(reason, when(col("label").isNull(), "unlabelled"))
    is_accepted = col("reason").isNull()
    return images.withColumn("reason", reason).select(
        "image_id",
        when(is_accepted, flatten_grid(col("pixels"))).alias("data"),
        "label",
        "split",
        "reason",
        when(~is_accepted, col("pixels")).alias("pixels"),
    )


def validate_delivery(
    scans: DataFrame,
    labels: DataFrame,
    shape: Shape = DIGIT_SHAPE,
    require_label: bool = False,
) -> DataFrame:
    """Deduplicate incoming scans, join their labels and apply ``validate_images``."""
    return validate_images(_deduplicate_and_label(scans, labels), shape, require_label)


def filter_valid_examples(examples: DataFrame, shape: Shape = DIGIT_SHAPE) -> DataFrame:
    """Keep rows whose ``data`` has exactly the length that ``shape`` requires and only finite values."""
    return examples.where(is_valid_input(col("data"), shape))


def filter_labelled_examples(
    examples: DataFrame, split: str | None = None, classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Keep rows with a valid class label, optionally restricted to one split."""
    if split is not None:
        examples = examples.where(col("split") == split)
    return examples.where(is_valid_label(col("label"), classes))


def filter_training_examples(
    examples: DataFrame, shape: Shape = DIGIT_SHAPE, classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Keep the valid, labelled rows of the 'train' split."""
    return filter_valid_examples(
        filter_labelled_examples(examples, "train", classes), shape
    )


def count_examples(
    examples: DataFrame, by: Sequence[str] = (), shape: Shape = DIGIT_SHAPE
) -> DataFrame:
    """Count all rows (n) and valid network inputs (n_usable) per group."""
    return examples.groupBy(*by).agg(
        count("*").alias("n"),
        count_if(is_valid_input(col("data"), shape)).alias("n_usable"),
    )


def add_keys(rows: DataFrame, key: str = "image_id") -> DataFrame:
    """Add a unique surrogate key to every row, including duplicates, without a shuffle.

    Keys depend on a row's position in its partition, so write the result out before relying on them.
    """
    return rows.select(monotonically_increasing_id().alias(key), "*")
