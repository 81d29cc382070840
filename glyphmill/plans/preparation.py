"""Validate, convert, write and batch images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from glyphmill.jobs import ingestion
from glyphmill.network import DIGIT_SHAPE, Shape
from glyphmill.operators import batching, ingest, labels, tensors
from glyphmill.plans.inputs import Inputs
from glyphmill.sources import images
from glyphmill.sources.folders import make_unique_path, table_path


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the image table using its declared schema, with the image shape in the metadata of ``data``."""
    return images.read_examples(spark, Inputs(spark, data_dir).path("examples"))


def load_split(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Read one split of the image table using predicate pushdown."""
    return images.load_split(spark, Inputs(spark, data_dir).path("examples"), split)


def write_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the image table partitioned by split and read it back. All rows and values are preserved, valid or not."""
    path = table_path(spark, output, "examples")
    images.write_examples(Inputs(spark, data_dir).spread("examples"), path)
    return images.read_examples(spark, path)


def validate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw images that are invalid network inputs, each with its size and first validation error."""
    return ingest.find_invalid_images(Inputs(spark, data_dir).read("raw_images"))


def count_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and valid rows in the image table, grouped by split and label exactly as stored."""
    return ingest.count_examples(
        Inputs(spark, data_dir).read("examples"), by=["split", "label"]
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw images to their current labels, including unmatched images and labels."""
    inputs = Inputs(spark, data_dir)
    return labels.label_coverage(inputs.read("raw_images"), inputs.read("raw_labels"))


def _read_valid_grids(inputs: Inputs) -> DataFrame:
    valid_scans = ingest.filter_valid_scans(inputs.read("raw_images"))
    return ingest.deduplicate_images(
        valid_scans.select("image_id", col("pixels").alias("tensor"))
    )


def cast_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw pixel grids, valid or not, and cast them to floats without scaling."""
    grids = ingest.deduplicate_images(
        Inputs(spark, data_dir).read("raw_images").select("image_id", "pixels")
    )
    return tensors.cast_tensor(grids, "pixels")


def flatten_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid pixel grid into a row-major vector of floats."""
    flat = tensors.flatten_tensor(_read_valid_grids(Inputs(spark, data_dir)), "tensor")
    return tensors.cast_tensor(flat, "tensor").withColumnRenamed("tensor", "data")


def add_channel_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid image as a 28x28x1 float tensor, with its label as a single-element float array."""
    inputs = Inputs(spark, data_dir)
    df = labels.attach_labels(
        _read_valid_grids(inputs), inputs.labels(), how="left"
    ).withColumnRenamed("label", "y_true")
    for column in ("tensor", "y_true"):
        df = tensors.add_channel_axis(tensors.cast_tensor(df, column), column)
    return df


def reshape_tensor(
    spark: SparkSession, data_dir: str, shape: Shape = DIGIT_SHAPE, strict: bool = False
) -> DataFrame:
    """Return each example's length and, if the length matches ``shape``, its data as a nested tensor."""
    examples = Inputs(spark, data_dir).spread("examples")
    flat = examples.select(
        "image_id", array_size("data").alias("n_values"), col("data").alias("tensor")
    )
    return tensors.reshape_tensor(flat, "tensor", shape, strict)


def ingest_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw images into a flattened, labelled image table, quarantine invalid ones, and read the table back."""
    path = table_path(spark, output, "delivery")
    result = ingestion.ingest_images(
        spark, *Inputs(spark, data_dir).delivery_paths(), path
    )
    return images.read_examples(spark, result.images_path)


def add_image_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the keyless image table to the keyed schema so it can be used for joins and training."""
    path = table_path(spark, output, "keyed_images")
    return ingestion.add_image_keys(
        spark, Inputs(spark, data_dir).path("keyless_images"), path
    ).drop("split")


def merge_image_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw images into a stored copy of the image table, so that rescans replace their existing rows."""
    inputs = Inputs(spark, data_dir)
    output = output or make_unique_path(spark, "merged-images")
    target_table = ingestion.ImageTable(spark, f"{output}/images")
    if not target_table.exists():
        target_table.create(inputs.spread("examples"))
    target_table.merge(*inputs.delivery_paths(), f"{output}/quarantine")
    return target_table.read()


def assign_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 32
) -> DataFrame:
    """Assign each training example a mini-batch and a position within it, in key order."""
    return batching.assign_batches(
        Inputs(spark, data_dir).training().select("image_id"), batch_size=batch_size
    )


def shard_examples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    workers: int = 2,
    batch_size: int = 32,
) -> DataFrame:
    """Shard each mini-batch across workers, write one directory per worker, and summarise the written shards."""
    path = table_path(spark, output, "shares")
    shards = batching.shard_examples(
        Inputs(spark, data_dir).training(), workers=workers, batch_size=batch_size
    )
    batching.write_shards(shards, path)
    return batching.describe_shards(batching.read_shards(spark, path))
