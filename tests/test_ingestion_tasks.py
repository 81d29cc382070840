"""Ingestion bounds the number of images per task, regardless of input size or key skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, spark_partition_id

from glyphmill.operators import ingest
from tests.test_plan_shapes import shuffled_types


def make_triaged_delivery(spark, n_images, n_copies):
    """Build and validate a delivery of 1x2 images, with ``n_copies`` duplicates of image 0 and labels for even ids."""
    key = greatest(col("id") - n_copies, lit(0))
    pixels = array(array(key, key + 1)).cast("array<array<smallint>>")
    scans = spark.range(n_images + n_copies).withColumns(
        {"image_id": key, "pixels": pixels, "split": lit("train")}
    )
    labels = spark.range(0, n_images, 2).select(
        col("id").alias("image_id"), (col("id") % 10).alias("label")
    )
    return ingest.validate_delivery(scans, labels, (1, 2, 1))


@pytest.mark.parametrize("n_copies", [0, 20, 5000])
def test_images_per_task_are_bounded(spark, monkeypatch, n_copies):
    monkeypatch.setattr(ingest, "IMAGES_PER_TASK", 100)
    images = make_triaged_delivery(spark, 4000, n_copies)
    expected = [
        (key, [key, key + 1], None if key % 2 else key % 10) for key in range(4000)
    ]
    assert sorted(images.select("image_id", "data", "label").collect()) == expected
    assert (
        images.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 150
    )


@pytest.mark.parametrize(("n_copies", "n_shuffles"), [(20, 1), (5000, 2)])
def test_only_skewed_image_ids_add_a_shuffle(spark, monkeypatch, n_copies, n_shuffles):
    monkeypatch.setattr(ingest, "IMAGES_PER_TASK", 100)
    assert (
        sum(
            "smallint" in schema
            for schema in shuffled_types(make_triaged_delivery(spark, 4000, n_copies))
        )
        == n_shuffles
    )
