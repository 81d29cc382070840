"""Incrementally ingest the scan and label streams into the image table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from glyphmill.network import DIGIT_CLASSES, DIGIT_SHAPE, Shape
from glyphmill.operators.ingest import validate_images
from glyphmill.operators.labels import attach_labels, current_labels
from glyphmill.sources import schemas
from glyphmill.sources.deliveries import PARTITIONS, StoredDelivery, with_partitions
from glyphmill.sources.versions import KeyedTable
from glyphmill.streaming.files import AVAILABLE_NOW, Pace, deduplicate_stream


class StreamingImageTable:
    """An image table stored in two parts: pixels, appended once per image, and labels, upserted as they change.

    Label corrections never rewrite pixels, and neither stream blocks the other or keeps images in its state store.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._images = StoredDelivery(spark, f"{path}/images")
        self._labels = KeyedTable(
            spark, f"{path}/labels", "image_id bigint, label int", "image_id"
        )

    def follow_scans(
        self, scans_path: str, shape: Shape = DIGIT_SHAPE, pace: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        scans = pace.read(self.spark, scans_path, schemas.RAW_IMAGES).select(
            "image_id", "pixels", "split"
        )
        images = deduplicate_stream(scans, ["image_id"]).withColumn(
            "label", lit(None).cast("int")
        )
        writer = (
            with_partitions(validate_images(images, shape))
            .writeStream.format("parquet")
            .partitionBy(*PARTITIONS)
        )
        return pace.start(
            self.spark,
            writer.option("path", self._images.path),
            f"{self.path}/checkpoints/scans",
        )

    def follow_labels(
        self,
        labels_path: str,
        n_classes: int = DIGIT_CLASSES,
        pace: Pace = AVAILABLE_NOW,
    ) -> StreamingQuery:
        labels = current_labels(
            pace.read(self.spark, labels_path, schemas.RAW_LABELS), n_classes
        )
        writer = labels.writeStream.outputMode("update").foreachBatch(
            self._labels.upsert
        )
        return pace.start(self.spark, writer, f"{self.path}/checkpoints/labels")

    def read(self) -> DataFrame:
        """Return (image_id, data, label, split) for every valid image ingested so far."""
        labelled = attach_labels(
            self._images.accepted().drop("label"), self._labels.read(), how="left"
        )
        return labelled.select("image_id", "data", "label", "split")

    def quarantined(self) -> DataFrame:
        return self._images.quarantined()
