"""Incrementally update each scoring run's accuracy from out-of-order predictions, labels and corrections.

A label correction must retract results that were already counted, which a stream-stream join cannot do. Instead, the
streams are unioned and a streaming aggregation collects each image's labels and predictions, tagged with their
micro-batch timestamp. For every image updated in a batch, its previous counts are subtracted from the stored totals
and its new counts are added. The cost of a micro-batch is therefore proportional to the number of updated images,
regardless of history size or ID distribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    explode,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from glyphmill.functions.classes import is_valid_label, predicted_class
from glyphmill.network import DIGIT_CLASSES
from glyphmill.operators.evaluation import with_accuracy_pct
from glyphmill.operators.labels import label_precedence
from glyphmill.sources import schemas
from glyphmill.sources.versions import VersionedTable
from glyphmill.streaming.files import AVAILABLE_NOW, Pace

EVENT_KEY = ["image_id", "is_label", "run_id"]
COUNT_COLUMNS = ("n", "n_waiting", "n_correct")
TOTALS_SCHEMA = "run_id bigint, n bigint, n_waiting bigint, n_correct bigint"
NO_CLASS = -1


class StreamingAccuracy:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._totals = VersionedTable(
            spark, f"{path}/accuracy", f"{TOTALS_SCHEMA}, accuracy_pct double"
        )

    def follow(
        self,
        predictions_path: str,
        labels_path: str,
        n_classes: int = DIGIT_CLASSES,
        pace: Pace = AVAILABLE_NOW,
    ) -> StreamingQuery:
        predictions = pace.read(self.spark, predictions_path, schemas.PAST_PREDICTIONS)
        labels = pace.read(self.spark, labels_path, schemas.RAW_LABELS)
        # In a streaming query, this timestamp is constant within a micro-batch and unchanged on replay.
        batch_time = current_timestamp()
        events = _union_events(predictions, labels, n_classes).withColumn(
            "batch_time", batch_time
        )
        event_set = collect_set(
            struct("is_label", "run_id", "value", "batch_time")
        ).alias("events")
        updated = (
            events.groupBy("image_id")
            .agg(event_set)
            .withColumn("batch_time", batch_time)
        )
        writer = (
            _compute_count_deltas(updated, n_classes)
            .writeStream.outputMode("update")
            .foreachBatch(self._add)
        )
        return pace.start(self.spark, writer, f"{self.path}/checkpoint")

    def read(self) -> DataFrame:
        """Return each run's labelled (n) and unlabelled (n_waiting) prediction counts, n_correct and accuracy_pct."""
        return self._totals.latest()

    def _add(self, deltas: DataFrame, batch_id: int) -> None:
        combined = deltas.unionByName(
            self._totals.latest(before=batch_id).drop("accuracy_pct")
        )
        totals = combined.groupBy("run_id").agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
        )
        self._totals.write(with_accuracy_pct(totals), batch_id)


def _union_events(
    predictions: DataFrame, labels: DataFrame, n_classes: int
) -> DataFrame:
    """Union both streams. ``value`` holds the class for a prediction and the precedence for a label."""
    predicted = coalesce(predicted_class(col("prediction")), lit(NO_CLASS)).cast(
        "bigint"
    )
    pred_events = predictions.select(
        "image_id", lit(False).alias("is_label"), "run_id", predicted.alias("value")
    )
    label_events = labels.where(is_valid_label(col("label"), n_classes)).select(
        "image_id",
        lit(True).alias("is_label"),
        lit(0).alias("run_id"),
        label_precedence(n_classes).alias("value"),
    )
    events = pred_events.unionByName(label_events)
    return events.mapInArrow(_preaggregate_events, events.schema)


def _preaggregate_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate predictions and keep each image's highest-precedence label per Arrow batch, before the shuffle."""
    for batch in batches:
        aggregated = (
            pa.table(batch)
            .group_by(EVENT_KEY, use_threads=False)
            .aggregate([("value", "max")])
        )
        yield from aggregated.select([*EVENT_KEY, "value_max"]).rename_columns(
            batch.schema.names
        ).to_batches()


def _compute_count_deltas(updated_images: DataFrame, n_classes: int) -> DataFrame:
    """Emit each prediction's current counts, plus a negated row retracting any counts from before this batch."""
    sign = col("sign")

    def is_visible(event: Column) -> Column:
        return (sign > 0) | (event["batch_time"] != col("batch_time"))

    labels = F.filter("events", lambda event: is_visible(event) & event["is_label"])
    predictions = F.filter(
        "events", lambda event: is_visible(event) & ~event["is_label"]
    )
    signed = updated_images.withColumn("sign", explode(lit([1, -1]))).select(
        "sign",
        pmod(array_max(labels["value"]), lit(n_classes)).alias("label"),
        inline(
            array_distinct(
                transform(predictions, lambda event: event.dropFields("batch_time"))
            )
        ),
    )
    label = col("label")
    conditions = {
        "n": label.isNotNull(),
        "n_waiting": label.isNull(),
        "n_correct": label == col("value"),
    }
    return signed.select(
        "run_id",
        *(
            when(conditions[name], sign).otherwise(0).alias(name)
            for name in COUNT_COLUMNS
        ),
    )
