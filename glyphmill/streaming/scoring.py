"""Classify scans as they arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from glyphmill.functions.scalars import utc_day
from glyphmill.network import DIGIT_SHAPE, Network, Shape
from glyphmill.operators.ingest import filter_valid_scans
from glyphmill.operators.scoring import (
    classify_usable,
    decode_class,
    predict,
    predict_with_selected_network,
)
from glyphmill.sources import schemas
from glyphmill.sources.models import ModelRegistry
from glyphmill.sources.tables import read_table
from glyphmill.sources.versions import VersionedTable
from glyphmill.streaming.files import AVAILABLE_NOW, Pace, deduplicate_stream

SCORES_SCHEMA = "prediction array<float>, predicted int, confidence float"
MODEL_SCORES_SCHEMA = f"image_id bigint, model_name string, {SCORES_SCHEMA}"
CLASS_COUNTS_SCHEMA = "scan_day date, predicted int, n bigint, mean_confidence double"


def _score_output_columns() -> list[Column]:
    return [
        col("prediction").cast("array<float>"),
        col("predicted"),
        col("confidence").cast("float"),
    ]


class StreamingPredictions:
    """Writes one prediction per image with exactly-once semantics. Invalid images get a null prediction."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def follow(
        self, scans_path: str, network: Network, pace: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        scans = pace.read_spread(self.spark, scans_path, schemas.RAW_IMAGES)
        classified = decode_class(
            predict(scans, network, "pixels", copies_by="image_id")
        )
        scores = deduplicate_stream(
            classified.select("image_id", *_score_output_columns()), ["image_id"]
        )
        writer = scores.writeStream.format("parquet").option(
            "path", f"{self.path}/predictions"
        )
        return pace.start(self.spark, writer, f"{self.path}/checkpoint")

    def read(self) -> DataFrame:
        return read_table(
            self.spark, f"{self.path}/predictions", f"image_id bigint, {SCORES_SCHEMA}"
        )


class StreamingClassCounts:
    """Aggregates image count and mean confidence by UTC scan day and predicted class.

    Late-arriving images count towards the day they were scanned.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._summary = VersionedTable(spark, f"{path}/summary", CLASS_COUNTS_SCHEMA)

    def follow(
        self, scans_path: str, network: Network, pace: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        scans = pace.read_spread(self.spark, scans_path, schemas.RAW_IMAGES).where(
            col("scanned_at").isNotNull()
        )
        scored = classify_usable(scans, network, "pixels", copies_by="image_id").select(
            "image_id",
            utc_day(col("scanned_at")).alias("scan_day"),
            "predicted",
            "confidence",
        )
        counts = (
            deduplicate_stream(scored, ["image_id"])
            .groupBy("scan_day", "predicted")
            .agg(count("*").alias("n"), avg("confidence").alias("mean_confidence"))
        )
        writer = counts.writeStream.outputMode("complete").foreachBatch(
            self._summary.write
        )
        return pace.start(self.spark, writer, f"{self.path}/checkpoint")

    def read(self) -> DataFrame:
        return self._summary.latest()


class LatestModelPredictions:
    """Scores each scan with the model that was active when it was received, picking up retrained models.

    The registry is polled every micro-batch, so new models take effect without a restart, and weights are reloaded
    only when it has changed. Model selection depends only on ``saved_at`` and ``received_at``, never on
    processing time.

    A stateful query plan cannot swap models, so there are two queries. ``follow`` scores scans map-side and may
    write duplicates. ``publish`` deduplicates them by image, so only the narrow result rows are shuffled.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def follow(
        self,
        scans_path: str,
        registry_path: str,
        model_names: Sequence[str],
        shape: Shape = DIGIT_SHAPE,
        pace: Pace = AVAILABLE_NOW,
    ) -> StreamingQuery:
        @lru_cache(maxsize=1)
        def build_scoring_columns(
            model_versions: tuple[tuple[int, str], ...],
        ) -> tuple[Column, Column]:
            active_model = lit(None).cast("string")
            for saved_at, name in model_versions:
                active_model = when(
                    unix_micros("received_at") >= saved_at, name
                ).otherwise(active_model)
            networks = ModelRegistry.in_folder(self.spark, registry_path).load_all(
                [name for _, name in model_versions]
            )
            return active_model, predict_with_selected_network(
                self.spark, networks, "model_name", copies_by="image_id"
            )

        def score_batch(scans: DataFrame, _: int) -> None:
            registered_models = ModelRegistry.in_folder(
                self.spark, registry_path
            ).models
            candidates = registered_models.where(
                col("model_name").isin(list(model_names))
            )
            model_versions = candidates.select(
                unix_micros("saved_at"), "model_name"
            ).collect()
            active_model, prediction = build_scoring_columns(
                tuple(sorted(model_versions))
            )
            scored = (
                filter_valid_scans(scans, shape)
                .withColumn("model_name", active_model)
                .withColumn("prediction", prediction)
            )
            results = decode_class(scored).select(
                "image_id", "model_name", *_score_output_columns()
            )
            results.write.mode("append").parquet(f"{self.path}/scored")

        scans = pace.read_spread(self.spark, scans_path, schemas.RAW_IMAGES)
        return pace.start(
            self.spark,
            scans.writeStream.foreachBatch(score_batch),
            f"{self.path}/scoring_checkpoint",
        )

    def publish(self, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
        scored = pace.read(
            self.spark, f"{self.path}/scored/*.parquet", MODEL_SCORES_SCHEMA
        )
        writer = deduplicate_stream(scored, ["image_id"]).writeStream.format("parquet")
        return pace.start(
            self.spark,
            writer.option("path", f"{self.path}/predictions"),
            f"{self.path}/checkpoint",
        )

    def read(self) -> DataFrame:
        return read_table(self.spark, f"{self.path}/predictions", MODEL_SCORES_SCHEMA)
