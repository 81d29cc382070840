"""Jobs that evaluate model accuracy."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from glyphmill.functions.classes import is_correct
from glyphmill.functions.scalars import percentage
from glyphmill.jobs.ingestion import ingest_images
from glyphmill.jobs.scoring import score_examples
from glyphmill.jobs.training import train_classifier
from glyphmill.operators.evaluation import accuracy
from glyphmill.operators.labels import current_labels
from glyphmill.operators.runs import run_accuracy
from glyphmill.operators.scoring import decode_class
from glyphmill.sources import schemas
from glyphmill.sources.images import read_examples, read_predictions
from glyphmill.sources.models import load_model
from glyphmill.sources.tables import read_table

log = logging.getLogger(__name__)

TEST_SUMMARY_SCHEMA = "n_images bigint, n_predictions bigint, n_correct bigint, accuracy_pct double, n_set_aside bigint"


def predict_and_test(
    spark: SparkSession,
    scans_path: str,
    labels_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
) -> DataFrame:
    """Evaluate a saved model on the valid, labelled scans in the 'test' split and return a one-row summary.

    If ``model_name`` is given, ``model_path`` is a registry directory. Writes ``test_images`` (including quarantined
    rows), ``predictions`` and ``summary`` under ``output_path``. Each step reads the previous step's stored output.
    """
    network = load_model(spark, model_path, model_name)
    delivery = ingest_images(
        spark,
        scans_path,
        labels_path,
        f"{output_path}/test_images",
        network.topology.input_shape,
        network.topology.n_outputs,
        only_split="test",
        require_label=True,
    )
    n_images = read_examples(spark, delivery.images_path).count()
    quarantine_counts = delivery.set_aside()
    log.info("stored %d test images; set aside: %s", n_images, quarantine_counts)

    predictions = score_examples(
        spark, delivery.images_path, network, f"{output_path}/predictions"
    )
    summary = accuracy(decode_class(predictions)).select(
        lit(n_images).cast("bigint").alias("n_images"),
        col("n").alias("n_predictions"),
        "n_correct",
        percentage(col("n_correct"), lit(n_images)).alias("accuracy_pct"),
        lit(sum(quarantine_counts.values())).cast("bigint").alias("n_set_aside"),
    )
    summary.write.mode("overwrite").parquet(f"{output_path}/summary")
    return read_table(spark, f"{output_path}/summary", TEST_SUMMARY_SCHEMA)


def train_and_test(
    spark: SparkSession,
    scans_path: str,
    labels_path: str,
    output_path: str,
    epochs: int = 10,
    workers: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Run ``train_classifier`` and then ``predict_and_test``, passing only the saved model's path between them.

    Returns each test image's label, predicted class, confidence and ``correct`` flag.
    """
    model_path = train_classifier(
        spark, scans_path, labels_path, output_path, epochs, workers, seed
    )
    predict_and_test(spark, scans_path, labels_path, model_path, output_path)
    predictions = decode_class(
        read_predictions(spark, f"{output_path}/predictions")
    ).drop("prediction")
    return predictions.withColumn("correct", is_correct(col("predicted"), col("label")))


def evaluate_predictions(
    spark: SparkSession,
    predictions_path: str,
    labels_path: str,
    runs_path: str | None = None,
) -> DataFrame:
    """Compute each scoring run's accuracy from its stored probability vectors and the current image labels."""
    predictions = read_table(spark, predictions_path, schemas.PAST_PREDICTIONS)
    labels = current_labels(read_table(spark, labels_path, schemas.RAW_LABELS))
    return run_accuracy(
        predictions,
        labels,
        read_table(spark, runs_path, schemas.SCORING_RUNS) if runs_path else None,
    )
