"""Run each streaming job until all available input is processed, and return its output table.

When rerun with the same ``output`` folder, a query processes only the files that arrived since the previous run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from glyphmill.operators.comparison import classify_with_each
from glyphmill.plans.inputs import EARLY_MODEL, LIVE_MODEL, NEXT_MODEL, Inputs
from glyphmill.sources.folders import make_unique_path
from glyphmill.streaming.accuracy import StreamingAccuracy
from glyphmill.streaming.files import AVAILABLE_NOW, Pace, await_all
from glyphmill.streaming.ingestion import StreamingImageTable
from glyphmill.streaming.scoring import (
    LatestModelPredictions,
    StreamingClassCounts,
    StreamingPredictions,
)
from glyphmill.streaming.training import StreamingTrainingProgress, StreamingTraining
from glyphmill.training import Averaged, Recipe


def stream_ingest_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Build the image table from a stream of scans and a stream of labels and corrections."""
    scans_path, labels_path = Inputs(spark, data_dir).delivery_paths()
    table = StreamingImageTable(spark, output or make_unique_path(spark, "live-images"))
    await_all(
        table.follow_scans(scans_path, pace=pace),
        table.follow_labels(labels_path, pace=pace),
    )
    return table.read()


def stream_score_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model: str = LIVE_MODEL,
) -> DataFrame:
    """Return the predicted class and confidence for each streamed image; both are null for invalid images."""
    inputs = Inputs(spark, data_dir)
    table = StreamingPredictions(
        spark, output or make_unique_path(spark, "live-predictions")
    )
    await_all(table.follow(inputs.path("raw_images"), inputs.model(model), pace))
    return table.read().drop("prediction")


def stream_score_latest_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    models: Sequence[str] = (EARLY_MODEL, LIVE_MODEL, NEXT_MODEL),
) -> DataFrame:
    """Classify each valid scan with the model active when it was received; results are null if there was none yet."""
    table = LatestModelPredictions(
        spark, output or make_unique_path(spark, "live-predictions")
    )
    scoring_query = table.follow(
        Inputs(spark, data_dir).path("raw_images"), data_dir, models, pace=pace
    )
    if not pace.every:
        await_all(scoring_query)
    await_all(scoring_query, table.publish(pace))
    return table.read().drop("prediction")


def stream_class_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model: str = LIVE_MODEL,
) -> DataFrame:
    """Return the daily predicted class distribution and confidence, to detect drift before labels arrive."""
    inputs = Inputs(spark, data_dir)
    table = StreamingClassCounts(
        spark, output or make_unique_path(spark, "live-class-counts")
    )
    await_all(table.follow(inputs.path("raw_images"), inputs.model(model), pace))
    return table.read()


def stream_accuracy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return each run's accuracy and the number of its predictions that have no label yet."""
    inputs = Inputs(spark, data_dir)
    table = StreamingAccuracy(spark, output or make_unique_path(spark, "live-accuracy"))
    await_all(
        table.follow(
            inputs.path("past_predictions"), inputs.path("raw_labels"), pace=pace
        )
    )
    return table.read()


def stream_training_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return the progress of each training run, with the running loss and accuracy of its current epoch."""
    table = StreamingTrainingProgress(
        spark, output or make_unique_path(spark, "live-progress")
    )
    await_all(table.follow(Inputs(spark, data_dir).path("step_reports"), pace))
    return table.read()


def stream_train_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model: str = EARLY_MODEL,
    workers: int | None = None,
    precision: str = Recipe.precision,
) -> DataFrame:
    """Fine-tune a model on streamed examples and return each test example's predicted class before and after."""
    inputs = Inputs(spark, data_dir)
    recipe = Recipe(Averaged(workers=workers), precision=precision)
    trainer = StreamingTraining(
        spark,
        output or make_unique_path(spark, "live-training"),
        inputs.model(model),
        recipe,
    )
    await_all(trainer.follow(inputs.path("examples"), pace))
    state = trainer.state()
    networks = {"predicted_before": trainer.start, "predicted_after": state.model}
    n_trained = lit(state.n_trained).cast("bigint").alias("n_trained")
    return classify_with_each(inputs.labelled("test"), networks).select(
        "image_id", "label", n_trained, *networks
    )
