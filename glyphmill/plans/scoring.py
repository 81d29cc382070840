"""Score images with saved models, and store the predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    max_by,
    sequence,
    struct,
)

from glyphmill.jobs import incremental
from glyphmill.jobs import scoring as jobs
from glyphmill.operators import scoring
from glyphmill.operators.labels import attach_labels
from glyphmill.operators.runs import distinct_predictions
from glyphmill.plans.inputs import LIVE_MODEL, NEXT_MODEL, Inputs
from glyphmill.sources import images
from glyphmill.sources.folders import table_path


def _explode_class_probabilities(scored_df: DataFrame, classes: int) -> DataFrame:
    """Explode each prediction into one row per class. A null prediction yields a null probability for every class."""
    exploded_df = scored_df.withColumn(
        "class_no", explode(sequence(lit(0), lit(classes - 1)))
    )
    return exploded_df.withColumn("probability", get("prediction", "class_no"))


def predict(
    spark: SparkSession, data_dir: str, model: str = "vectors_small"
) -> DataFrame:
    """Return class probabilities for each embedding, reshaped to the model's input shape. Nothing is written."""
    inputs = Inputs(spark, data_dir)
    network = inputs.model(model)
    scored_df = scoring.predict(inputs.read("embeddings"), network, "embedding")
    return _explode_class_probabilities(scored_df, network.topology.n_outputs).select(
        "vec_id", "class_no", "probability"
    )


def score_examples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = LIVE_MODEL,
) -> DataFrame:
    """Write a prediction for every row of the image table, and return the results with one row per image and class."""
    inputs = Inputs(spark, data_dir)
    path = table_path(spark, output, "predictions")
    network = inputs.model(model)
    predictions = jobs.score_examples(spark, inputs.path("examples"), network, path)
    return _explode_class_probabilities(predictions, network.topology.n_outputs).select(
        "image_id", "class_no", "label", "probability"
    )


def score_keyless_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = LIVE_MODEL,
) -> DataFrame:
    """Score the keyless image table and count the stored rows by label and predicted class, including nulls."""
    inputs = Inputs(spark, data_dir)
    path = table_path(spark, output, "predictions")
    predictions = jobs.score_keyless_images(
        spark, inputs.path("keyless_images"), inputs.model(model), path
    )
    return (
        scoring.decode_class(predictions)
        .groupBy("label", "predicted")
        .agg(count("*").alias("n"))
    )


def ensemble_predict(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = (NEXT_MODEL, "digits_slim", "digits_deep"),
) -> DataFrame:
    """Classify each valid example by averaging the models' probabilities, and count the models that agree."""
    inputs = Inputs(spark, data_dir)
    networks = inputs.registry().load_all(sorted(models))
    classified_df = scoring.ensemble_predict(
        inputs.spread("examples"), list(networks.values())
    )
    return classified_df.select(
        "image_id", "predicted", col("confidence").cast("float"), "n_agree"
    )


def score_changed_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = LIVE_MODEL,
) -> DataFrame:
    """Backfill predictions for the image table if needed, then score only the incoming images and upsert them."""
    inputs = Inputs(spark, data_dir)
    path = table_path(spark, output, "current_predictions")
    predictions = incremental.CurrentPredictions(spark, path, inputs.model(model))
    if not predictions.exists():
        predictions.create(inputs.spread("examples"))
    predictions.apply(inputs.spread("raw_images"))
    return predictions.read()


def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each image's latest prediction with its current label, and read the table back."""
    inputs = Inputs(spark, data_dir)
    path = table_path(spark, output, "predictions")
    latest_prediction = max_by("prediction", struct("scored_at", "run_id")).alias(
        "prediction"
    )
    latest_df = (
        inputs.read("past_predictions").groupBy("image_id").agg(latest_prediction)
    )
    images.write_predictions(
        attach_labels(latest_df, inputs.labels(), how="left"), path
    )
    return images.read_predictions(spark, path)


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored probability vectors deduplicated by run and image, without collecting to the driver."""
    predictions = images.read_predictions(
        spark, Inputs(spark, data_dir).path("past_predictions"), by_run=True
    )
    return distinct_predictions(predictions.drop("label"))
