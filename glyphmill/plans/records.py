"""Reports on historical run data: stored predictions and workers' batch reports. All queries run in the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphmill.jobs import evaluation as jobs
from glyphmill.operators import evaluation, history, probabilities, runs, throughput
from glyphmill.operators.labels import attach_labels
from glyphmill.plans.inputs import Inputs


def _labelled_vectors(inputs: Inputs, how: str = "inner") -> DataFrame:
    return attach_labels(
        runs.distinct_prediction_vectors(inputs.read("past_predictions")),
        inputs.labels(),
        how=how,
    )


def _tagged_vectors(inputs: Inputs) -> DataFrame:
    return runs.with_model_tags(_labelled_vectors(inputs), inputs.read("scoring_runs"))


def _tagged_predictions(inputs: Inputs) -> DataFrame:
    predictions = probabilities.decode_valid_predictions(
        inputs.read("past_predictions")
    )
    labelled = attach_labels(runs.distinct_predictions(predictions), inputs.labels())
    return runs.with_model_tags(labelled, inputs.read("scoring_runs"))


def decode_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored probability vector into a class and a confidence; both are null for a malformed vector."""
    decoded = runs.decoded_predictions(Inputs(spark, data_dir).read("past_predictions"))
    return decoded.select("run_id", "image_id", "predicted", "confidence")


def match_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored predictions to current labels and flag whether each is correct, excluding unlabelled images."""
    matched = evaluation.match_predictions(
        decode_class(spark, data_dir), Inputs(spark, data_dir).labels()
    )
    return matched.select("run_id", "image_id", "label", "predicted", "correct")


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per scoring run, including runs missing from ``scoring_runs`` and runs with no predictions."""
    paths = map(
        Inputs(spark, data_dir).path, ("past_predictions", "raw_labels", "scoring_runs")
    )
    return jobs.evaluate_predictions(spark, *paths)


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean cross-entropy loss and count the predictions that could not be evaluated."""
    return probabilities.cross_entropy(
        _labelled_vectors(Inputs(spark, data_dir), how="left"), ["run_id"]
    )


def loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of the per-image loss in each run."""
    return probabilities.loss_quantiles(
        _labelled_vectors(Inputs(spark, data_dir)), ["run_id"]
    )


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1, top-2 and top-3 accuracy for each run."""
    return probabilities.top_k_accuracy(
        _labelled_vectors(Inputs(spark, data_dir)), ["run_id"]
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per digit for each retired model."""
    matched = runs.with_model_tags(
        match_predictions(spark, data_dir), Inputs(spark, data_dir).read("scoring_runs")
    )
    return evaluation.class_report(matched, ["model_tag"])


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retired model's mean confidence with its observed accuracy across ten confidence bins."""
    return probabilities.confidence_calibration(
        _tagged_predictions(Inputs(spark, data_dir)), ["model_tag"]
    )


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per digit for each retired model."""
    return probabilities.class_auc(
        _tagged_vectors(Inputs(spark, data_dir)), ["model_tag"]
    )


def acceptance_threshold(
    spark: SparkSession, data_dir: str, target: float = 0.99
) -> DataFrame:
    """Find each retired model's lowest confidence threshold at which accepted predictions meet the target accuracy."""
    return probabilities.acceptance_threshold(
        _tagged_predictions(Inputs(spark, data_dir)), ["model_tag"], target
    )


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's changes, corrections and regressions relative to each image's previous prediction."""
    inputs = Inputs(spark, data_dir)
    return runs.prediction_changes(inputs.read("past_predictions"), inputs.labels())


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate worker reports into per-epoch loss and accuracy for each past training run."""
    return history.training_history(Inputs(spark, data_dir).read("step_reports"))


def training_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and time spent waiting for stragglers for each attempt of each past training run."""
    return throughput.training_throughput(Inputs(spark, data_dir).read("step_reports"))
