"""Model evaluation queries. Each scores labelled images with saved models and evaluates the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from glyphmill.functions.classes import is_valid_label
from glyphmill.functions.scalars import utc_day
from glyphmill.jobs import evaluation as jobs
from glyphmill.operators import comparison, evaluation
from glyphmill.operators.ingest import filter_labelled_examples, filter_valid_examples
from glyphmill.operators.labels import attach_labels
from glyphmill.operators.scoring import classify, classify_scans, classify_usable
from glyphmill.plans.inputs import LIVE_MODEL, NEXT_MODEL, Inputs
from glyphmill.sources.folders import make_unique_path


def vector_accuracy(
    spark: SparkSession, data_dir: str, model: str = "vectors_small"
) -> DataFrame:
    """Run a minimal end-to-end evaluation: score embeddings as images of the model's shape and report accuracy."""
    inputs = Inputs(spark, data_dir)
    network = inputs.model(model)
    embeddings = inputs.read("embeddings").where(
        is_valid_label(col("label"), network.topology.n_outputs)
    )
    return evaluation.accuracy(classify(embeddings, network, "embedding"))


def predict_and_test(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = LIVE_MODEL,
) -> DataFrame:
    """Run the full test job: ingest the raw held-out images, score them, then write and evaluate the predictions."""
    output = output or make_unique_path(spark, "test")
    scans_path, labels_path = Inputs(spark, data_dir).delivery_paths()
    summary = jobs.predict_and_test(
        spark, scans_path, labels_path, data_dir, output, model_name=model
    )
    return summary.drop("n_set_aside")


def accuracy(spark: SparkSession, data_dir: str, model: str = LIVE_MODEL) -> DataFrame:
    """Compute the percentage of held-out examples that a model classifies correctly."""
    inputs = Inputs(spark, data_dir)
    return evaluation.accuracy(
        classify_usable(inputs.labelled("test"), inputs.model(model))
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, model: str = LIVE_MODEL
) -> DataFrame:
    """Compute a model's confusion matrix on the held-out examples."""
    inputs = Inputs(spark, data_dir)
    return evaluation.confusion_matrix(
        classify_usable(inputs.labelled("test"), inputs.model(model))
    )


def worst_mistakes(
    spark: SparkSession, data_dir: str, model: str = LIVE_MODEL, per_label: int = 10
) -> DataFrame:
    """Return the highest-confidence misclassifications for each digit. These often indicate labelling errors."""
    inputs = Inputs(spark, data_dir)
    return evaluation.top_misclassifications(
        classify_usable(inputs.labelled(), inputs.model(model)), per_label
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    live: str = LIVE_MODEL,
    candidate: str = NEXT_MODEL,
) -> DataFrame:
    """Run a paired comparison of a candidate and the live model on the held-out examples, before promotion."""
    inputs = Inputs(spark, data_dir)
    networks = inputs.registry().load_all([live, candidate])
    return comparison.compare_models(
        inputs.labelled("test"), networks[live], networks[candidate]
    )


def rank_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank every complete digit classifier in the registry on the held-out examples."""
    inputs = Inputs(spark, data_dir)
    return comparison.rank_models(inputs.labelled("test"), inputs.registry())


def estimate_accuracy(
    spark: SparkSession,
    data_dir: str,
    model: str = LIVE_MODEL,
    sample_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate a model's accuracy over the full image table by scoring a uniform sample."""
    inputs = Inputs(spark, data_dir)
    population = filter_valid_examples(
        filter_labelled_examples(inputs.read("examples"))
    )
    return comparison.estimate_accuracy(
        population, inputs.model(model), sample_size, seed
    )


def accuracy_by_writer(
    spark: SparkSession, data_dir: str, model: str = LIVE_MODEL
) -> DataFrame:
    """Compute a model's accuracy and most frequently misclassified digit for each writer's raw images."""
    inputs = Inputs(spark, data_dir)
    classified = classify_scans(
        inputs.spread("raw_images"), inputs.model(model), carry=["writer_id"]
    )
    return evaluation.accuracy_with_worst_label(
        attach_labels(classified, inputs.labels()), ["writer_id"]
    )


def daily_accuracy(
    spark: SparkSession, data_dir: str, model: str = LIVE_MODEL
) -> DataFrame:
    """Compute a model's accuracy per UTC scan day and over the trailing seven-day window ending on that day."""
    inputs = Inputs(spark, data_dir)
    scanned_at = col("scanned_at")
    scans = (
        inputs.spread("raw_images")
        .where(scanned_at.isNotNull())
        .withColumn("scan_day", utc_day(scanned_at))
    )
    classified = attach_labels(
        classify_scans(scans, inputs.model(model), carry=["scan_day"]), inputs.labels()
    )
    daily_metrics = evaluation.trailing_accuracy(classified, "scan_day", days=7)
    return daily_metrics.withColumnRenamed("trailing_accuracy_pct", "week_accuracy_pct")
