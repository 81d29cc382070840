"""Train networks. A query that produces a single model saves it as ``model`` in its output folder.

When ``workers`` is None, it defaults to one worker per core, with a minimum of two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from glyphmill.jobs import evaluation, ingestion, scaling
from glyphmill.jobs import training as jobs
from glyphmill.network import (
    DIGIT_CLASSES,
    DIGIT_SHAPE,
    Dense,
    Flatten,
    Network,
    Topology,
)
from glyphmill.operators.comparison import classify_with_each
from glyphmill.operators.evaluation import accuracy
from glyphmill.operators.ingest import deduplicate_images
from glyphmill.operators.labels import attach_labels
from glyphmill.plans.inputs import EARLY_MODEL, LIVE_MODEL, START_MODEL, Inputs
from glyphmill.sources.folders import make_unique_path, table_path
from glyphmill.sources.images import load_split
from glyphmill.sources.models import load_model, load_settings, save_model, tensor_table
from glyphmill.training import (
    Averaged,
    FullBatch,
    LargeBatches,
    Recipe,
    StateStore,
    Synchronous,
    TrainingState,
    fit,
    fit_last_layer,
    gradients,
    selection,
)
from glyphmill.training.estimator import NetworkClassifier


def _save_output_model(
    spark: SparkSession, output: str | None, network: Network, settings: dict
) -> None:
    save_model(spark, network, table_path(spark, output, "model"), settings)


def _fit_and_save(
    examples: DataFrame, start: Network, recipe: Recipe, output: str | None
) -> TrainingState:
    spark = examples.sparkSession
    state = fit(examples, start, recipe)
    jobs.save_training(spark, state, output or make_unique_path(spark, "training"))
    return state


def _weight_rows(
    spark: SparkSession, network: Network, first_tensor: int = 0
) -> DataFrame:
    """Return one row per weight, in double precision."""
    tensors = [
        (tensor_no, tensor.ravel().tolist())
        for tensor_no, tensor in list(enumerate(network.tensors))[first_tensor:]
    ]
    tensors_df = spark.createDataFrame(tensors, "tensor_no int, weights array<double>")
    return tensors_df.select("tensor_no", posexplode("weights").alias("pos", "weight"))


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 10,
    workers: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Train the default network on the raw data, save it, and return the reloaded tensors and image count per epoch."""
    output = output or make_unique_path(spark, "training")
    model_path = jobs.train_classifier(
        spark, *Inputs(spark, data_dir).delivery_paths(), output, epochs, workers, seed
    )
    n_trained = lit(load_settings(spark, model_path)["n_trained"]).cast("bigint")
    tensors_df = tensor_table(spark, load_model(spark, model_path))
    return tensors_df.select(
        "tensor_no", "shape", "weights", n_trained.alias("n_trained")
    )


def train_and_test(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 10,
    workers: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Train on the raw data, save and reload the model, and return the evaluation result for each test image."""
    output = output or make_unique_path(spark, "training")
    return evaluation.train_and_test(
        spark, *Inputs(spark, data_dir).delivery_paths(), output, epochs, workers, seed
    )


def fine_tune_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = EARLY_MODEL,
    epochs: int = 3,
    workers: int | None = None,
) -> DataFrame:
    """Fine-tune a registered model on the raw data and return each test image's predicted class before and after."""
    inputs = Inputs(spark, data_dir)
    output = output or make_unique_path(spark, "training")
    base_model = inputs.model(model)
    model_path = jobs.train_classifier(
        spark, *inputs.delivery_paths(), output, epochs, workers, start=base_model
    )
    tuned_model = load_model(spark, model_path)
    test_df = (
        inputs.spread("raw_images")
        .where("split = 'test'")
        .select("image_id", col("pixels").alias("data"))
    )
    classified_df = classify_with_each(
        test_df, {"predicted_before": base_model, "predicted_after": tuned_model}
    ).drop("data")
    labelled_df = attach_labels(deduplicate_images(classified_df), inputs.labels())
    return labelled_df.select(
        "image_id", "label", "predicted_before", "predicted_after"
    )


def fit_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 10,
    workers: int | None = None,
    seed: int = 0,
    precision: str = Recipe.precision,
) -> DataFrame:
    """Fit the default network to the image table as a ``pyspark.ml`` estimator and return the per-epoch history."""
    classifier = NetworkClassifier(
        epochs=epochs, workers=workers, seed=seed, precision=precision
    )
    fitted_model = classifier.fit(Inputs(spark, data_dir).training())
    _save_output_model(spark, output, fitted_model.network, fitted_model.settings)
    return fitted_model.history


def fit_synchronous(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 1,
    batch_size: int = 32,
    workers: int = 2,
) -> DataFrame:
    """Train on mini-batches sharded across workers and return one row per step, independent of the worker count."""
    inputs = Inputs(spark, data_dir)
    recipe = Recipe(Synchronous(batch_size, workers), epochs, precision="float64")
    return _fit_and_save(
        inputs.training(), inputs.model(EARLY_MODEL), recipe, output
    ).history(spark, ("step",))


def fit_large_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 2,
    batches_per_epoch: int = 8,
    workers: int | None = None,
) -> DataFrame:
    """Train synchronously on a few very large batches to saturate a large cluster, and return one row per step."""
    inputs = Inputs(spark, data_dir)
    recipe = Recipe(
        LargeBatches(batches_per_epoch, workers), epochs, precision="float64"
    )
    state = _fit_and_save(inputs.training(), inputs.model(START_MODEL), recipe, output)
    steps = state.history(spark, ("epoch", "interval"))
    return steps.select(
        "epoch", col("interval").cast("int").alias("batch_no"), "n", "loss", "accuracy"
    )


def fit_epoch_averaged(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 3,
    workers: int = 16,
    average_every: int | None = None,
) -> DataFrame:
    """Train workers independently, average their models after every epoch, and return one row per epoch and worker."""
    inputs = Inputs(spark, data_dir)
    schedule = Averaged(workers=workers, average_every=average_every, warm_up_from=None)
    recipe = Recipe(schedule, epochs, precision="float64")
    state = _fit_and_save(inputs.training(), inputs.model(EARLY_MODEL), recipe, output)
    return state.history(spark, ("epoch", "worker"))


def fit_softmax(
    spark: SparkSession, data_dir: str, output: str | None = None, steps: int = 10
) -> DataFrame:
    """Fit a single softmax layer on the raw pixels as a baseline for the CNN, and return its weights."""
    initial_model = Network.zeros(
        Topology(DIGIT_SHAPE, (Flatten(), Dense(DIGIT_CLASSES, "softmax")))
    )
    examples = Inputs(spark, data_dir).training(spread=True)
    recipe = Recipe(FullBatch(), steps, precision="float64")
    return _weight_rows(
        spark, _fit_and_save(examples, initial_model, recipe, output).model
    )


def fit_output_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = LIVE_MODEL,
    steps: int = 10,
) -> DataFrame:
    """Retrain only a model's last layer on the image table and return that layer's new weights."""
    inputs = Inputs(spark, data_dir)
    recipe = Recipe(FullBatch(), steps, precision="float64")
    network = fit_last_layer(inputs.training(spread=True), inputs.model(model), recipe)
    _save_output_model(spark, output, network, recipe.settings())
    return _weight_rows(spark, network, first_tensor=-2)


def resume_training(
    spark: SparkSession, data_dir: str, output: str | None = None, stop_after: int = 5
) -> DataFrame:
    """Stop training mid-epoch, resume using only the checkpointed state, and return one row per step."""
    inputs = Inputs(spark, data_dir)
    output = output or make_unique_path(spark, "training")
    initial_model = inputs.model(START_MODEL)
    recipe = Recipe(LargeBatches(4), epochs=2, precision="float64")
    fit(
        inputs.training(),
        initial_model,
        recipe,
        StateStore(spark, f"{output}/state"),
        max_exchanges=stop_after,
    )
    state = fit(
        inputs.training(), initial_model, recipe, StateStore(spark, f"{output}/state")
    )
    jobs.save_training(spark, state, output)
    return state.history(spark, ("step", "run_no")).withColumn(
        "step", col("step").cast("int")
    )


def aggregate_gradients(
    spark: SparkSession, data_dir: str, model: str = LIVE_MODEL
) -> DataFrame:
    """Compute the gradient of the mean training loss with respect to each model weight."""
    inputs = Inputs(spark, data_dir)
    return gradients.aggregate_gradients(
        inputs.training(spread=True), inputs.model(model)
    )


def fit_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_epochs: int = 10,
    patience: int = 3,
    workers: int | None = None,
    precision: str = Recipe.precision,
) -> DataFrame:
    """Train until validation accuracy stops improving, save the best epoch's model, and return one row per epoch."""
    inputs = Inputs(spark, data_dir)
    train_df, validation_df = selection.hold_out(inputs.training(spread=True))
    initial_model = inputs.model(START_MODEL)
    recipe = Recipe(Averaged(workers=workers), max_epochs, precision=precision)
    best = selection.fit_early_stopping(
        train_df, validation_df, initial_model, recipe, patience
    )
    _save_output_model(spark, output, best.network, best.settings)
    return best.report


def tune_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learning_rates: Sequence[float] = (0.0001, 0.001),
    batch_sizes: Sequence[int] = (32, 128),
    epochs: int = 5,
    workers: int | None = None,
    precision: str = Recipe.precision,
) -> DataFrame:
    """Grid-search learning rate and batch size, save the best model on validation, and return one row per trial."""
    inputs = Inputs(spark, data_dir)
    train_df, validation_df = selection.hold_out(inputs.training(spread=True))
    initial_model = inputs.model(START_MODEL)
    recipe = Recipe(Averaged(workers=workers), epochs, precision=precision)
    best = selection.tune_training(
        train_df, validation_df, initial_model, recipe, learning_rates, batch_sizes
    )
    _save_output_model(spark, output, best.network, best.settings)
    return best.report


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folds: int = 3,
    workers: int | None = None,
    precision: str = Recipe.precision,
) -> DataFrame:
    """Predict every training example with a network that never saw it. Stores those rows and each fold's accuracy."""
    inputs = Inputs(spark, data_dir)
    output = output or make_unique_path(spark, "cross-validation")
    recipe = Recipe(Averaged(workers=workers), precision=precision)
    predictions = selection.cross_validate(
        inputs.training(spread=True), inputs.model(START_MODEL), recipe, folds
    )
    predictions.write.mode("overwrite").parquet(f"{output}/predictions")
    stored_df = spark.read.schema(predictions.schema).parquet(f"{output}/predictions")
    accuracy(stored_df, ["fold"]).write.mode("overwrite").parquet(
        f"{output}/fold_accuracy"
    )
    return stored_df


def scaling_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_workers: int = 8,
    epochs: int = 1,
) -> DataFrame:
    """Ingest the raw data, then measure training and test scoring time in seconds for 1 to ``max_workers`` workers."""
    inputs = Inputs(spark, data_dir)
    output = output or make_unique_path(spark, "scaling")
    ingest_result = ingestion.ingest_images(
        spark, *inputs.delivery_paths(), f"{output}/images", require_label=True
    )
    train_df, test_df = (
        load_split(spark, ingest_result.images_path, split)
        for split in ("train", "test")
    )
    return scaling.scaling_study(
        train_df, test_df, inputs.model(LIVE_MODEL), range(1, max_workers + 1), epochs
    )
