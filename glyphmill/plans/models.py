"""Save, load and validate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from glyphmill.operators import audit
from glyphmill.operators.scoring import decode_class, predict_per_network
from glyphmill.plans.inputs import EARLY_MODEL, LIVE_MODEL, Inputs
from glyphmill.sources import models
from glyphmill.sources.folders import table_path
from glyphmill.training import Averaged, Recipe, fit


def save_and_load_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the early model, overwrite it with the live model, and return the reloaded tensors."""
    folder = models.ModelFolder(spark, table_path(spark, output, "model"))
    for network in (
        Inputs(spark, data_dir).registry().load_all([EARLY_MODEL, LIVE_MODEL]).values()
    ):
        folder.save(network)
    return models.tensor_table(spark, models.load_model(spark, folder.path))


def save_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = "digits_slim",
    workers: int | None = None,
    precision: str = Recipe.precision,
) -> DataFrame:
    """Train a registered model for one more epoch, save it, and return the saved table with topology and settings."""
    inputs = Inputs(spark, data_dir)
    folder = models.ModelFolder(spark, table_path(spark, output, "model"))
    recipe = Recipe(Averaged(workers=workers), epochs=1, precision=precision)
    folder.save(
        fit(inputs.training(), inputs.model(model), recipe).model, recipe.settings()
    )
    return folder.read()


def load_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = "digits_deep",
) -> DataFrame:
    """Export and reload a registered model, then report whether each valid example's prediction is unchanged."""
    inputs = Inputs(spark, data_dir)
    path = table_path(spark, output, "model")
    registered_model = inputs.model(model)
    models.save_model(spark, registered_model, path)
    scored = predict_per_network(
        inputs.spread("examples"), [models.load_model(spark, path), registered_model]
    )
    restored = col("predictions")[0]
    original = col("predictions")[1]
    classified = decode_class(
        scored.withColumns({"prediction": restored, "unchanged": restored == original})
    )
    return classified.select("image_id", "predicted", "confidence", "unchanged")


def validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each registered model's tensors against its topology and report the first error, if any."""
    return audit.validate_models(Inputs(spark, data_dir).registry())
