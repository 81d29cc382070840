"""Training and scoring as ``pyspark.ml`` stages, for use in a ``Pipeline`` and with MLlib's tuning tools."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from glyphmill.functions.classes import predicted_class
from glyphmill.network import Network, Topology, standard_topology
from glyphmill.network.adam import LEARNING_RATE
from glyphmill.operators.scoring import predict
from glyphmill.sources.models import load_model, load_settings, save_model
from glyphmill.training.schedules import BATCH_SIZE
from glyphmill.training.trainer import Recipe, fit, mini_batch_schedule


class _ColumnParams(HasFeaturesCol, HasPredictionCol, HasProbabilityCol):
    def __init__(self) -> None:
        super().__init__()
        self._setDefault(featuresCol="data")


class NetworkClassifier(
    Estimator,
    _ColumnParams,
    HasLabelCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits a network to a column of flattened images, starting from seeded random weights."""

    topology = Param(
        Params._dummy(),
        "topology",
        "the network's layers, as JSON",
        TypeConverters.toString,
    )
    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "unique whole-number key that orders batches",
        TypeConverters.toString,
    )
    epochs = Param(
        Params._dummy(), "epochs", "passes over the examples", TypeConverters.toInt
    )
    batchSize = Param(
        Params._dummy(), "batchSize", "examples per Adam step", TypeConverters.toInt
    )
    learningRate = Param(
        Params._dummy(), "learningRate", "Adam's step size", TypeConverters.toFloat
    )
    workers = Param(
        Params._dummy(),
        "workers",
        "parallel shares; unset: one per core",
        TypeConverters.toInt,
    )
    syncEvery = Param(
        Params._dummy(),
        "syncEvery",
        "batches between exchanges; unset: by need",
        TypeConverters.toInt,
    )
    precision = Param(
        Params._dummy(), "precision", "float32 or float64", TypeConverters.toString
    )
    temperature = Param(
        Params._dummy(),
        "temperature",
        "divides the logits in the loss",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(
            topology=standard_topology().to_json(),
            keyCol="image_id",
            epochs=Recipe.epochs,
            batchSize=BATCH_SIZE,
            learningRate=LEARNING_RATE,
            workers=None,
            syncEvery=None,
            precision=Recipe.precision,
            temperature=Recipe.temperature,
            seed=0,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> NetworkClassifierModel:
        param = self.getOrDefault
        examples = dataset.select(
            col(param("keyCol")).alias("image_id"),
            col(self.getFeaturesCol()).alias("data"),
            col(self.getLabelCol()).alias("label"),
        )
        schedule = mini_batch_schedule(
            param("batchSize"), param("workers"), param("syncEvery")
        )
        initial_network = Network.random(
            Topology.from_json(param("topology")), self.getSeed()
        )
        recipe = Recipe(
            schedule,
            param("epochs"),
            param("learningRate"),
            param("precision"),
            param("temperature"),
        )
        state = fit(examples, initial_network, recipe)
        model = NetworkClassifierModel(
            state.model, state.settings, state.history(dataset.sparkSession)
        )
        return self._copyValues(model)


class NetworkClassifierModel(Model, _ColumnParams, MLReadable, MLWritable):
    """Adds class probability and predicted class columns. The class is a double, as MLlib's evaluators expect.

    ``settings`` holds the training config. On a newly fitted model, ``history`` holds per-epoch loss and accuracy.
    """

    def __init__(
        self,
        network: Network | None = None,
        settings: dict | None = None,
        history: DataFrame | None = None,
    ) -> None:
        super().__init__()
        self.network = network
        self.settings = settings
        self.history = history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = predict(
            dataset, self.network, self.getFeaturesCol(), self.getProbabilityCol()
        )
        predicted = predicted_class(col(self.getProbabilityCol())).cast("double")
        return scored.withColumn(self.getPredictionCol(), predicted)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(
            self.sparkSession,
            self.instance.network,
            f"{path}/network",
            self.instance.settings,
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> NetworkClassifierModel:
        model = super().load(path)
        model.network = load_model(self.sparkSession, f"{path}/network")
        model.settings = load_settings(self.sparkSession, f"{path}/network")
        return model
