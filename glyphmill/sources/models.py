"""Store models as tables, either one model per folder or multiple named models in a registry."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping, Sequence
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, when

from glyphmill.functions.inference import require_broadcastable
from glyphmill.network import Network, Topology, TopologyError
from glyphmill.sources import schemas
from glyphmill.sources.folders import prepare_folder_cleanup
from glyphmill.sources.versions import VersionedTable


class IncompleteModelError(ValueError):
    """Raised when a stored model is missing or its tensors do not match its topology."""


def tensor_table(spark: SparkSession, network: Network) -> DataFrame:
    """Return one row per tensor: tensor_no, layer_no, kind, tensor_name, shape and row-major float weights."""
    topology = network.topology
    columns = {
        "tensor_no": range(len(topology.slots)),
        "layer_no": [slot.layer_no for slot in topology.slots],
        "kind": [topology.layers[slot.layer_no].kind for slot in topology.slots],
        "tensor_name": [slot.name for slot in topology.slots],
        "shape": [slot.shape for slot in topology.slots],
        "weights": [tensor.astype(np.float32).ravel() for tensor in network.tensors],
    }
    return spark.createDataFrame(pa.table(columns), schemas.MODEL_TENSORS)


class ModelFolder:
    """Versioned storage for a single model. Each save creates a version that becomes visible only once complete,
    so a failed save leaves the previous model intact and readers never see an empty folder.

    Only the latest ``keep`` versions saved by this instance are retained. Versions from other runs are not deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 1) -> None:
        self.spark = spark
        self.path = path
        self.keep = keep
        self._versions = VersionedTable(spark, path, schemas.MODEL_FOLDER)
        self._removals = deque()

    def save(self, network: Network, settings: Mapping | None = None) -> None:
        """Save topology, weights and training settings in one write. Rejects a network that would fail to load."""
        topology_json = network.topology.to_json()
        Topology.from_json(topology_json)
        if (
            not network.topology.slots
            or not np.isfinite(network.weights.astype(np.float32)).all()
        ):
            raise IncompleteModelError(
                "only a network with weights, all of them finite, can be saved"
            )
        metadata_cols = {
            "topology": lit(topology_json),
            "settings": lit(json.dumps(dict(settings or {}))),
        }
        version = self._versions.next_number()
        cleanup = prepare_folder_cleanup(self.spark, self._versions.folder(version))
        self._versions.write(
            tensor_table(self.spark, network).withColumns(metadata_cols), version
        )
        self._removals.append(cleanup)
        while len(self._removals) > max(self.keep, 1):
            self._removals.popleft()()

    def has_versions(self) -> bool:
        return bool(self._versions.numbers())

    def read(self) -> DataFrame:
        """Read the latest model version, falling back to the top-level Parquet files if the folder is unversioned."""
        if self.has_versions():
            return self._versions.latest()
        return self.spark.read.schema(schemas.MODEL_FOLDER).parquet(
            f"{self.path}/*.parquet"
        )


def save_model(
    spark: SparkSession, network: Network, path: str, settings: Mapping | None = None
) -> None:
    """Save the network as the latest model version at ``path``."""
    ModelFolder(spark, path).save(network, settings)


def load_model(spark: SparkSession, path: str, name: str | None = None) -> Network:
    """Load the model saved at ``path`` or, if ``name`` is given, the named model from the registry at ``path``.

    Raises ``IncompleteModelError`` unless the tensors match the topology and all weights are finite.
    """
    if name is not None:
        return ModelRegistry.in_folder(spark, path).load(name)
    model_df = ModelFolder(spark, path).read().withColumn("model_name", lit(path))
    return ModelRegistry(model_df.where("tensor_no = 0"), model_df).load(path)


def load_settings(spark: SparkSession, path: str) -> dict:
    """Load the training settings saved with the model at ``path``."""
    return json.loads(
        ModelFolder(spark, path).read().select("settings").first().settings
    )


class ModelRegistry:
    """Registry of named models, backed by a topology table (one row per model) and a table with one row per tensor."""

    def __init__(self, models: DataFrame, tensors: DataFrame) -> None:
        self.models, self.tensors = models, tensors

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> ModelRegistry:
        return cls(
            spark.read.schema(schemas.SAVED_MODELS).parquet(
                f"{folder}/saved_models.parquet"
            ),
            spark.read.schema(schemas.MODEL_WEIGHTS).parquet(
                f"{folder}/model_weights.parquet"
            ),
        )

    def load(self, name: str) -> Network:
        return self.load_all([name])[name]

    def load_all(self, names: Sequence[str]) -> dict[str, Network]:
        """Load several models in one scan. The topologies cap the data collected, even if the tensors are corrupt."""
        is_requested = col("model_name").isin(list(names))
        topology_json_by_name = dict(
            self.models.where(is_requested).select("model_name", "topology").collect()
        )
        topologies = {
            name: _parse_topology(name, topology_json_by_name.get(name))
            for name in names
        }
        tensor_sizes = [
            prod(slot.shape)
            for topology in topologies.values()
            for slot in topology.slots
        ]
        weights = when(
            array_size("weights") <= max(tensor_sizes, default=0), col("weights")
        ).alias("weights")
        tensors_df = self.tensors.where(is_requested).select(
            "model_name", "tensor_no", "shape", weights
        )
        collected_tensors = (
            tensors_df.limit(len(tensor_sizes) + 1).toArrow().sort_by("tensor_no")
        )
        if len(collected_tensors) > len(tensor_sizes):
            raise IncompleteModelError(
                f"more tensors are stored than needed for {', '.join(names)}"
            )
        return {
            name: _build_network(name, topology, collected_tensors)
            for name, topology in topologies.items()
        }


def _parse_topology(name: str, topology_json: str | None) -> Topology:
    if topology_json is None:
        raise IncompleteModelError(f"model {name} has no topology")
    try:
        topology = Topology.from_json(topology_json)
    except TopologyError as error:
        raise IncompleteModelError(f"model {name}: {error}") from error
    require_broadcastable(topology)
    return topology


def _build_network(
    name: str, topology: Topology, collected_tensors: pa.Table
) -> Network:
    tensors = collected_tensors.filter(pc.equal(collected_tensors["model_name"], name))
    expected = [
        (tensor_no, list(slot.shape), prod(slot.shape))
        for tensor_no, slot in enumerate(topology.slots)
    ]
    columns = (
        tensors["tensor_no"],
        tensors["shape"],
        pc.list_value_length(tensors["weights"]),
    )
    actual = list(zip(*(column.to_pylist() for column in columns)))
    if actual != expected:
        raise IncompleteModelError(
            f"model {name} needs the (tensor, shape, length) {expected} but has {actual}"
        )
    weights = pc.list_flatten(tensors["weights"]).to_numpy()
    if not np.isfinite(weights).all():
        raise IncompleteModelError(
            f"model {name} has a weight that is null, NaN or infinite"
        )
    return Network(topology, weights)
