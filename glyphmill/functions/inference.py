"""Arrow UDFs for model inference: weights are broadcast once, and each task scores its rows in small blocks.

The UDFs are declared non-deterministic only to stop Catalyst from inlining them into a downstream filter or join
condition, which would run the network twice. Filter the input before scoring it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from glyphmill.functions.matrices import matrix_to_list_array, locate_images
from glyphmill.network import Network, Topology
from glyphmill.network.kernels import forward

# Each task holds the full network in memory. Networks above this limit (128 MB as float64) are rejected before loading.
MAX_WEIGHTS = 1 << 24
# Rows per matrix multiplication. Partial blocks are padded so that a row's result does not depend on batching.
BLOCK_ROWS = 64
# Feature maps are much wider than images, so they are returned to the JVM in batches of about this many values.
OUTPUT_BATCH_VALUES = 1 << 20


def require_broadcastable(topology: Topology) -> None:
    if topology.n_weights > MAX_WEIGHTS:
        raise ValueError(
            f"a network of {topology.n_weights} weights exceeds the {MAX_WEIGHTS} that a task may hold"
        )


def broadcast_weights(spark: SparkSession, network: Network) -> Broadcast:
    require_broadcastable(network.topology)
    return spark.sparkContext.broadcast(network.weights)


def _predict_batch(
    network: Network, images: pa.ListArray, dtype: type, only: np.ndarray | None = None
) -> pa.ListArray:
    """Run the network on valid images, restricted to the indices in ``only`` if given. Other rows yield null."""
    topology = network.topology
    values, offsets = locate_images(images, topology.input_shape)
    should_score = (
        offsets >= 0
        if only is None
        else (offsets >= 0) & np.isin(np.arange(len(images)), only)
    )
    offsets = offsets[should_score]
    outputs = np.empty((len(offsets), topology.n_outputs), dtype)
    block = np.zeros((BLOCK_ROWS, topology.n_inputs))
    for start in range(0, len(offsets), BLOCK_ROWS):
        rows = values[offsets[start : start + BLOCK_ROWS]]
        block[: len(rows)] = rows
        outputs[start : start + BLOCK_ROWS] = forward(network, block)[: len(rows)]
    return matrix_to_list_array(outputs, should_score)


def probabilities_udf(spark: SparkSession, network: Network) -> Callable[..., Column]:
    """Build a UDF that maps a flat or grid image to double-precision class probabilities, or null for invalid input.

    The UDF's optional second argument is an integer deduplication key that only identical images may share. Each key
    is scored once per Arrow batch. Spark evaluates several such UDFs together, so images are sent to Python only once.
    """
    if not network.topology.is_classifier:
        raise ValueError("the network does not end in a dense softmax layer")
    topology = network.topology
    weights = broadcast_weights(spark, network)

    def probabilities(images: pa.Array, keys: pa.Array = None) -> pa.Array:
        local_network = Network(topology, weights.value).astype(np.float64)
        if keys is None:
            return _predict_batch(local_network, images, np.float64)
        _, unique_indices, inverse = np.unique(
            keys.to_numpy(), return_index=True, return_inverse=True
        )
        return _predict_batch(
            local_network, images, np.float64, only=unique_indices
        ).take(unique_indices[inverse])

    return arrow_udf(probabilities, ArrayType(DoubleType())).asNondeterministic()


def features_udf(
    spark: SparkSession, network: Network, element_type: str = "double"
) -> Callable[[Column], Column]:
    """Build a UDF that applies any layer sequence in float64. Input and output are flat; invalid input yields null."""
    topology = network.topology
    weights = broadcast_weights(spark, network)
    dtype = {"float": np.float32, "double": np.float64}[element_type]
    rows_per_batch = BLOCK_ROWS * max(
        1, OUTPUT_BATCH_VALUES // (BLOCK_ROWS * topology.n_outputs)
    )

    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_network = Network(topology, weights.value).astype(np.float64)
        for vectors in batches:
            for start in range(0, len(vectors), rows_per_batch):
                yield _predict_batch(
                    local_network, vectors.slice(start, rows_per_batch), dtype
                )

    return arrow_udf(features, f"array<{element_type}>").asNondeterministic()
