"""Validate every model in a registry against its topology, without shuffling or collecting the weights."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    inline_outer,
    lit,
    when,
)

from glyphmill.functions.tensors import is_finite
from glyphmill.network import Topology, TopologyError
from glyphmill.sources.models import ModelRegistry

REQUIREMENTS_SCHEMA = "struct<n_weights: bigint, tensors: array<struct<tensor_no: int, shape: array<bigint>, length: bigint>>>"
_TENSOR_ARROW_TYPE = pa.struct(
    [("tensor_no", pa.int32()), ("shape", pa.list_(pa.int64())), ("length", pa.int64())]
)
_REQUIREMENTS_ARROW_TYPE = pa.struct(
    [("n_weights", pa.int64()), ("tensors", pa.list_(_TENSOR_ARROW_TYPE))]
)


def _parse_requirements(topology_json: str) -> dict | None:
    try:
        topology = Topology.from_json(topology_json)
    except TopologyError:
        return None
    tensors = [
        (tensor_no, slot.shape, slot.stop - slot.start)
        for tensor_no, slot in enumerate(topology.slots)
    ]
    return (
        {"n_weights": topology.n_weights, "tensors": tensors}
        if topology.n_weights < 2**63
        else None
    )


def _parse_requirements_batch(topologies: pa.Array) -> pa.Array:
    return pa.array(
        [
            _parse_requirements(topology_json)
            for topology_json in topologies.to_pylist()
        ],
        _REQUIREMENTS_ARROW_TYPE,
    )


def validate_models(registry: ModelRegistry) -> DataFrame:
    """Return the expected weight count, stored weight count and status of each model name in either table.

    The status is the first match among no_topology, wrong_tensors, wrong_shape, wrong_length, not_finite and complete.
    """
    expected = (
        registry.models.select(
            "model_name",
            arrow_udf(_parse_requirements_batch, REQUIREMENTS_SCHEMA)
            .asNondeterministic()("topology")
            .alias("needs"),
        )
        .select("model_name", "needs.n_weights", inline_outer("needs.tensors"))
        .withColumnsRenamed({"shape": "needed_shape", "length": "needed_length"})
    )
    stored = registry.tensors.select(
        "model_name",
        "tensor_no",
        col("shape").cast("array<bigint>"),
        array_size("weights").alias("length"),
        is_finite(col("weights")).alias("finite"),
    )
    length = col("length")
    expected_length = col("needed_length")
    status = (
        when(F.max("n_weights").isNull(), "no_topology")
        .when(bool_or(length.isNull() != expected_length.isNull()), "wrong_tensors")
        .when(bool_or(col("shape") != col("needed_shape")), "wrong_shape")
        .when(bool_or(length != expected_length), "wrong_length")
        .when(bool_or(~col("finite")), "not_finite")
        .otherwise("complete")
    )
    return (
        expected.join(stored, ["model_name", "tensor_no"], "full")
        .groupBy("model_name")
        .agg(
            F.max("n_weights").alias("n_needed"),
            coalesce(F.sum(length), lit(0)).alias("n_stored"),
            status.alias("status"),
        )
    )
