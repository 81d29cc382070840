"""Connected components by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from glyphmill.llm.batches import map_batches
from glyphmill.llm.workspace import MaterializedTable, Workspace

# Contract the graph to at most this many edges; a single task can then label it in a few megabytes of memory.
MAX_LOCAL_EDGES = 1 << 18


def connected_components(
    edges: MaterializedTable, work: Workspace, level: int = 0
) -> MaterializedTable:
    """Compute ``(node, component)`` rows from edges ``(a, b)``. Each component is identified by one of its nodes.

    At each level, every node merges into the node with the lowest hash among itself and its neighbours. This removes a
    constant fraction of the nodes regardless of graph shape, so chains take logarithmically many levels. Partial
    aggregation avoids skew from high-degree nodes.
    """
    if edges.n_rows <= MAX_LOCAL_EDGES:
        return work.store(
            map_batches(
                edges.df.coalesce(1),
                _label_components_locally,
                "node bigint, component bigint",
            )
        )

    endpoints = explode(array("a", "b"))
    neighbours = edges.df.withColumn("node", endpoints).withColumn(
        "neighbour", endpoints
    )
    representative = min_by("neighbour", xxhash64(lit(level), "neighbour"))
    node_mapping = work.store(
        neighbours.groupBy("node").agg(representative.alias("into"))
    )

    remapped = edges.df
    for endpoint in ("a", "b"):
        remapped = remapped.join(
            node_mapping.lookup.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    new_edges = remapped.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    )
    components = connected_components(
        work.store(new_edges.where(col("a") != col("b")).distinct()), work, level + 1
    )
    labelled = join_components(node_mapping.df.toDF("member", "node"), components)
    return work.store(labelled.select(col("member").alias("node"), "component"))


def join_components(rows: DataFrame, components: MaterializedTable) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return rows.join(components.lookup, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays).ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    while not np.array_equal(left := root[edges[0::2]], right := root[edges[1::2]]):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
