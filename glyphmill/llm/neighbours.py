"""Approximate nearest neighbour search by Euclidean distance, using learned partitions and exact reranking."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from glyphmill.llm.batches import add_columns, map_batches
from glyphmill.llm.numerics import hash_to_uniform, array_literal
from glyphmill.llm.ragged import Ragged, sizes_to_offsets
from glyphmill.llm.routing import Classifier, Router, fit_classifier
from glyphmill.sources.folders import checkpointed, publish

# Approximate number of vector components per tile, on each of the index and query sides. A task holds one tile.
TILE_VALUES = 1 << 21
# Maximum number of distances or logits computed at once.
BLOCK_VALUES = 1 << 21
MIN_SAMPLE_PER_PARTITION = 32
MAX_SAMPLE_VALUES = 1 << 24
# Maximum number of weights per router level, which bounds the broadcast size.
MAX_ROUTER_VALUES = 1 << 23
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, partition_no int"
CLASSIFIER_SCHEMA = "part bigint, bias double, weights array<double>"


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``(id, vector)`` for rows with a non-null id and a non-null, non-zero vector of finite components."""
    rows = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return rows.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(
        len(vectors), dimensions
    )


def _sample_by_hash(rows: DataFrame, n_rows: int, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the lowest id hashes. Prefiltering on the hash avoids sorting most other rows."""
    sample_key = hash_to_uniform(lit(seed), "id")
    return (
        rows.where(sample_key * n_rows <= 2 * size + 64)
        .orderBy(sample_key, "vector")
        .limit(size)
    )


class Probing(NamedTuple):
    probes: int
    recall: float


class NeighbourIndex(NamedTuple):
    """Index of valid vectors, each assigned to its most probable partition by the router, with partition sizes."""

    rows: DataFrame
    sizes: np.ndarray
    router: Router

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_size: int = 8192,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> NeighbourIndex:
        """Fit each of the router's classifiers on at most ``sample_size`` vectors, then index all vectors.

        The partition count is roughly the square root of the vector count. The default sample size supports 256
        regions. If needed, executors subdivide each region into up to as many partitions, subject to
        ``MAX_ROUTER_VALUES``.

        Rows rejected by ``select_valid_vectors`` and vectors that differ from the most common length are excluded from
        both the index and queries. Rows with duplicate ids are all candidates, but only their minimum vector is used
        as a query. Other columns are ignored, and empty input produces an index that returns no matches. Only samples
        are shuffled.
        """
        valid_df = select_valid_vectors(vectors, id_col, vector_col)
        length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
        dimensions, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        valid_df = valid_df.where(F.size("vector") == dimensions)

        sample_size = min(sample_size, MAX_SAMPLE_VALUES // dimensions)
        sample = _to_matrix(
            _sample_by_hash(valid_df, n_rows, sample_size, seed).toArrow()["vector"],
            dimensions,
        )
        target_depth = _bisection_depth(
            min(int(n_rows**0.5), MAX_ROUTER_VALUES // dimensions)
        )
        region_depth = min(
            target_depth, _bisection_depth(len(sample) // MIN_SAMPLE_PER_PARTITION)
        )
        router = Router.flat(fit_classifier(sample, region_depth, seed))
        if partition_depth := min(target_depth - region_depth, region_depth):
            sampled_df = valid_df.where(
                hash_to_uniform(lit(seed), "vector") * n_rows
                <= sample_size * router.n_partitions
            )
            router = _subdivide_regions(
                router, sampled_df, partition_depth, sample_size, seed
            )
        rows = checkpointed(_assign_partitions(valid_df, router))
        return cls(rows, _partition_sizes(rows, router), router)

    def save(self, folder: str) -> None:
        """Save the index to a new folder. The partitions table is written last and acts as the commit marker."""
        spark, (regions, partitions) = self.rows.sparkSession, map(
            _classifier_to_table, self.router
        )
        publish(self.rows, f"{folder}/rows")
        publish(spark.createDataFrame(regions).coalesce(1), f"{folder}/regions")
        partitions_with_sizes = partitions.append_column("size", pa.array(self.sizes))
        publish(
            spark.createDataFrame(partitions_with_sizes).coalesce(1),
            f"{folder}/partitions",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NeighbourIndex:
        """Load a saved index. Only the router (one row per region and partition) is collected to the driver."""
        regions, partitions = (
            spark.read.parquet(f"{folder}/{name}").toArrow().sort_by("part")
            for name in ("regions", "partitions")
        )
        dimensions = len(regions["weights"][0])
        router = Router(
            *(
                _classifier_from_table(table, dimensions, len(table))
                for table in (regions, partitions)
            )
        )
        return cls(
            spark.read.parquet(f"{folder}/rows"), partitions["size"].to_numpy(), router
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in its ``probes`` most probable partitions.

        Returns ``(query_id, rank, vec_id, score)``. The score is the exact distance in double precision, and ties are
        broken by the smaller id. Rows with the query's own id are excluded. Additional partitions are probed if needed,
        so each query gets ``k`` results if the index has that many.
        """
        matches = self._probe(
            checkpointed(
                self._routed(self._askable(queries, id_col, vector_col), k, probes)
            ),
            k,
        )
        return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")

    def tune(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        trials: int = 128,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> Probing:
        """Return the minimum probe count that reaches ``recall``, along with the recall achieved. Ground truth comes
        from a brute-force search of the whole index for a sample of ``trials`` queries.
        """
        valid_queries = self._askable(queries, id_col, vector_col)
        dimensions = self.dimensions
        sample = (
            _sample_by_hash(
                valid_queries,
                valid_queries.count(),
                min(trials, TILE_VALUES // dimensions),
                1,
            )
            .toArrow()
            .sort_by("id")
        )
        broadcast_sample = self.rows.sparkSession.sparkContext.broadcast(sample)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _rerank(broadcast_sample.value, batch, dimensions, k)

        ground_truth = _top_k_matches(
            self.rows.mapInArrow(search_brute_force, MATCHES_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return Probing(1, 1.0)
        routes = self.router.route(_to_matrix(sample["vector"], dimensions))
        match_routes = routes[np.searchsorted(sample["id"], ground_truth["query_id"])]
        probe_ranks = 1 + (
            match_routes == ground_truth["partition_no"].to_numpy()[:, None]
        ).argmax(axis=1)
        recall_by_probes = np.cumsum(np.bincount(probe_ranks)) / len(probe_ranks)
        probes = int(np.searchsorted(recall_by_probes, recall))
        return Probing(probes, float(recall_by_probes[probes]))

    @property
    def dimensions(self) -> int:
        return self.router.dimensions

    def _askable(self, queries: DataFrame, id_col: str, vector_col: str) -> DataFrame:
        valid_queries = select_valid_vectors(queries, id_col, vector_col).where(
            F.size("vector") == self.dimensions
        )
        return valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))

    def _routed(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Add each query's ``route``: its top ``probes`` partitions, extended until they hold more than ``k`` rows."""
        get_router = _broadcast_router(queries.sparkSession, self.router)
        sizes = self.sizes

        def add_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            router = get_router()
            for batch in batches:
                for block in pa.table(batch).to_batches(
                    max(BLOCK_VALUES // len(sizes), 1)
                ):
                    order = router.route(
                        _to_matrix(block["vector"], router.dimensions)
                    ).astype(np.int32)
                    is_probed = (np.arange(len(sizes)) < probes) | (
                        sizes[order].cumsum(axis=1) - sizes[order] <= k
                    )
                    routes = Ragged(
                        order[is_probed], sizes_to_offsets(is_probed.sum(axis=1))
                    ).to_lists()
                    yield block.append_column(
                        "route", routes.cast(pa.list_(pa.int32()))
                    )

        return map_batches(
            queries, add_routes, f"{queries.schema.toDDL()}, route array<int>"
        )

    def _probe(self, queries: DataFrame, k: int) -> DataFrame:
        """Rerank candidates in each query's ``route``. Large partitions are tiled on both the index and query sides."""
        probes_df = queries.select(
            "id", "vector", explode("route").alias("partition_no")
        )
        dimensions = self.dimensions
        n_row_blocks, n_query_blocks = (
            array_literal(sizes * dimensions // TILE_VALUES + 1)[col("partition_no")]
            for sizes in (self.sizes, _partition_sizes(probes_df, self.router))
        )

        def hash_to_block(n_blocks: Column) -> Column:
            return pmod(xxhash64("id"), n_blocks)

        def explode_blocks(n_blocks: Column) -> Column:
            return explode(sequence(lit(0), n_blocks - 1))

        def group_by_tile(rows: DataFrame, row_block: Column, query_block: Column):
            tiled_df = rows.select(
                "*", row_block.alias("row_block"), query_block.alias("query_block")
            )
            return tiled_df.groupBy("partition_no", "row_block", "query_block")

        def rerank_tile(query_tile: pa.Table, index_tile: pa.Table) -> pa.Table:
            schema = pa.schema(
                {
                    "query_id": "int64",
                    "vec_id": "int64",
                    "score": "double",
                    "partition_no": "int32",
                }
            )
            return pa.Table.from_batches(
                _rerank(query_tile, index_tile, dimensions, k), schema
            )

        query_tiles = group_by_tile(
            probes_df, explode_blocks(n_row_blocks), hash_to_block(n_query_blocks)
        )
        return query_tiles.cogroup(
            group_by_tile(
                self.rows, hash_to_block(n_row_blocks), explode_blocks(n_query_blocks)
            )
        ).applyInArrow(rerank_tile, MATCHES_SCHEMA)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query. Spark applies the limit within each task before the shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.withColumn("rank", rank).where(col("rank") <= k)


def _bisection_depth(n_parts: int) -> int:
    return max(n_parts, 1).bit_length() - 1


def _classifier_to_table(classifier: Classifier, first_part: int = 0) -> pa.Table:
    parts = first_part + np.arange(len(classifier.bias))
    return pa.table(
        {"part": parts, "bias": classifier.bias, "weights": list(classifier.weights.T)}
    )


def _classifier_from_table(
    table: pa.Table, dimensions: int, n_parts: int
) -> Classifier:
    """Deserialise a classifier from an Arrow table. Parts missing from the table remain untrained."""
    classifier = Classifier.untrained(dimensions, n_parts)
    parts = table["part"].to_numpy()
    classifier.weights[:, parts] = _to_matrix(table["weights"], dimensions).T
    classifier.bias[parts] = table["bias"].to_numpy()
    return classifier


def _subdivide_regions(
    flat_router: Router, sampled_df: DataFrame, levels: int, sample_size: int, seed: int
) -> Router:
    """Split regions in parallel, fitting ``2 ** levels`` partitions each on up to ``sample_size`` distinct vectors."""
    dimensions = flat_router.dimensions

    def fit_region(region: pa.Table) -> pa.Table:
        sample = _to_matrix(region.sort_by("place")["vector"], dimensions)
        return _classifier_to_table(
            fit_classifier(sample, levels, seed),
            region["partition_no"][0].as_py() << levels,
        )

    sample_rank = row_number().over(
        Window.partitionBy("partition_no").orderBy(xxhash64("vector"), "vector")
    )
    partitioned_df = _assign_partitions(
        sampled_df.select("vector").distinct(), flat_router
    ).repartition(flat_router.n_partitions, "partition_no")
    samples = partitioned_df.withColumn("place", sample_rank).where(
        col("place") <= sample_size
    )
    classifier_table = (
        samples.groupBy("partition_no")
        .applyInArrow(fit_region, CLASSIFIER_SCHEMA)
        .toArrow()
    )
    return Router(
        flat_router.regions,
        _classifier_from_table(
            classifier_table, dimensions, flat_router.n_partitions << levels
        ),
    )


def _broadcast_router(spark: SparkSession, router: Router) -> Callable[[], Router]:
    """Broadcast the router as plain arrays, so executors can load it without this package installed."""
    broadcast_arrays = spark.sparkContext.broadcast(
        [tuple(classifier) for classifier in router]
    )
    return lambda: Router(*map(Classifier._make, broadcast_arrays.value))


def _assign_partitions(rows: DataFrame, router: Router) -> DataFrame:
    """Add each vector's ``partition_no``."""
    get_router = _broadcast_router(rows.sparkSession, router)

    def predict_partitions(vectors: pa.Array) -> dict:
        local_router = get_router()
        matrix = _to_matrix(vectors, local_router.dimensions)
        blocks = np.array_split(
            matrix, len(matrix) * len(local_router.regions.bias) // BLOCK_VALUES + 1
        )
        return {
            "partition_no": np.concatenate(
                [local_router.place(block) for block in blocks]
            )
        }

    return add_columns(
        rows, col("vector"), "partition_no int", lambda: predict_partitions
    )


def _partition_sizes(rows: DataFrame, router: Router) -> np.ndarray:
    counts = rows.groupBy("partition_no").count().toArrow()
    sizes = np.zeros(router.n_partitions, np.int64)
    sizes[counts["partition_no"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _rerank(
    query_table: pa.Table,
    candidates: pa.Table | pa.RecordBatch,
    dimensions: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches per query by exact distance, after pruning with bounds from a matrix product."""
    if not len(query_table) or not len(candidates):
        return
    query_ids = np.asarray(query_table["id"])
    queries = _to_matrix(query_table["vector"], dimensions)
    ids = np.asarray(candidates["id"])
    vectors = _to_matrix(candidates["vector"], dimensions)
    squared_norms = (vectors**2).sum(axis=1)
    kth = min(k, len(ids)) - 1
    tolerance = 4 * (dimensions + 2) * np.finfo(np.float64).eps
    for block in np.array_split(
        np.arange(len(queries)), len(queries) * len(ids) // BLOCK_VALUES + 1
    ):
        magnitudes = (queries[block] ** 2).sum(axis=1)[:, None] + squared_norms
        ids_differ = query_ids[block, None] != ids
        approx_sq_distances = np.where(
            ids_differ, magnitudes - 2 * queries[block] @ vectors.T, np.inf
        )
        upper_bound = np.partition(
            approx_sq_distances + tolerance * magnitudes, kth, axis=1
        )[:, kth, None]
        rows, columns = np.nonzero(
            ids_differ & ~(approx_sq_distances - tolerance * magnitudes > upper_bound)
        )
        rows = block[rows]
        chunks = np.array_split(
            np.arange(len(rows)), len(rows) * dimensions // BLOCK_VALUES + 1
        )
        scores = np.concatenate(
            [
                np.linalg.norm(queries[rows[c]] - vectors[columns[c]], axis=1)
                for c in chunks
            ]
        )

        # Matches are already ordered by query, so sorting within each query preserves the group offsets.
        top_k = np.lexsort([ids[columns], scores, rows])[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        ]
        match_indices = columns[top_k]
        matches = [
            query_ids[rows[top_k]],
            ids[match_indices],
            scores[top_k],
            np.asarray(candidates["partition_no"])[match_indices],
        ]
        yield pa.record_batch(matches, ["query_id", "vec_id", "score", "partition_no"])
