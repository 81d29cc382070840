import numpy as np
import pytest
from pyspark.sql.functions import lit

from glyphmill.llm import neighbours, queries
from glyphmill.llm.neighbours import NeighbourIndex
from glyphmill.llm.routing import partition_graph, build_knn_graph
from tests.support import assert_rows, read_arrow


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def brute_force_neighbours(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        distances = np.sqrt(((matrix - vectors[query_id]) ** 2).sum(axis=1))
        nearest = [idx for idx in np.lexsort([ids, distances]) if ids[idx] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, int(ids[idx]), distances[idx])
            for rank, idx in enumerate(nearest, 1)
        )


def recall(rows, ground_truth):
    return np.mean(
        [
            (query_id, neighbour_id) in {(row[0], row[2]) for row in rows}
            for query_id, _, neighbour_id, _ in ground_truth
        ]
    )


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    return (
        1000
        + 4 * rng.standard_normal((40, 16))[np.arange(n_rows) % 40]
        + rng.standard_normal((n_rows, 16))
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(make_clustered_vectors(2001))
    partition_ids = partition_graph(graph, 3, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {250, 251}
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_query_has_high_recall_and_exact_distances(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_arrow(sample_dir, "embeddings").to_pylist()
    }
    rows = sorted(queries.nearest_neighbours(spark, sample_dir).collect())
    ground_truth = list(
        brute_force_neighbours(vectors, sorted(n for n in vectors if n % 100 == 0))
    )
    assert [row[:2] for row in rows] == [row[:2] for row in ground_truth]
    assert (
        recall(rows, ground_truth) == pytest.approx(rows[0].measured_recall)
        and rows[0].measured_recall >= 0.9
    )
    for row in rows:
        difference = np.subtract(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(np.linalg.norm(difference), rel=1e-14)


def test_few_probes_reach_target_recall_on_clustered_vectors(spark):
    vectors = dict(enumerate(make_clustered_vectors(6000).tolist()))
    vectors_df = table(spark, vectors.items())
    index = NeighbourIndex.build(vectors_df, sample_size=2048)
    assert (
        index.sizes.sum() == 6000
        and len(index.sizes) == 64
        and index.sizes.max() < 4 * index.sizes.mean()
    )
    tuning = index.tune(vectors_df.where("vec_id < 1000"), 10)
    assert tuning.probes <= 8
    results = index.search(
        vectors_df.where("vec_id >= 5900"), 10, tuning.probes
    ).collect()
    assert recall(results, brute_force_neighbours(vectors, range(5900, 6000))) >= 0.9


def test_tiled_search_is_exact_with_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VALUES", 16 * 20)
    vectors = {
        n: [1e9] * 16 if n % 3 == 0 else (1e9 + vector).tolist()
        for n, vector in enumerate(make_clustered_vectors(450))
    }
    vectors_df = table(spark, vectors.items())
    index = NeighbourIndex.build(vectors_df)
    assert_rows(
        index.search(vectors_df.where("vec_id < 50"), 10, len(index.sizes)),
        list(brute_force_neighbours(vectors, range(50))),
    )
    assert (
        index.search(vectors_df.where("vec_id < 50"), 300, probes=1).count() == 50 * 300
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        -100: [1.0, 0.0],
        1: [0.0, 1.0],
        2: [0.0, -1.0],
        3: [1.0, 0.0],
        4: [3e38, 3e38],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = table(
        spark,
        [*valid_vectors.items(), *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
    )
    vectors_df = vectors_df.withColumns(
        {name: lit("clash") for name in ("id", "vector", "score")}
    )
    index = NeighbourIndex.build(vectors_df)
    assert_rows(
        index.search(vectors_df, 10, index.tune(vectors_df, 10).probes),
        list(brute_force_neighbours(valid_vectors, valid_vectors)),
    )


def test_search_deduplicates_queries_but_not_candidates(spark):
    vectors_df = table(spark, [*[(1, [1.0])] * 3, (2, [3.0]), (3, [6.0])])
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 2.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 3.0),
        (3, 2, 1, 5.0),
    ]
    assert_rows(
        NeighbourIndex.build(vectors_df).search(vectors_df, 2, probes=1), expected
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_search_returns_no_rows_without_neighbours(spark, rows):
    vectors_df = table(spark, rows)
    index = NeighbourIndex.build(vectors_df)
    assert (
        index.search(vectors_df, 10, index.tune(vectors_df, 10).probes).collect() == []
    )


@pytest.mark.parametrize("n_rows", [0, 400])
def test_index_save_and_load_preserves_search_results(spark, out, n_rows):
    vectors_df = table(spark, enumerate(make_clustered_vectors(n_rows).tolist()))
    index = NeighbourIndex.build(vectors_df)
    queries_df = vectors_df.where("vec_id < 40")
    index.save(out)
    expected = list(map(tuple, index.search(queries_df, 5, probes=1).collect()))
    assert_rows(
        NeighbourIndex.load(spark, out).search(queries_df, 5, probes=1), expected
    )


def test_regions_are_subpartitioned_when_sample_is_too_small(spark, out):
    vectors = dict(enumerate(make_clustered_vectors(6000).tolist()))
    vectors_df = table(spark, vectors.items())
    built_index = NeighbourIndex.build(vectors_df, sample_size=512)
    assert (len(built_index.router.regions.bias), built_index.router.branches) == (
        16,
        4,
    )
    assert (
        built_index.sizes.sum() == 6000
        and built_index.sizes.max() < 4 * built_index.sizes.mean()
    )
    np.testing.assert_equal(
        NeighbourIndex.build(vectors_df.repartition(3), sample_size=512).router,
        built_index.router,
    )

    built_index.save(out)
    loaded_index = NeighbourIndex.load(spark, out)
    np.testing.assert_equal(loaded_index[1:], built_index[1:])
    tuning = loaded_index.tune(vectors_df.where("vec_id < 1000"), 10)
    assert tuning.probes <= 12
    results = loaded_index.search(
        vectors_df.where("vec_id >= 5900"), 10, tuning.probes
    ).collect()
    assert recall(results, brute_force_neighbours(vectors, range(5900, 6000))) >= 0.9


def test_regions_with_at_most_one_distinct_vector_can_be_subpartitioned(spark):
    vectors = {n: [1.0 + n % 2, 0.0] for n in range(300)}
    vectors_df = table(spark, vectors.items())
    index = NeighbourIndex.build(vectors_df, sample_size=128)
    assert index.router.branches == 4 and index.sizes.sum() == 300
    assert_rows(
        index.search(vectors_df.where("vec_id < 4"), 10, len(index.sizes)),
        list(brute_force_neighbours(vectors, range(4))),
    )
