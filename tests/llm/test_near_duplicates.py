import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql.functions import lit

from glyphmill.llm import linking, queries, queries_sql
from glyphmill.llm.components import connected_components
from glyphmill.llm.near_duplicates import NearDuplicates
from glyphmill.llm.ragged import Ragged
from glyphmill.llm.sketches import (
    EMPTY_BIN,
    Banding,
    fast_similarity_sketch,
    minhash_sketch,
)
from glyphmill.llm.words import shingle_sets
from glyphmill.llm.workspace import workspace
from tests.llm.corpora import (
    EDGE_CASE_SAMPLES,
    edge_case_texts,
    make_documents_df,
    apply_random_edits,
    min_ids_by_component,
    random_text,
    has_same_rows,
    shingles_of,
)
from tests.support import assert_same_table, run_sql


def expected_groups(rows):
    return [
        (doc_id, len(shingles_of(text)), min_id, doc_id == min_id)
        for (doc_id, text), min_id in zip(rows, min_ids_by_component(rows))
    ]


def make_near_duplicate_rows():
    """Return shuffled rows containing an edit chain, near-threshold duplicate clusters and boilerplate-heavy texts."""
    chain = [random_text(120, "chain")]
    while len(chain) < 40:
        chain.append(apply_random_edits(chain[-1], 3, len(chain)))
    variants = [
        apply_random_edits(random_text(60, "cloud"), 2, seed) for seed in range(250)
    ]
    variants += [
        apply_random_edits(random_text(85, "near misses"), 2, -seed)
        for seed in range(1, 200)
    ]
    boilerplate = [
        f"{random_text(seed % 25 + 1, seed)} {random_text(60, 'passage')}"
        for seed in range(150)
    ]
    texts = chain + variants + boilerplate + variants[:5]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def verified_pairs(monkeypatch):
    counts = []
    original_verify = linking._SimilarityGraph.verify

    def count_and_verify(graph, pairs):
        counts.append(pairs.distinct().count())
        original_verify(graph, pairs)

    monkeypatch.setattr(linking._SimilarityGraph, "verify", count_and_verify)
    return counts


@given(edge_case_texts)
@settings(deadline=None)
def test_hashing_preserves_shingle_set_overlap(texts):
    hashed = [
        set(row)
        for row in shingle_sets(
            linking.split_lowercase_words(pa.array(texts, pa.string())).hashes(), 5
        ).rows()
    ]
    unhashed = list(map(shingles_of, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize("sketch", [fast_similarity_sketch, minhash_sketch])
@pytest.mark.parametrize("union", [4, 40, 2000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(sketch, union):
    elements = np.random.default_rng(0).integers(
        2**64, size=(400, union), dtype=np.uint64
    )
    full_sketches, subset_sketches = (
        sketch(Ragged(elements[:, :size].ravel(), np.arange(401) * size), 128)
        for size in (union, union * 3 // 4)
    )
    assert (subset_sketches != EMPTY_BIN).all()
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.15 * (0.75 * 0.25 / 128) ** 0.5
    banding = Banding.tuned(128, 0.75, 0.99999)
    collisions = banding.buckets(full_sketches) == banding.buckets(subset_sketches)
    assert (
        collisions.mean() == pytest.approx(0.75**banding.rows, abs=0.02)
        and collisions.any(axis=1).all()
    )


def test_banding_maximizes_rows_per_band_for_target_recall():
    assert Banding.tuned(128, 0.75, 0.99999) == (32, 4)
    assert Banding.tuned(128, 0.75, 0.9) == (18, 7)
    with pytest.raises(ValueError):
        Banding.tuned(2, 0.75, 0.999)


def test_connected_components_handles_path_and_star_graphs(spark, large_scale_plans):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1500, n) for n in range(1000, 1400)]
        + [(2000, 2001), (2001, 2000)]
    )
    with workspace(spark, "test") as ws:
        labels = connected_components(
            ws.store(spark.createDataFrame(edges, "a bigint, b bigint")), ws
        ).df.collect()
    assert sorted(row.node for row in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({row.component for row in labels}) == 3
    assert all(row.node // 1000 == row.component // 1000 for row in labels)


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_table(
        queries.near_duplicate_groups(spark, sample_dir).toArrow(), expected
    )


@pytest.mark.parametrize("large_scale", [False, True])
def test_oversized_buckets_preserve_connected_components(
    spark, request, large_scale, verified_pairs, monkeypatch
):
    if large_scale:
        monkeypatch.setattr(linking, "ROUND_GROWTH", 4)
        request.getfixturevalue("large_scale_plans")
    rows = make_near_duplicate_rows()
    assert has_same_rows(
        NearDuplicates().groups(make_documents_df(spark, rows)), expected_groups(rows)
    )
    assert len(verified_pairs) > (2 if large_scale else 1)


def test_skewed_groups_avoid_quadratic_comparisons(spark, verified_pairs):
    base = random_text(200, "base")
    passage = random_text(60, "passage")
    texts = [base] * 1000 + [apply_random_edits(base, 2, n) for n in range(1000)]
    texts += [f"{random_text(25, n)} {passage}" for n in range(1000)]
    groups_df = (
        NearDuplicates()
        .groups(make_documents_df(spark, enumerate(texts)))
        .select("doc_id", "component_id")
    )
    assert has_same_rows(groups_df, [(n, 0 if n < 2000 else n) for n in range(3000)])
    assert sum(verified_pairs) < 5 * len(texts)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = random_text(12, "edge").split()
    rows = [
        *enumerate(EDGE_CASE_SAMPLES),
        *enumerate(EDGE_CASE_SAMPLES, 100),
        # Sets of 8, 6 and 4 shingles: the first two match at exactly the Jaccard threshold.
        *((200 + n, " ".join(words[: 12 - 2 * n])) for n in range(3)),
        *enumerate(["Few WORDS é", "few\twords  é", "few words É", "few words"], 300),
        *[
            (None, "x"),
            (400, "twice"),
            (400, "twice"),
            (401, "twice"),
            (401, "another text"),
        ],
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit("clash") for name in ("node", "size", "text_hash", "kept")}
    )
    expected = expected_groups(rows)
    assert has_same_rows(NearDuplicates().groups(docs), expected)
    expected_deduplicated = [
        (*row, *["clash"] * 4) for row, group in zip(rows, expected) if group[-1]
    ]
    assert has_same_rows(NearDuplicates().drop(docs), expected_deduplicated)


def test_empty_table(spark):
    assert NearDuplicates().groups(make_documents_df(spark, [])).collect() == []
