import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from glyphmill.llm import packing, queries
from tests.llm.corpora import EDGE_CASE_SAMPLES, make_documents_df, has_same_rows
from tests.support import read_arrow


def total_padding(histogram, boundaries):
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


def assert_valid_packing(rows, lengths, max_length, batch_tokens):
    expected = [
        (doc_id, start, min(max_length, length - start))
        for doc_id, length in lengths
        for start in range(0, length or 0, max_length)
    ]
    assert Counter(tuple(row[:3]) for row in rows) == Counter(expected)

    boundaries = sorted({row.padded_length for row in rows})
    batches = defaultdict(list)
    for row in rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch_rows in batches.items():
        (padded_length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * padded_length <= batch_tokens
        if (
            batch_id + 1 in batches
            and batches[batch_id + 1][0].padded_length == padded_length
        ):
            assert len(batch_rows) == batch_tokens // padded_length
    return boundaries


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    lengths = sorted(histogram)
    boundaries = packing.optimal_boundaries(
        np.array(lengths), np.array([histogram[n] for n in lengths]), n_buckets
    )
    candidates = [
        (*inner, lengths[-1])
        for size in range(n_buckets)
        for inner in combinations(lengths[:-1], size)
    ]
    assert len(boundaries) <= n_buckets
    assert total_padding(histogram, boundaries.tolist()) == min(
        total_padding(histogram, candidate) for candidate in candidates
    )


def test_query_packs_every_token(spark, sample_dir, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    docs = read_arrow(sample_dir, "documents").to_pylist()
    lengths = [(doc["doc_id"], len(tokenizer.encode(doc["text"])) + 1) for doc in docs]
    assert (
        len(
            assert_valid_packing(
                queries.length_batches(spark, sample_dir).collect(),
                lengths,
                2048,
                65536,
            )
        )
        == 16
    )


def test_packing_is_plan_independent_with_edge_cases_and_skewed_lengths(
    spark, request, monkeypatch
):
    rng = random.Random(0)
    lengths = [(n, 7 if n % 2 else rng.randint(1, 90)) for n in range(3000)]
    lengths += [
        (None, 5),
        (None, 5),
        (1, 7),
        (-1, None),
        (-2, 0),
        (-3, -4),
        (-4, 64),
        (-5, 10_000),
    ]
    docs = spark.createDataFrame(lengths, "doc_id bigint, n_tokens int").withColumn(
        "bucket", lit("clash")
    )
    rows = packing.pack_by_length(docs, 32, 4, 100).collect()
    assert len(assert_valid_packing(rows, lengths, 32, 100)) == 4

    request.getfixturevalue("large_scale_plans")
    monkeypatch.setattr(packing, "BLOCK_SEQUENCES", 8)
    assert has_same_rows(packing.pack_by_length(docs.repartition(5), 32, 4, 100), rows)


def test_token_counts_match_reference_tokenizer_on_edge_cases(spark, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    counts_df = packing.count_tokens(
        make_documents_df(spark, enumerate(EDGE_CASE_SAMPLES)), byte_tokenizer
    ).select("doc_id", "n_tokens")
    assert has_same_rows(
        counts_df,
        enumerate(len(tokenizer.encode(text or "")) + 1 for text in EDGE_CASE_SAMPLES),
    )


def test_empty_table(spark, byte_tokenizer):
    assert (
        packing.pack_by_length(
            packing.count_tokens(make_documents_df(spark, []), byte_tokenizer)
        ).collect()
        == []
    )
