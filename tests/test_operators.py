"""Unit tests for the operators, using small inputs with known results."""

from math import log, nan

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, timestamp_seconds

from glyphmill.network import Dense, Flatten, Network, Topology
from glyphmill.operators import (
    batching,
    comparison,
    evaluation,
    ingest,
    labels,
    probabilities,
    runs,
    scoring,
    tensors,
)
from glyphmill.plans.inputs import Inputs
from tests.support import assert_rows, assert_same_table


def make_single_column_df(spark, values, data_type):
    return spark.createDataFrame([(value,) for value in values], f"x {data_type}")


def values(df, column="x"):
    return [row[column] for row in df.collect()]


def test_flatten_and_reshape_round_trip(spark):
    tensor = np.arange(24.0).reshape(2, 3, 4).tolist()
    flat_df = tensors.flatten_tensor(
        make_single_column_df(spark, [tensor, None], "array<array<array<float>>>"), "x"
    )
    assert values(flat_df) == [list(range(24)), None]
    assert values(tensors.reshape_tensor(flat_df, "x", (2, 3, 4), strict=True)) == [
        tensor,
        None,
    ]


def test_length_mismatch_returns_null_or_raises_with_both_sizes(spark, small_dir):
    short_df = make_single_column_df(spark, [[0.0] * 783], "array<float>")
    assert values(tensors.reshape_tensor(short_df, "x", (28, 28, 1))) == [None]
    with pytest.raises(PySparkException, match="783 values.*784"):
        tensors.reshape_tensor(short_df, "x", (28, 28, 1), strict=True).collect()
    with pytest.raises(PySparkException, match="783 values.*784"):
        scoring.predict(
            short_df, Inputs(spark, small_dir).model("digits_linear"), "x", strict=True
        ).collect()


def test_channel_axis_and_cast_work_at_any_depth(spark):
    for tensor, data_type, expected in (
        (7, "int", [7.0]),
        ([[1, None]], "array<array<smallint>>", [[[1.0], [None]]]),
    ):
        cast_df = tensors.cast_tensor(
            make_single_column_df(spark, [tensor, None], data_type), "x"
        )
        assert values(tensors.add_channel_axis(cast_df, "x")) == [expected, None]


def test_oversized_networks_are_not_broadcast(spark):
    topology = Topology((28, 28, 1), (Flatten(), Dense(30_000, "softmax")))
    with pytest.raises(ValueError, match="exceeds"):
        scoring.predict(
            make_single_column_df(spark, [None], "array<float>"),
            Network.zeros(topology),
            "x",
        )


def test_decode_class_returns_first_argmax_or_null_for_invalid_vectors(spark):
    vectors = make_single_column_df(
        spark,
        [[0.2, 0.4, 0.4], [0.2, nan, 0.4], [0.2, None], [], None],
        "array<double>",
    )
    assert values(scoring.decode_class(vectors, "x"), "predicted") == [
        1,
        None,
        None,
        None,
        None,
    ]


def test_predictions_join_labels_by_key_and_null_counts_as_incorrect(spark):
    predicted_df = spark.createDataFrame(
        [(1, 1), (2, 2), (3, 3), (4, None), (5, 5)], "image_id long, predicted int"
    )
    labels_df = spark.createDataFrame(
        [(9, 9), (4, 0), (3, 3), (2, 2), (1, 1)], "image_id long, label int"
    )
    assert_rows(
        evaluation.accuracy(evaluation.match_predictions(predicted_df, labels_df)),
        [(4, 3, 75.0)],
    )


def test_cross_entropy_clips_probabilities_and_rejects_out_of_range_labels(spark):
    rows = [
        (0, 3, [0.1] * 10),
        (1, 3, [1.0] + [0.0] * 9),
        (1, None, [0.1] * 10),
        (1, 3, None),
    ]
    scored_df = spark.createDataFrame(
        rows, "part int, label int, prediction array<double>"
    )
    assert_rows(
        probabilities.cross_entropy(scored_df, ["part"]),
        [(0, 1, 0, log(10)), (1, 1, 2, -log(1e-7))],
    )
    with pytest.raises(PySparkException):
        probabilities.cross_entropy(scored_df.withColumn("label", lit(10))).collect()


@pytest.fixture(scope="module")
def tied_scores():
    """Return two-class scores with many ties and a very wide range, plus noisy labels correlated with them."""
    rng = np.random.default_rng(5)
    p = np.r_[
        rng.integers(0, 65, 300) / 64,
        rng.random(300),
        10.0 ** -rng.integers(1, 45, 100),
    ]
    return np.c_[p, 1 - p].astype(np.float32), (rng.random(len(p)) > p).astype(int)


def make_scored_df(spark, scores, y_true):
    return spark.createDataFrame(
        list(zip(y_true.tolist(), scores.tolist())),
        "label int, prediction array<float>",
    )


def test_auc_equals_fraction_of_concordant_pairs(spark, tied_scores):
    (scores, y_true), expected = tied_scores, []
    for k in range(2):
        positive = scores[y_true == k, k, None]
        negative = scores[y_true != k, k]
        expected.append(
            (
                k,
                len(positive),
                len(negative),
                np.mean((positive > negative) + (positive == negative) / 2),
            )
        )
    assert_rows(
        probabilities.class_auc(make_scored_df(spark, scores, y_true), classes=2),
        expected,
    )


@pytest.mark.parametrize("percent", [50, 90, 95, 100])
def test_acceptance_threshold_matches_brute_force_search(spark, tied_scores, percent):
    scores, y_true = tied_scores
    confidence = scores.max(axis=1)
    is_correct = scores.argmax(axis=1) == y_true
    candidates = [
        (t, np.sum(confidence >= t), np.sum(is_correct[confidence >= t]))
        for t in confidence
    ]
    expected = min(
        candidate
        for candidate in candidates
        if 100 * candidate[2] >= percent * candidate[1]
    )
    result = probabilities.acceptance_threshold(
        make_scored_df(spark, scores, y_true), target=percent / 100, classes=2
    )
    assert_rows(result, [(len(y_true), *expected)])


def test_label_coverage_supports_more_than_64_classes(spark):
    history = spark.range(130).select(
        lit(1).alias("image_id"), col("id").cast("int").alias("label")
    )
    history = history.withColumn("labelled_at", timestamp_seconds(lit(0)))
    assert_rows(
        labels.label_coverage(history, history, classes=100), [(1, 99, 100, "labelled")]
    )


def test_batches_follow_key_order_across_gaps(spark):
    examples = (
        spark.range(70)
        .select((col("id") * col("id") * 977 - 50_000).alias("image_id"))
        .repartition(5)
    )
    rows = sorted(batching.assign_batches(examples).collect())
    assert [row[1:] for row in rows] == [divmod(rank, 32) for rank in range(70)]


def test_ranking_groups_buckets_when_there_are_too_many_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(batching, "MAX_LOCAL_BUCKETS", 20)
    keys = spark.range(3000).selectExpr("if(id % 2 = 0, xxhash64(id), id * 99) AS key")
    ranked_df, count = batching.rank_by_key(keys, "key")
    assert count == 3000 and [row.rank for row in sorted(ranked_df.collect())] == list(
        range(3000)
    )


def test_shards_are_disjoint_complete_and_independently_readable(spark, out):
    examples = spark.range(500).selectExpr(
        "id * 3 AS image_id", "array(1F) AS data", "0 AS label"
    )
    batching.write_shards(batching.shard_examples(examples, workers=4), out)
    for worker in range(4):
        assert sorted(
            values(batching.read_shards(spark, out, worker), "image_id")
        ) == list(range(3 * worker, 1500, 12))


def test_sample_depends_on_the_seed_but_not_on_row_order(spark):
    ids_df = spark.range(20_000).withColumnRenamed("id", "image_id")

    def sample_ids(df, seed, n_rows=20_000):
        return sorted(values(comparison.sample_rows(df, n_rows, 500, seed), "image_id"))

    sample = sample_ids(ids_df, 1)
    assert len(set(sample)) == 500 and 9000 < np.mean(sample) < 11_000
    assert sample == sample_ids(ids_df.repartition(7), 1) != sample_ids(ids_df, 2)
    assert sample == sample_ids(
        ids_df, 1, n_rows=100_000
    ), "a cut-off that lets too few rows pass is widened"


def test_model_ranking_is_independent_of_pass_count(spark, small_dir, monkeypatch):
    inputs = Inputs(spark, small_dir)
    examples = ingest.filter_labelled_examples(inputs.read("examples"), "test")
    single_pass_ranking = comparison.rank_models(examples, inputs.registry()).toArrow()
    monkeypatch.setattr(comparison, "MODELS_PER_PASS", 3)
    assert_same_table(
        comparison.rank_models(examples, inputs.registry()).toArrow(),
        single_pass_ranking,
    )
