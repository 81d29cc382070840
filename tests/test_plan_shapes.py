"""Tests for physical plan properties that matter at scale. Auto-broadcast is disabled to simulate large tables."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from glyphmill.network import standard_topology
from glyphmill.operators import probabilities
from glyphmill.plans import evaluation, preparation, records, scoring, training
from glyphmill.plans.inputs import Inputs
from glyphmill.sources import tables
from glyphmill.training import Averaged, shares

SCORING_QUERIES = [
    evaluation.vector_accuracy,
    evaluation.accuracy,
    evaluation.confusion_matrix,
    evaluation.worst_mistakes,
    evaluation.compare_models,
    evaluation.rank_saved_models,
    evaluation.accuracy_by_writer,
    evaluation.daily_accuracy,
    training.aggregate_gradients,
]
MAP_ONLY_QUERIES = [
    preparation.load_split,
    preparation.reshape_tensor,
    scoring.predict,
    scoring.ensemble_predict,
]
JVM_QUERIES = [
    preparation.validate_images,
    preparation.count_examples,
    preparation.attach_labels,
    preparation.add_channel_axis,
    preparation.assign_batches,
    records.evaluate_predictions,
    records.cross_entropy,
    records.loss_quantiles,
    records.top_k_accuracy,
    records.class_report,
    records.confidence_calibration,
    records.class_auc,
    records.acceptance_threshold,
    records.prediction_changes,
    records.training_history,
    records.training_throughput,
]


@pytest.fixture
def plan_of(spark, small_dir, monkeypatch, capsys):
    """Yield a function that returns the numbered nodes of a query's physical plan as (name, details) tuples."""

    def explain(query):
        query(spark, small_dir).explain("formatted")
        return re.findall(
            r"^\(\d+\) (\w+)(.*?)(?=\n\n|\Z)",
            capsys.readouterr().out,
            re.MULTILINE | re.DOTALL,
        )

    monkeypatch.setattr(tables, "spread", lambda scan: scan)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_node_details(plan, *node_names):
    return [details for name, details in plan if name in node_names]


@pytest.mark.parametrize("query", SCORING_QUERIES)
def test_images_are_serialized_to_python_once_and_never_shuffled(plan_of, query):
    plan = plan_of(query)
    assert len(get_node_details(plan, "ArrowEvalPython", "MapInArrow")) == 1
    assert not re.search(
        r"\b(data|pixels|embedding)#", "".join(get_node_details(plan, "Exchange"))
    )


@pytest.mark.parametrize("query", MAP_ONLY_QUERIES)
def test_map_only_queries_do_not_shuffle(plan_of, query):
    plan = plan_of(query)
    assert get_node_details(plan, "Scan") and not get_node_details(
        plan, "Exchange", "BatchEvalPython"
    )


@pytest.mark.parametrize("query", JVM_QUERIES)
def test_reports_avoid_python_udfs_and_single_partition_shuffles(plan_of, query):
    plan = plan_of(query)
    assert not get_node_details(
        plan,
        "ArrowEvalPython",
        "BatchEvalPython",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    )
    assert get_node_details(plan, "Exchange") and "SinglePartition" not in "".join(
        get_node_details(plan, "Exchange")
    )


def test_pixels_are_shuffled_once_for_deduplication_and_label_join(plan_of):
    exchanges = get_node_details(plan_of(preparation.add_channel_axis), "Exchange")
    assert len(exchanges) == 2 and all(
        "hashpartitioning(image_id" in exchange for exchange in exchanges
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = get_node_details(plan_of(evaluation.accuracy), "Scan")
    assert "EqualTo(split,test)" in scan and "image_id" not in scan
    assert "pixels" not in "".join(
        get_node_details(plan_of(preparation.attach_labels), "Scan")
    )


def test_top_misclassifications_are_limited_before_the_shuffle(plan_of):
    assert any(
        "Partial" in details
        for details in get_node_details(
            plan_of(evaluation.worst_mistakes), "WindowGroupLimit"
        )
    )


def shuffled_types(df):
    """Return the schema string of each shuffle in the physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    schemas = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            schemas.append(node.schema().simpleString())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.initialPlan())
        if node.nodeName() == "InMemoryTableScan":
            nodes.append(node.relation().cachedPlan())
        nodes += map(node.children().apply, range(node.children().size()))
    return schemas


@pytest.mark.usefixtures("plan_of")
@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (records.confidence_calibration, 0),
        (records.acceptance_threshold, 0),
        (records.cross_entropy, 1),
        (records.class_auc, 1),
    ],
)
def test_vectors_are_shuffled_at_most_once(
    spark, small_dir, monkeypatch, query, n_shuffles
):
    monkeypatch.setattr(probabilities, "checkpointed", lambda df: df)
    shuffles = shuffled_types(query(spark, small_dir))
    assert (
        shuffles
        and sum("array<float>" in schema or "binary" in schema for schema in shuffles)
        == n_shuffles
    )


@pytest.mark.parametrize("cached_rows", [1000, 10])
def test_training_shuffles_no_float_arrays_and_stored_shards_are_not_shuffled_or_cached(
    spark, small_dir, monkeypatch, cached_rows
):
    monkeypatch.setattr(shares, "CACHED_ROWS_PER_WORKER", cached_rows)
    schedule = Averaged(workers=3, average_every=None)
    with schedule.deal(
        Inputs(spark, small_dir).training(), standard_topology()
    ) as shards:
        shuffles = shuffled_types(shards.blocks_in(range(1)))
        is_cached = not spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert "array<float>" not in "".join(shuffles)
    assert bool(shuffles) == is_cached == (cached_rows == 1000)


def test_file_with_one_large_row_group_is_repartitioned_across_all_cores(
    spark, tmp_path
):
    random_table = pa.table({"value": np.random.default_rng(0).random(1_750_000)})
    pq.write_table(
        random_table, tmp_path / "one.parquet", row_group_size=len(random_table)
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        df = tables.spread(spark.read.parquet(str(tmp_path / "one.parquet")))
        assert (
            df.select(spark_partition_id()).distinct().count()
            == spark.sparkContext.defaultParallelism
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
