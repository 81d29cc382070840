"""Compare models on the same labelled examples, or estimate a model's accuracy from a sample."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    transform,
    xxhash64,
)

from glyphmill.functions.classes import is_correct, cross_entropy_loss, predicted_class
from glyphmill.functions.inference import MAX_WEIGHTS
from glyphmill.network import DIGIT_CLASSES, DIGIT_SHAPE, Network, Shape, Topology
from glyphmill.operators.audit import validate_models
from glyphmill.operators.evaluation import accuracy, with_accuracy_pct
from glyphmill.operators.scoring import classify, predict_per_network
from glyphmill.sources.folders import checkpointed
from glyphmill.sources.models import ModelRegistry

# Each pass over the examples scores at most this many models, with at most MAX_WEIGHTS weights in total.
MODELS_PER_PASS = 32


def classify_with_each(
    examples: DataFrame, networks: Mapping[str, Network]
) -> DataFrame:
    """Filter to valid examples and add one predicted-class column per network, named after that network."""
    scored = predict_per_network(examples, list(networks.values()), output="_vectors")
    class_columns = {
        name: predicted_class(col("_vectors")[index])
        for index, name in enumerate(networks)
    }
    return scored.withColumns(class_columns).drop("_vectors")


def compare_models(examples: DataFrame, live: Network, candidate: Network) -> DataFrame:
    """Count, per label, the examples that both, one or neither model classifies correctly, and the disagreements."""
    classified = classify_with_each(examples, {"_live": live, "_next": candidate})
    live_correct, candidate_correct = (
        is_correct(col(name), col("label")) for name in ("_live", "_next")
    )
    return classified.groupBy("label").agg(
        count("*").alias("n"),
        count_if(live_correct & candidate_correct).alias("both_right"),
        count_if(live_correct & ~candidate_correct).alias("only_live_right"),
        count_if(~live_correct & candidate_correct).alias("only_next_right"),
        count_if(~live_correct & ~candidate_correct).alias("both_wrong"),
        count_if(col("_live") != col("_next")).alias("n_disagree"),
    )


def rank_models(
    examples: DataFrame,
    registry: ModelRegistry,
    shape: Shape = DIGIT_SHAPE,
    classes: int = DIGIT_CLASSES,
) -> DataFrame:
    """Rank every complete classifier with this input shape and class count by its accuracy on the valid examples.

    The final unpartitioned window sorts only one row per model.
    """
    empty_df = examples.sparkSession.createDataFrame(
        [], "model_name string, correct boolean, loss double"
    ).limit(0)
    scored_groups = (
        _score_models(examples, registry.load_all(names))
        for names in _iter_candidate_groups(registry, shape, classes)
    )
    results = (
        reduce(DataFrame.unionByName, scored_groups, empty_df)
        .groupBy("model_name")
        .agg(
            count("correct").alias("n"),
            count_if("correct").alias("n_correct"),
            avg("loss").alias("loss"),
        )
    )
    rank = (
        row_number()
        .over(Window.orderBy(desc("n_correct"), "model_name"))
        .alias("place")
    )
    return with_accuracy_pct(results).select(
        "model_name", "n", "n_correct", "accuracy_pct", "loss", rank
    )


def _iter_candidate_groups(
    registry: ModelRegistry, shape: Shape, classes: int
) -> Iterator[list[str]]:
    """Yield the names of the models to evaluate, in groups that fit in one task's memory."""
    complete_models = validate_models(registry).where("status = 'complete'")
    topologies = registry.models.join(
        complete_models, "model_name", "left_semi"
    ).select("model_name", "topology")
    group, weight_count = [], 0
    for name, topology_json in topologies.toLocalIterator():
        topology = Topology.from_json(topology_json)
        if topology.is_classifier and (topology.input_shape, topology.n_outputs) == (
            tuple(shape),
            classes,
        ):
            if group and (
                len(group) == MODELS_PER_PASS
                or weight_count + topology.n_weights > MAX_WEIGHTS
            ):
                yield group
                group, weight_count = [], 0
            group.append(name)
            weight_count += topology.n_weights
    if group:
        yield group


def _score_models(examples: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Return (model_name, correct, loss) for each example and model.

    Each model also gets a placeholder row with null metrics, so it appears even if no examples are scored.
    """
    names = lit(list(networks))
    label = col("label")
    metrics = transform(
        "_vectors",
        lambda vector, index: struct(
            names[index].alias("model_name"),
            is_correct(predicted_class(vector), label).alias("correct"),
            cross_entropy_loss(vector, label).alias("loss"),
        ),
    )
    scored = predict_per_network(
        examples, list(networks.values()), output="_vectors"
    ).select(inline(metrics))
    placeholders = examples.sparkSession.range(1, numPartitions=1).select(
        explode(names).alias("model_name")
    )
    return scored.unionByName(placeholders, allowMissingColumns=True)


def sample_rows(
    rows: DataFrame, n_rows: int, size: int, seed: int, key: str = "image_id"
) -> DataFrame:
    """Sample ``size`` of the ``n_rows`` rows uniformly without replacement by taking the lowest seeded key hashes.

    A hash threshold pre-filters the table to slightly more than the sample size, so the final top-k avoids merging
    ``size`` rows from every task. The threshold is raised in the rare case that too few rows pass it.
    """
    if n_rows <= size:
        return rows
    key_hash = xxhash64(lit(seed), key)
    fraction = (size + 6 * sqrt(size) + 20) / n_rows
    while True:
        candidates = checkpointed(rows.where(key_hash / 2.0**64 + 0.5 <= fraction))
        if fraction >= 1 or candidates.count() >= size:
            return candidates.orderBy(key_hash, key).limit(size)
        fraction *= 2


def estimate_accuracy(
    examples: DataFrame, network: Network, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate accuracy from a sample of the examples. The same seed gives the same sample regardless of row order."""
    n_population = examples.count()
    sample = sample_rows(
        examples.select("image_id", "data", "label"), n_population, sample_size, seed
    )
    return accuracy(classify(sample, network)).select(
        lit(n_population).cast("bigint").alias("n_population"),
        col("n").alias("n_sampled"),
        "accuracy_pct",
    )
