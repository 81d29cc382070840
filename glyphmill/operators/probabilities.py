"""Evaluate predicted probabilities: loss, top-k accuracy, calibration, AUC and acceptance thresholds.

The reports take rows with ``label`` and ``prediction`` and group them by the columns in ``by``. They use only rows
that have a label and one probability from 0 to 1 for each class.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from glyphmill.functions.classes import (
    is_probability_vector,
    cross_entropy_loss,
    label_rank,
)
from glyphmill.functions.scalars import percentage
from glyphmill.network import DIGIT_CLASSES
from glyphmill.operators.scoring import decode_class
from glyphmill.sources.folders import checkpointed

# Cumulative sums are computed per log-scale score band to bound the window partition size: single-precision scores
# from 0 to 1 span 150 powers of two with 8.4 million values each. Class scores spread over many powers of two, while
# confidences cluster just below 1 and so need finer bands.
SCORE_BANDS_PER_DOUBLING = 16
CONFIDENCE_BANDS_PER_DOUBLING = 1024
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _has_label_and_valid_prediction(classes: int) -> Column:
    return col("label").isNotNull() & is_probability_vector(col("prediction"), classes)


def _loss() -> Column:
    return cross_entropy_loss(col("prediction"), col("label"))


def _is_correct() -> Column:
    return col("predicted") == col("label")


def decode_valid_predictions(
    scored: DataFrame, classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Keep rows with a valid probability vector and replace it with its ``predicted`` class and ``confidence``.

    Calibration and threshold reports do not need the vector, so it can be dropped before any shuffle.
    """
    if "prediction" not in scored.columns:
        return scored
    return decode_class(
        scored.where(is_probability_vector(col("prediction"), classes))
    ).drop("prediction")


def _band(score: str, bands_per_doubling: int) -> Column:
    """Return the log-scale band index, which is non-decreasing in the score and lowest for a score of 0."""
    return floor(log2(greatest(col(score), lit(1e-300))) * bands_per_doubling)


def cross_entropy(
    scored: DataFrame, by: Sequence[str] = (), classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Compute n (rows used), n_skipped and the mean clipped cross-entropy. An out-of-range label raises an error."""
    losses = scored.select(
        *by, when(_has_label_and_valid_prediction(classes), _loss()).alias("loss")
    )
    return losses.groupBy(*by).agg(
        count("loss").alias("n"),
        count_if(col("loss").isNull()).alias("n_skipped"),
        avg("loss").alias("loss"),
    )


def loss_quantiles(
    scored: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (50, 90, 99),
    classes: int = DIGIT_CLASSES,
) -> DataFrame:
    """Compute approximate percentiles of the per-row loss from sketches merged across tasks; n is exact."""
    quantiles = percentile_approx(
        _loss(), [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    grouped = (
        scored.where(_has_label_and_valid_prediction(classes))
        .groupBy(*by)
        .agg(count("*").alias("n"), quantiles.alias("loss"))
    )
    exploded = grouped.withColumn("pct", lit(list(percentiles))).select(
        *by, "n", inline(arrays_zip("pct", "loss"))
    )
    return exploded.select(*by, "pct", "n", "loss")


def top_k_accuracy(
    scored: DataFrame,
    by: Sequence[str] = (),
    ks: Sequence[int] = (1, 2, 3),
    classes: int = DIGIT_CLASSES,
) -> DataFrame:
    """For each k, compute how often the label is among the k most probable classes; ties favour the lower class."""
    rank = label_rank(col("prediction"), col("label"))
    hits = [
        struct(lit(k).alias("k"), count_if(col("_place") <= k).alias("n_hit"))
        for k in ks
    ]
    grouped = (
        scored.where(_has_label_and_valid_prediction(classes))
        .select(*by, rank.alias("_place"))
        .groupBy(*by)
        .agg(count("*").alias("n"), array(*hits).alias("_hits"))
    )
    return grouped.select(*by, "n", inline("_hits")).select(
        *by, "k", "n", "n_hit", percentage(col("n_hit"), col("n")).alias("accuracy_pct")
    )


def confidence_calibration(
    scored: DataFrame,
    by: Sequence[str] = (),
    bins: int = 10,
    classes: int = DIGIT_CLASSES,
) -> DataFrame:
    """Compute n, mean confidence and accuracy (as a fraction) for each non-empty confidence bin."""
    confidence = col("confidence").cast("double")
    bin_no = least(floor(confidence * bins), lit(bins - 1)).cast("int")
    return (
        decode_valid_predictions(scored, classes)
        .where(col("label").isNotNull())
        .groupBy(*by, bin_no.alias("bin_no"))
        .agg(
            count("*").alias("n"),
            avg(confidence).alias("mean_confidence"),
            avg(_is_correct().cast("int")).alias("accuracy"),
        )
    )


def class_auc(
    scored: DataFrame, by: Sequence[str] = (), classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class, counting tied scores as half.

    Pairs are counted without being materialised. A positive outranks the lower-scoring negatives in its own band
    and all negatives in lower bands; both counts are cumulative sums over a bounded window.
    """
    group_keys = [*by, "class_no"]
    is_positive = col("label") == col("class_no")
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    totals = [F.sum(name).alias(name) for name in ("n_positive", "n_negative", "_wins")]

    score_counts = (
        scored.where(_has_label_and_valid_prediction(classes))
        .select(*by, "label", posexplode("prediction").alias("class_no", "_score"))
        .groupBy(*group_keys, "_score")
        .agg(
            count_if(is_positive).alias("n_positive"),
            count_if(~is_positive).alias("n_negative"),
        )
        .withColumn("_band", _band("_score", SCORE_BANDS_PER_DOUBLING))
    )
    lower_negatives_in_band = (
        F.sum(n_negative).over(
            Window.partitionBy(*group_keys, "_band").orderBy("_score")
        )
        - n_negative / 2
    )
    band_counts = (
        score_counts.withColumn("_wins", n_positive * lower_negatives_in_band)
        .groupBy(*group_keys, "_band")
        .agg(*totals)
    )
    negatives_below_band = (
        F.sum(n_negative).over(Window.partitionBy(*group_keys).orderBy("_band"))
        - n_negative
    )
    concordant_pairs = col("_wins") + n_positive.cast("double") * negatives_below_band
    auc = try_divide("_wins", n_positive.cast("double") * n_negative)
    return (
        band_counts.withColumn("_wins", concordant_pairs)
        .groupBy(*group_keys)
        .agg(*totals)
        .withColumn("auc", auc)
        .drop("_wins")
    )


def acceptance_threshold(
    scored: DataFrame,
    by: Sequence[str] = (),
    target: float = 0.99,
    classes: int = DIGIT_CLASSES,
) -> DataFrame:
    """Find the lowest confidence threshold that meets the ``target`` accuracy, with its accepted and correct counts.

    Accuracy need not be monotonic in confidence, so every distinct confidence is tested, in exact integer arithmetic.
    If none qualifies, the threshold is null and both counts are 0. The counts per confidence are used twice, so
    they are checkpointed and the predictions are read only once.
    """
    target_ratio = Fraction(str(target))
    confidence_counts = checkpointed(
        decode_valid_predictions(scored, classes)
        .where(col("label").isNotNull())
        .groupBy(*by, col("confidence").alias("threshold"))
        .agg(count("*").alias("n"), count_if(_is_correct()).alias("n_correct"))
        .withColumn("_band", _band("threshold", CONFIDENCE_BANDS_PER_DOUBLING))
        .select(struct(*by).alias("_group"), "_band", "threshold", "n", "n_correct")
    )
    band_counts = confidence_counts.groupBy("_group", "_band").agg(
        F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct")
    )
    across_bands_window = Window.partitionBy("_group").orderBy(desc("_band"))
    higher_band_counts = band_counts.select(
        "_group",
        "_band",
        (F.sum("n").over(across_bands_window) - col("n")).alias("_n_above"),
        (F.sum("n_correct").over(across_bands_window) - col("n_correct")).alias(
            "_correct_above"
        ),
    )
    within_band_window = Window.partitionBy("_group", "_band").orderBy(
        desc("threshold")
    )
    cumulative_counts = confidence_counts.join(
        higher_band_counts, ["_group", "_band"]
    ).withColumns(
        {
            "n_accepted": col("_n_above") + F.sum("n").over(within_band_window),
            "n_correct": col("_correct_above")
            + F.sum("n_correct").over(within_band_window),
        }
    )
    meets_target = (
        col("n_correct") * target_ratio.denominator
        >= col("n_accepted") * target_ratio.numerator
    )
    thresholds = cumulative_counts.groupBy("_group").agg(
        F.sum("n").alias("n"),
        F.min(when(meets_target, col("threshold"))).alias("threshold"),
        F.max(when(meets_target, col("n_accepted")).otherwise(0)).alias("n_accepted"),
        F.max(when(meets_target, col("n_correct")).otherwise(0)).alias("n_correct"),
    )
    return thresholds.select("_group.*", "n", "threshold", "n_accepted", "n_correct")
