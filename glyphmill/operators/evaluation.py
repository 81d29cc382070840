"""Evaluate predicted classes against labels.

The reports take rows with ``label`` and ``predicted`` and group them by the columns in ``by``. All begin with a
partial aggregation, so skewed groups do not slow them down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    get,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from glyphmill.functions.classes import is_correct
from glyphmill.functions.scalars import percentage, integer_divide, sum_where
from glyphmill.network import DIGIT_CLASSES
from glyphmill.operators.labels import attach_labels


def _is_correct_prediction() -> Column:
    return is_correct(col("predicted"), col("label"))


def with_accuracy_pct(counts: DataFrame) -> DataFrame:
    """Add ``accuracy_pct``, from 0 to 100, to rows with ``n`` and ``n_correct``; null where n is 0."""
    return counts.withColumn("accuracy_pct", percentage(col("n_correct"), col("n")))


def match_predictions(
    classified: DataFrame, labels: DataFrame, key: str = "image_id"
) -> DataFrame:
    """Inner join predictions to labels on ``key``, adding ``label`` and ``correct``."""
    return attach_labels(classified, labels, key).withColumn(
        "correct", _is_correct_prediction()
    )


def accuracy(classified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute n, n_correct and accuracy_pct per group. A null predicted class counts as incorrect."""
    counts = classified.groupBy(*by).agg(
        count("*").alias("n"), count_if(_is_correct_prediction()).alias("n_correct")
    )
    return with_accuracy_pct(counts)


def accuracy_with_worst_label(classified: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``accuracy`` and each group's most often misclassified label (the smallest on a tie; null if none)."""
    by_label = accuracy(classified, [*by, "label"]).withColumn(
        "n_wrong", col("n") - col("n_correct")
    )
    worst_label = F.min(when(col("n_wrong") > 0, struct(-col("n_wrong"), "label")))[
        "label"
    ]
    counts = by_label.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum("n_correct").alias("n_correct"),
        worst_label.alias("worst_label"),
    )
    return with_accuracy_pct(counts).select(
        *by, "n", "n_correct", "accuracy_pct", "worst_label"
    )


def trailing_accuracy(classified: DataFrame, date_col: str, days: int = 7) -> DataFrame:
    """Compute daily ``accuracy`` and ``trailing_accuracy_pct`` over the ``days`` calendar days ending on each date.

    Dates with no rows are omitted. Daily counts are exploded to every date whose trailing period includes them,
    which avoids an unpartitioned window.
    """
    exploded = accuracy(classified, [date_col]).withColumn(
        "_lag", explode(sequence(lit(0), lit(days - 1)))
    )
    is_same_day = col("_lag") == 0
    trailing = exploded.groupBy(date_add(date_col, "_lag").alias(date_col)).agg(
        percentage(F.sum("n_correct"), F.sum("n")).alias("trailing_accuracy_pct"),
        sum_where(is_same_day, col("n")).alias("n"),
        sum_where(is_same_day, col("n_correct")).alias("n_correct"),
    )
    days_with_rows = with_accuracy_pct(trailing.where("n > 0"))
    return days_with_rows.select(
        date_col, "n", "n_correct", "accuracy_pct", "trailing_accuracy_pct"
    )


def confusion_matrix(classified: DataFrame, classes: int = DIGIT_CLASSES) -> DataFrame:
    """Return n and its percentage of the label's rows for each (label, predicted) pair, including empty cells."""
    cell_id = col("id")
    empty_cells = classified.sparkSession.range(
        classes * classes, numPartitions=1
    ).select(
        integer_divide(cell_id, classes).cast("int").alias("label"),
        (cell_id % classes).cast("int").alias("predicted"),
    )
    padded = classified.select("label", "predicted", lit(1).alias("n")).unionByName(
        empty_cells.withColumn("n", lit(0))
    )
    cells = padded.groupBy("label", "predicted").agg(F.sum("n").alias("n"))
    return cells.withColumn(
        "pct_of_label",
        percentage(col("n"), F.sum("n").over(Window.partitionBy("label"))),
    )


def class_report(
    classified: DataFrame, by: Sequence[str] = (), classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Compute precision, recall and F1 as percentages per group and class; null where the denominator is 0."""
    cells = classified.groupBy(*by, "label", "predicted").agg(count("*").alias("n"))
    is_actual_class = col("label") == col("class_no")
    is_predicted_class = col("predicted") == col("class_no")
    counts = (
        cells.withColumn("class_no", explode(sequence(lit(0), lit(classes - 1))))
        .groupBy(*by, "class_no")
        .agg(
            sum_where(is_actual_class, col("n")).alias("n_label"),
            sum_where(is_predicted_class, col("n")).alias("n_predicted"),
            sum_where(is_actual_class & is_predicted_class, col("n")).alias(
                "n_correct"
            ),
        )
    )
    n_label = col("n_label")
    n_predicted = col("n_predicted")
    n_correct = col("n_correct")
    return counts.withColumns(
        {
            "precision_pct": percentage(n_correct, n_predicted),
            "recall_pct": percentage(n_correct, n_label),
            "f1_pct": percentage(2 * n_correct, n_label + n_predicted),
        }
    )


def top_misclassifications(classified: DataFrame, per_label: int = 10) -> DataFrame:
    """Return the highest-confidence misclassifications for each label, breaking ties by ascending image_id.

    Spark limits each task to ``per_label`` rows per label before the shuffle.
    """
    misclassified = classified.where(col("predicted") != col("label")).select(
        "label",
        "image_id",
        "predicted",
        "confidence",
        get("prediction", "label").alias("label_probability"),
    )
    window = Window.partitionBy("label").orderBy(desc("confidence"), "image_id")
    ranked = misclassified.withColumn("place", row_number().over(window)).where(
        col("place") <= per_label
    )
    return ranked.select(
        "label", "place", "image_id", "predicted", "confidence", "label_probability"
    )
