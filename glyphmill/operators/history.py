"""Aggregate the workers' batch reports into loss and accuracy per epoch, weighting every image equally."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

REPORT_KEY = ["training_id", "attempt", "epoch", "step", "worker"]


def report_metrics() -> list[Column]:
    """Return aggregate expressions over (n, loss_sum, n_correct): n, loss, n_bad_loss and accuracy as a fraction.

    A report whose loss is null, NaN or infinite is counted in n_bad_loss and excluded from the loss only.
    """
    has_finite_loss = coalesce(F.abs("loss_sum") < inf, lit(False))
    return [
        F.sum("n").alias("n"),
        try_divide(
            F.sum(when(has_finite_loss, col("loss_sum"))),
            F.sum(when(has_finite_loss, col("n"))),
        ).alias("loss"),
        count_if(~has_finite_loss).alias("n_bad_loss"),
        try_divide(F.sum("n_correct"), F.sum("n")).alias("accuracy"),
    ]


def summarise_reports(reports: DataFrame, by: Sequence[str]) -> DataFrame:
    return reports.groupBy(*by).agg(*report_metrics())


def top_row_per_group(
    totals: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by descending ``order_by``. Intended for pre-aggregated input."""
    window = Window.partitionBy(*partition_by).orderBy(*map(desc, order_by))
    return (
        totals.withColumn("_place", row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )


def training_history(reports: DataFrame) -> DataFrame:
    """Return metrics per training run and epoch, from the deduplicated reports of the epoch's latest attempt."""
    attempts = (
        reports.dropDuplicates(REPORT_KEY)
        .groupBy("training_id", "epoch", "attempt")
        .agg(count_distinct("step").alias("n_steps"), *report_metrics())
    )
    return top_row_per_group(attempts, ["training_id", "epoch"], ["attempt"])
