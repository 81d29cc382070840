"""Compute training throughput from workers' batch report timestamps. No single task holds an entire training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    floor,
    lag,
    last,
    log2,
    min_by,
    shiftright,
    signum,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from glyphmill.operators.history import REPORT_KEY
from glyphmill.sources.folders import checkpointed

ATTEMPT_KEY = ["training_id", "attempt"]
STEP_KEY = [*ATTEMPT_KEY, "epoch", "step"]
MICROSECONDS_PER_SECOND = 1e6
# Step numbers that differ only in this many low bits share a window partition (block) and are sorted by one task.
BLOCK_BITS = 12
# Log-scale buckets (bands) per doubling of the duration. Limits the median search to one band's distinct durations.
BANDS_PER_DOUBLING = 256


def training_throughput(reports: DataFrame) -> DataFrame:
    """Return throughput metrics per training run and attempt, ignoring duplicate reports.

    A step ends at its latest report and is timed from the end of the previous step, so the first has no duration.
    ``wait_seconds`` sums the time between each report and the end of its step. ``slowest_worker`` is the worker that
    most often reported last, with ties broken by lowest worker ID.
    """
    deduped = reports.select(
        *REPORT_KEY, "n", unix_micros("reported_at").alias("at")
    ).dropDuplicates(REPORT_KEY)
    with_step_end = deduped.withColumn(
        "end", F.max("at").over(Window.partitionBy(*STEP_KEY))
    )
    by_worker = with_step_end.groupBy(*ATTEMPT_KEY, "worker").agg(
        count_if(col("at") == col("end")).alias("n_last"),
        F.sum((col("end") - col("at")) / MICROSECONDS_PER_SECOND).alias("wait"),
    )
    worker_stats = by_worker.groupBy(*ATTEMPT_KEY).agg(
        F.count("*").cast("int").alias("n_workers"),
        F.sum("wait").alias("wait_seconds"),
        min_by("worker", struct(-col("n_last"), "worker")).alias("slowest_worker"),
    )

    steps = checkpointed(
        _with_durations(
            with_step_end.groupBy(*STEP_KEY, "end").agg(F.sum("n").alias("n"))
        )
    )
    seconds = zeroifnull(F.sum("duration")) / MICROSECONDS_PER_SECOND
    n_timed_images = F.sum(when(col("duration").isNotNull(), col("n")))
    step_stats = steps.groupBy(*ATTEMPT_KEY).agg(
        F.count("*").alias("n_steps"),
        seconds.alias("seconds"),
        when(seconds > 0, try_divide(n_timed_images, seconds)).alias(
            "images_per_second"
        ),
    )
    joined = step_stats.join(_median_durations(steps), ATTEMPT_KEY, "left").join(
        worker_stats, ATTEMPT_KEY
    )
    metric_columns = [
        "n_steps",
        "seconds",
        "images_per_second",
        "median_step_seconds",
        "wait_seconds",
    ]
    return joined.select(*ATTEMPT_KEY, "n_workers", *metric_columns, "slowest_worker")


def _with_durations(steps: DataFrame) -> DataFrame:
    """Compute step durations using a lag within each block. Only a block's first step needs a cross-block lag."""
    block_window = Window.partitionBy(
        *ATTEMPT_KEY, "epoch", shiftright("step", BLOCK_BITS)
    ).orderBy("step")
    block_end = last("end").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    lagged = steps.withColumns(
        {"previous": lag("end").over(block_window), "block_end": block_end}
    )
    previous_block_end = lag("block_end").over(
        Window.partitionBy(*ATTEMPT_KEY).orderBy("epoch", "step")
    )
    is_first = col("previous").isNull()
    combined = lagged.where(~is_first).unionByName(
        lagged.where(is_first).withColumn("previous", previous_block_end)
    )
    return combined.select(
        *ATTEMPT_KEY, "n", (col("end") - col("previous")).alias("duration")
    )


def _median_durations(steps: DataFrame) -> DataFrame:
    """Compute the exact median step duration per attempt.

    Cumulative counts locate the bands containing the two middle ranks, then the durations at those ranks.
    """
    duration = col("duration")
    count = col("count")
    band = floor(signum(duration) * log2(F.abs(duration) + 1) * BANDS_PER_DOUBLING)
    histogram = (
        steps.where(duration.isNotNull())
        .groupBy(*ATTEMPT_KEY, "duration")
        .count()
        .withColumn("band", band)
    )
    band_counts = histogram.groupBy(*ATTEMPT_KEY, "band").agg(
        F.sum(count).alias("count")
    )

    attempt_window = Window.partitionBy(*ATTEMPT_KEY)
    total = F.sum(count).over(attempt_window)
    band_offset = F.sum(count).over(attempt_window.orderBy("band")) - count
    median_ranks = array(
        floor((total + 1) / 2) - band_offset, floor(total / 2) + 1 - band_offset
    )
    candidates = band_counts.withColumn("places", median_ranks).withColumn(
        "place", explode("places")
    )
    median_bands = candidates.where(col("place").between(1, count)).select(
        *ATTEMPT_KEY, "band", "place"
    )

    cumulative_count = F.sum(count).over(
        Window.partitionBy(*ATTEMPT_KEY, "band").orderBy("duration")
    )
    ranked = histogram.withColumn("reached", cumulative_count).join(
        median_bands, [*ATTEMPT_KEY, "band"]
    )
    medians = ranked.where(
        col("place").between(col("reached") - count + 1, col("reached"))
    )
    return medians.groupBy(*ATTEMPT_KEY).agg(
        (avg(duration) / MICROSECONDS_PER_SECOND).alias("median_step_seconds")
    )
