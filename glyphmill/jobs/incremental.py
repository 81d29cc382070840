"""Incremental scoring jobs that process only pending data after an interruption or a new delivery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_date

from glyphmill.functions.scalars import SECONDS_PER_DAY, utc_day
from glyphmill.network import Network
from glyphmill.operators.merging import mark_as_kept, resolve_upserts
from glyphmill.operators.scoring import classify_scans, classify_usable
from glyphmill.sources.versions import KeyedTable, VersionedTable

DAILY_PREDICTIONS_SCHEMA = (
    "image_id bigint, received_day date, predicted int, confidence float, run_no int"
)
COMPLETED_DAYS_SCHEMA = "received_day date, run_no int"
CURRENT_PREDICTIONS_SCHEMA = (
    "image_id bigint, predicted int, confidence float, outcome string"
)


def _to_epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def _utc_midnight(epoch_day: int) -> Column:
    return timestamp_seconds(lit(epoch_day * SECONDS_PER_DAY))


class DailyScoring:
    """Score scans by UTC arrival date, tracking completed days in a persistent commit log.

    Each batch of days is staged in a versioned directory and committed by a log entry with the same version.
    Uncommitted output is never read and is overwritten by the next run. Completed days are never reprocessed.
    """

    def __init__(self, scans: DataFrame, network: Network, output_path: str) -> None:
        self.spark = scans.sparkSession
        self.network = network
        self.scans = scans.withColumn("received_day", utc_day(col("received_at")))
        self._predictions = VersionedTable(
            self.spark, f"{output_path}/predictions", DAILY_PREDICTIONS_SCHEMA
        )
        self._record = VersionedTable(
            self.spark, f"{output_path}/completed_days", COMPLETED_DAYS_SCHEMA
        )

    def run(
        self,
        before: date | None = None,
        days_per_batch: int = 32,
        run_no: int | None = None,
        closed: bool = False,
    ) -> list[date]:
        """Score the pending days before the cutoff in chronological order and return them.

        ``before`` is the exclusive cutoff: the first day on which scans may still arrive. It defaults to the latest
        day with scans, which is deferred to a later run unless ``closed`` is set. An interruption loses at most
        ``days_per_batch`` days of work. Rows are tagged with ``run_no``, by default the highest committed one plus 1.
        """
        run_by_day = dict(self.completed_days().collect())
        received_days = {
            day for (day,) in self.scans.select("received_day").distinct().collect()
        }
        before = before or (
            date.max if closed else max(received_days, default=date.min)
        )
        pending_days = sorted(
            day for day in received_days - run_by_day.keys() if day < before
        )
        run_no = run_no or max(run_by_day.values(), default=0) + 1
        for start in range(0, len(pending_days), days_per_batch):
            days = pending_days[start : start + days_per_batch]
            self.write_days(days, run_no)
            commit_df = self.spark.createDataFrame(pa.table({"received_day": days}))
            self._record.write(commit_df.withColumn("run_no", lit(run_no)))
        return pending_days

    def write_days(self, days: Sequence[date], run_no: int) -> None:
        """Stage predictions for ``days`` without committing. The time range filter is pushed down to the file scan."""
        received_at = col("received_at")
        epoch_days = list(map(_to_epoch_day, days))
        in_range = (received_at >= _utc_midnight(min(epoch_days))) & (
            received_at < _utc_midnight(max(epoch_days) + 1)
        )
        scans = self.scans.where(in_range & unix_date("received_day").isin(epoch_days))
        predictions = classify_scans(scans, self.network, carry=["received_day"])
        output_df = predictions.withColumns(
            {"confidence": col("confidence").cast("float"), "run_no": lit(run_no)}
        )
        self._predictions.stage(output_df, self._record.next_number())

    def completed_days(self) -> DataFrame:
        return self._record.read(self._record.numbers()).drop("version")

    def predictions(self) -> DataFrame:
        return self._predictions.read(self._record.numbers()).drop("version")


class CurrentPredictions(KeyedTable):
    """Table of one model's latest prediction per image, updated incrementally by scoring each new delivery."""

    def __init__(self, spark: SparkSession, path: str, network: Network) -> None:
        super().__init__(spark, path, CURRENT_PREDICTIONS_SCHEMA, "image_id")
        self.network = network

    def create(self, examples: DataFrame) -> None:
        self.replace(
            mark_as_kept(self._stored(classify_usable(examples, self.network)))
        )

    def apply(self, scans: DataFrame) -> None:
        """Upsert predictions for a delivery's valid images. An invalid rescan leaves the existing prediction as is."""
        self.upsert(
            resolve_upserts(
                self._stored(classify_scans(scans, self.network)), self.read()
            )
        )

    @staticmethod
    def _stored(predictions: DataFrame) -> DataFrame:
        return predictions.select(
            "image_id", "predicted", col("confidence").cast("float")
        )
