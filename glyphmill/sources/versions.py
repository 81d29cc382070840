"""Versioned Parquet tables with atomic commits: each write goes to a new version directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from glyphmill.sources.folders import list_names, write_text


class VersionedTable:
    """A table with one Parquet directory per version, committed by writing a marker file after the data.

    A failed write leaves an uncommitted directory, which readers ignore and the next attempt overwrites. Concurrent
    writers are not supported. Older versions are retained because a running job may still be reading them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed version numbers in ascending order."""
        committed = [
            int(name)
            for name in list_names(self.spark, f"{self.path}/_finished")
            if name.isdigit()
        ]
        return sorted(
            version for version in committed if before is None or version < before
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def stage(self, rows: DataFrame, version: int) -> None:
        """Write a version's rows without committing it."""
        rows.write.mode("overwrite").parquet(self.folder(version))

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Write and commit ``version``, which defaults to the next one. Streaming queries pass their batch ID.

        A committed version is never overwritten. A replayed micro-batch is still evaluated,
        because stateful operators must run in order to commit their state.
        """
        if version is None:
            version = self.next_number()
        elif version in self.numbers():
            rows.write.format("noop").mode("overwrite").save()
            return
        self.stage(rows, version)
        write_text(self.spark, f"{self.path}/_finished/{version}", "")

    def read(self, versions: list[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        reader = self.spark.read.schema(f"{self.schema}, version bigint").option(
            "basePath", self.path
        )
        if not versions:
            return self.spark.createDataFrame(
                [], f"{self.schema}, version bigint"
            ).limit(0)
        return reader.parquet(*map(self.folder, versions))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.read(self.numbers(before)[-1:]).drop("version")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a full snapshot plus subsequent upserts.

    An upsert writes only the changed rows. Readers merge them with an anti join, which avoids shuffling the
    snapshot as long as the changed keys are small enough for Spark to broadcast. After ``fold_after`` upserts,
    the table is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        fold_after: int = 16,
    ) -> None:
        self.spark = spark
        self.key = key
        self.fold_after = fold_after
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", schema)
        self._upserts = VersionedTable(spark, f"{path}/upserts", schema)

    def exists(self) -> bool:
        return self._next_number() > 0

    def read(self) -> DataFrame:
        snapshot_versions, upsert_versions = self._current()
        snapshot = self._snapshots.read(snapshot_versions).drop("version")
        changes = self._upserts.read(upsert_versions)
        unchanged = snapshot.join(changes.select(self.key), self.key, "left_anti")
        if len(upsert_versions) > 1:
            newest_first = Window.partitionBy(self.key).orderBy(desc("version"))
            changes = changes.withColumn(
                "version", row_number().over(newest_first)
            ).where("version = 1")
        return changes.drop("version").unionByName(unchanged)

    def replace(self, rows: DataFrame) -> None:
        self._snapshots.write(rows, self._next_number())

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert rows, which must be unique by key. Streaming queries pass their batch ID as ``version``."""
        self._upserts.write(rows, self._next_number() if version is None else version)
        if len(self._current()[1]) >= self.fold_after:
            self.fold()

    def fold(self) -> None:
        """Compact the table into a single snapshot so that reads need only a scan."""
        if upsert_versions := self._current()[1]:
            self._snapshots.write(self.read(), upsert_versions[-1])

    def _current(self) -> tuple[list[int], list[int]]:
        snapshot = self._snapshots.numbers()[-1:]
        return snapshot, [
            version
            for version in self._upserts.numbers()
            if not snapshot or version > snapshot[0]
        ]

    def _next_number(self) -> int:
        return max(self._snapshots.numbers() + self._upserts.numbers(), default=-1) + 1
