"""Prepare rows for an upsert, tracking in ``outcome`` each row's change type relative to the table's initial version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when


def mark_as_kept(df: DataFrame) -> DataFrame:
    """Set ``outcome`` to 'kept', marking the rows as a table's initial version."""
    return df.withColumn("outcome", lit("kept"))


def resolve_upserts(
    changes: DataFrame,
    target: DataFrame,
    key: str = "image_id",
    keep_if_null: Sequence[str] = (),
) -> DataFrame:
    """Return the rows to upsert, marked 'updated' if the key was in the target's initial version, else 'inserted'.

    This makes the merge idempotent. A null in a ``keep_if_null`` column preserves the existing value.
    """
    existing = target.select(key, struct("outcome", *keep_if_null).alias("_stored"))
    merged_columns = {name: coalesce(name, f"_stored.{name}") for name in keep_if_null}
    merged_columns["outcome"] = when(
        col("_stored.outcome").isin("kept", "updated"), "updated"
    ).otherwise("inserted")
    return (
        changes.join(existing, key, "left").withColumns(merged_columns).drop("_stored")
    )
