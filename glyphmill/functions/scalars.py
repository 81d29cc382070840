"""Scalar column expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    try_divide,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage (0 to 100), or null if ``denominator`` is 0."""
    return try_divide(numerator * 100.0, denominator)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide using integer arithmetic, which stays exact beyond 2**53."""
    return call_function("div", dividend, lit(divisor))


def sum_where(condition: Column, count: Column) -> Column:
    """Sum ``count`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(when(condition, count).otherwise(0))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
