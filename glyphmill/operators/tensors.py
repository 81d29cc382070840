"""Change the type or shape of a tensor column."""

from __future__ import annotations

from math import prod

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    format_string,
    raise_error,
    when,
)

from glyphmill.functions.tensors import (
    array_depth,
    flattened,
    map_elements,
    reshape_vector,
)
from glyphmill.network import Shape


def _column_depth(df: DataFrame, column: str) -> int:
    return array_depth(df.schema[column].dataType)


def resolve_column_shape(
    df: DataFrame, column: str, shape: Shape | None = None
) -> Shape:
    """Return ``shape``, falling back to the shape that a reader or layer stored in the column metadata."""
    shape = shape or df.schema[column].metadata.get("shape")
    if not shape:
        raise ValueError(f"column {column} has no recorded shape, so one must be given")
    return tuple(shape)


def cast_tensor(df: DataFrame, column: str, element_type: str = "float") -> DataFrame:
    """Cast a scalar, or every element of an array of any depth, to ``element_type`` without scaling."""
    depth = _column_depth(df, column)
    converted = col(column).cast("array<" * depth + element_type + ">" * depth)
    return df.withColumn(column, converted).withMetadata(
        column, df.schema[column].metadata
    )


def add_channel_axis(df: DataFrame, column: str) -> DataFrame:
    """Add a trailing axis of size one: (28, 28) becomes (28, 28, 1) and a scalar becomes (1,). Nulls are preserved."""
    expanded = map_elements(col(column), _column_depth(df, column), array)
    return df.withColumn(column, when(col(column).isNotNull(), expanded))


def flatten_tensor(df: DataFrame, column: str) -> DataFrame:
    """Flatten nested arrays into a row-major vector; the result is null if the tensor or any inner array is null."""
    return df.withColumn(column, flattened(col(column), _column_depth(df, column)))


def require_length(df: DataFrame, column: str, shape: Shape) -> DataFrame:
    """Add a lazy check that each vector's length matches ``shape``. Nulls are allowed.

    A mismatch raises an error with the actual and expected sizes when the column is evaluated.
    """
    length = array_size(column)
    message = format_string(
        f"%d values do not fit shape {tuple(shape)}, which takes {prod(shape)}", length
    )
    return df.withColumn(
        column, when(length != prod(shape), raise_error(message)).otherwise(col(column))
    )


def reshape_tensor(
    df: DataFrame, column: str, shape: Shape | None = None, strict: bool = False
) -> DataFrame:
    """Reshape a flat vector into nested arrays, reversing ``flatten_tensor``.

    Vectors are never padded or truncated: a length mismatch yields null, or raises an error if ``strict`` is set.
    """
    shape = resolve_column_shape(df, column, shape)
    if strict:
        df = require_length(df, column, shape)
    return df.withColumn(
        column,
        when(array_size(column) == prod(shape), reshape_vector(col(column), shape)),
    )
