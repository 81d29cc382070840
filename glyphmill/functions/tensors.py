"""Validation, reshaping and activation expressions for tensors stored in array columns. All run in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from math import inf, nan, prod

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    exists,
    exp,
    flatten,
    get,
    lit,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from glyphmill.network import DIGIT_SHAPE, Shape


def _contains_nan(values: Column) -> Column:
    """Return true if the array contains a NaN, null if it contains a null but no NaN, and false otherwise.

    ``array_contains`` checks both in one code-generated loop, whereas ``exists`` would interpret a lambda per element.
    """
    return array_contains(values, lit(nan).cast("float"))


def has_no_missing_values(values: Column) -> Column:
    """Check whether the vector is non-null and contains no nulls or NaNs. Never null."""
    return _contains_nan(values).eqNullSafe(False)


def is_finite(values: Column) -> Column:
    """Check whether the vector is non-empty and all its elements are finite. Never null."""
    return coalesce(
        has_no_missing_values(values)
        & (array_max(values) < inf)
        & (array_min(values) > -inf),
        lit(False),
    )


def is_valid_input(values: Column, shape: Shape = DIGIT_SHAPE) -> Column:
    """Check whether the flat vector is finite and its length matches the network input ``shape``. Never null."""
    return array_size(values).eqNullSafe(prod(shape)) & is_finite(values)


def flatten_grid(grid: Column) -> Column:
    """Flatten a pixel grid into a row-major vector of unscaled floats."""
    return flatten(grid).cast("array<float>")


def grid_validation_error(grid: Column, shape: Shape = DIGIT_SHAPE) -> Column:
    """Return a pixel grid's first validation error, or null if it is valid. Pixel values are not range-checked."""
    row_length = prod(shape[1:])
    return (
        when(grid.isNull(), "missing")
        .when(array_size(grid) != shape[0], "row_count")
        .when(
            exists(grid, lambda row: ~array_size(row).eqNullSafe(row_length)),
            "row_length",
        )
        .when(_contains_nan(flatten_grid(grid)).isNull(), "null_pixel")
    )


def array_depth(data_type: DataType) -> int:
    """Return the array nesting depth of a type, or 0 for a scalar."""
    return (
        1 + array_depth(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else 0
    )


def flattened(tensor: Column, depth: int) -> Column:
    """Flatten an array nested ``depth`` levels deep into a row-major vector."""
    return flattened(flatten(tensor), depth - 1) if depth > 1 else tensor


def reshape_vector(values: Column, shape: Shape) -> Column:
    """Reshape a row-major vector of matching size to nested arrays. Pass a plain column: it is evaluated per element."""

    def build_axis(dims: Shape, start: Column) -> Column:
        if not dims:
            return get(values, start)
        if dims[0] == 1:
            return array(build_axis(dims[1:], start))
        stride = prod(dims[1:])
        offsets = sequence(lit(0), lit((dims[0] - 1) * stride), lit(stride))
        return transform(offsets, lambda offset: build_axis(dims[1:], start + offset))

    return build_axis(tuple(shape), lit(0))


def map_elements(
    tensor: Column, depth: int, function: Callable[[Column], Column]
) -> Column:
    """Apply ``function`` to every scalar of an array nested ``depth`` levels deep."""
    if depth == 0:
        return function(tensor)
    return transform(tensor, lambda inner: map_elements(inner, depth - 1, function))


def array_sum(values: Column) -> Column:
    """Sum a vector in double precision."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often the lambdas in ``body`` reference it."""
    return get(transform(array(value), body), 0)


def relu(values: Column) -> Column:
    """Apply ReLU element-wise in double precision. Null elements stay null."""
    return transform(
        values.cast("array<double>"),
        lambda value: when(value <= 0, 0.0).otherwise(value),
    )


def softmax(values: Column) -> Column:
    """Compute softmax in double precision, subtracting the maximum first to avoid overflow."""
    logits = values.cast("array<double>")
    exponentials = _evaluate_once(
        array_max(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )
    return _evaluate_once(
        exponentials,
        lambda terms: _evaluate_once(
            array_sum(terms), lambda total: transform(terms, lambda t: t / total)
        ),
    )
