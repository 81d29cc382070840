"""Conversions between Arrow list columns and NumPy matrices, without a Python object per row."""

from __future__ import annotations

from math import prod

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from glyphmill.network import Shape


def _locate_valid_lists(
    lists: pa.ListArray, length: int, is_invalid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's start offset and a mask of non-null lists with the given length and no invalid elements."""
    offsets = lists.offsets.to_numpy()
    cumulative_invalid = np.searchsorted(np.flatnonzero(is_invalid), offsets)
    is_valid = (
        (np.diff(offsets) == length)
        & (np.diff(cumulative_invalid) == 0)
        & lists.is_valid().to_numpy(zero_copy_only=False)
    )
    return offsets[:-1], is_valid


def locate_images(images: pa.ListArray, shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """Locate images that match ``shape`` and contain only finite values, without copying them out of the Arrow buffer.

    An image is either a flat list or a grid (a list of pixel rows). Returns a view and an offset for each image.
    Indexing the view by offset gives flattened images as matrix rows. Invalid images have offset -1.
    """
    is_grid = pa.types.is_list(images.type.value_type)
    pixel_lists = images.values if is_grid else images
    values = pixel_lists.values.to_numpy(zero_copy_only=False)
    offsets, is_valid = _locate_valid_lists(
        pixel_lists, prod(shape[1:] if is_grid else shape), ~np.isfinite(values)
    )
    if is_grid:
        row_offsets, is_valid = _locate_valid_lists(images, shape[0], ~is_valid)
        offsets = np.append(offsets, -1)[row_offsets]
    view = (
        sliding_window_view(values, prod(shape))
        if is_valid.any()
        else np.empty((0, prod(shape)), values.dtype)
    )
    return view, np.where(is_valid, offsets, -1)


def valid_images_to_matrix(images: pa.ListArray, shape: Shape) -> np.ndarray:
    """Return a matrix with one row per valid image."""
    values, offsets = locate_images(images, shape)
    return values[offsets[offsets >= 0]]


def matrix_to_list_array(matrix: np.ndarray, is_valid: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with the matrix rows where ``is_valid`` is true and nulls elsewhere."""
    offsets = np.concatenate([[0], np.cumsum(is_valid)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matrix.ravel(), mask=pa.array(~is_valid)
    )
