"""Ragged arrays: variable-length rows stored in one flat array, for vectorised NumPy operations on many texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_text(cls, texts: pa.Array) -> Ragged:
        """Build one row of bytes per text. Nulls become empty rows."""
        binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
        """Build an array whose row ``i`` contains ``sizes[i]`` consecutive integers starting at ``starts[i]``."""
        offsets = sizes_to_offsets(sizes)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> Ragged:
        value_indices = Ragged.ranges(
            self.offsets[row_indices], self.sizes[row_indices]
        )
        return value_indices.holding(self.values[value_indices.values])

    def prepended(self, value: int, repeats: np.ndarray | int = 1) -> Ragged:
        return self._inserted(self.offsets[:-1], value, repeats)

    def appended(self, value: int, repeats: np.ndarray | int = 1) -> Ragged:
        return self._inserted(self.offsets[1:], value, repeats)

    def _inserted(
        self, indices: np.ndarray, value: int, repeats: np.ndarray | int
    ) -> Ragged:
        return Ragged(
            np.insert(self.values, np.repeat(indices, repeats), value),
            sizes_to_offsets(self.sizes + repeats),
        )

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        is_nonempty = self.sizes > 0
        sums = np.zeros((len(is_nonempty), *self.values.shape[1:]), dtype)
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return sums

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return the rows as an Arrow binary array without copying the values."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
