"""Set sketches and LSH banding. Sketch coordinates match with probability equal to the sets' Jaccard similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from glyphmill.llm.numerics import GOLDEN_RATIO_64, mix64
from glyphmill.llm.ragged import Ragged

EMPTY_BIN = np.iinfo(np.uint64).max
ROUND_BITS = 16


def _salts(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def fast_similarity_sketch(sets: Ragged, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates per set, following Dahlgaard, Knudsen and Thorup (2017).

    Each round hashes every element to a bin and a value. A bin keeps the minimum from the first round that fills it.
    A set is done once all its bins are filled, typically after one round for large sets. After ``size`` rounds, round
    ``size + j`` assigns every element to bin ``j``, so even a singleton set fills all bins. The expected cost is
    O(n + size log size) instead of MinHash's O(n size), and the same Chernoff bounds hold.
    """
    if not 1 <= 2 * size < 1 << ROUND_BITS:
        raise ValueError(f"a sketch cannot have {size} coordinates")
    sketch = np.full((len(sets.sizes), size), EMPTY_BIN)
    pending = np.flatnonzero(sets.sizes)
    elements = Ragged(sets.values, np.append(sets.offsets[pending], len(sets.values)))
    for round_no, salt in enumerate(_salts(2 * size)):
        if not len(pending):
            break
        hashes = mix64(elements.values + salt)
        bins = (
            (((hashes & 0xFFFFFFFF) * size) >> 32).view(np.int64)
            if round_no < size
            else round_no - size
        )
        values = (hashes >> ROUND_BITS) | np.uint64(round_no << (64 - ROUND_BITS))
        np.minimum.at(
            sketch.ravel(), np.repeat(pending * size, elements.sizes) + bins, values
        )
        has_empty_bin = sketch[pending].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.all():
            pending = pending[has_empty_bin]
            elements = elements.take(np.flatnonzero(has_empty_bin))
    return sketch


def minhash_sketch(sets: Ragged, size: int) -> np.ndarray:
    """Compute a MinHash signature per set using ``size`` permutations. Elements must already be hashed."""
    sketch = np.full((len(sets.sizes), size), EMPTY_BIN)
    nonempty_rows = np.flatnonzero(sets.sizes)
    elements = (sets.values >> 32).astype(np.uint32)
    starts = sets.offsets[nonempty_rows]
    for i, (multiplier, increment) in enumerate(
        _salts(size).view(np.uint32).reshape(size, 2)
    ):
        sketch[nonempty_rows, i] = np.minimum.reduceat(
            elements * (multiplier | 1) + increment, starts
        )
    return sketch


class Banding(NamedTuple):
    """LSH banding: two sets collide if their sketches match on all ``rows`` coordinates in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, sketch_size: int, threshold: float, recall: float) -> Banding:
        """Choose the most rows per band that still achieve ``recall`` at ``threshold``, to minimise false positives."""
        for rows in range(sketch_size, 0, -1):
            if (banding := cls(sketch_size // rows, rows)).collision_probability(
                threshold
            ) >= recall:
                return banding
        raise ValueError(
            f"{sketch_size} coordinates cannot reach a recall of {recall} at similarity {threshold}"
        )

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, sketch: np.ndarray) -> np.ndarray:
        """Hash each row of ``sketch`` to one 64-bit bucket id per band."""
        buckets = _salts(self.bands)
        for row in range(self.rows):
            buckets = mix64(
                buckets + sketch[:, row : self.bands * self.rows : self.rows]
            )
        return buckets.view(np.int64)
