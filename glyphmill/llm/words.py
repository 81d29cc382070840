"""Split texts into words and hash word n-grams."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import xxhash

from glyphmill.llm.numerics import GOLDEN_RATIO_64, mix64
from glyphmill.llm.ragged import Ragged, sizes_to_offsets

WHITESPACE = string.whitespace.encode()
# Byte class lookup tables for ``bytes.translate``.
NOT_SPACE = bytes(byte not in WHITESPACE for byte in range(256))
STARTS_CHARACTER = bytes(not 0x80 <= byte < 0xC0 for byte in range(256))
LETTER_OR_NOT_ASCII = bytes(
    byte >= 0x80 or chr(byte) in string.ascii_letters for byte in range(256)
)


def byte_class_mask(text: Ragged, table: bytes) -> np.ndarray:
    return np.frombuffer(text.values.tobytes().translate(table), bool)


def lower_ascii(text: Ragged) -> Ragged:
    return text.holding(np.frombuffer(text.values.tobytes().lower(), np.uint8))


class Words(NamedTuple):
    """The words in a batch of texts, in order."""

    spelling: Ragged  # one row of bytes per word
    starts: np.ndarray  # byte offset of each word in the flattened texts
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @property
    def ends(self) -> np.ndarray:
        return self.starts + self.spelling.sizes

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, with one row per text."""
        encoded = self.spelling.to_binary().dictionary_encode()
        distinct_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return Ragged(distinct_hashes[encoded.indices.to_numpy()], self.offsets)


def split_words(text: Ragged, byte_class: bytes = NOT_SPACE) -> Words:
    """Split each text into words, defined as maximal runs of bytes in ``byte_class``."""
    in_word = byte_class_mask(text, byte_class)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        Ragged(text.values[in_word], sizes_to_offsets(ends - starts)),
        starts,
        np.searchsorted(starts, text.offsets),
    )


def window_starts(rows: Ragged, window_size: int) -> Ragged:
    """Return the flat start index of every sliding window that fits within a single row."""
    return Ragged.ranges(rows.offsets[:-1], np.maximum(rows.sizes - window_size + 1, 0))


def window_hashes(hashes: Ragged, window_size: int) -> Ragged:
    """Hash every n-gram of ``window_size`` words. Rows shorter than the window produce no hashes."""
    n_windows = max(len(hashes.values) - window_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes.values[shift : shift + n_windows]
    starts = window_starts(hashes, window_size)
    return starts.holding(mix64(combined[starts.values]))


def distinct_in_rows(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values within each row."""
    sorted_rows = rows.holding(rows.values.copy())
    for row in sorted_rows.rows():
        row.sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[sorted_rows.offsets] = True
    return sorted_rows.where(is_first[:-1])


def shingle_sets(hashes: Ragged, shingle_size: int) -> Ragged:
    """Return each row's distinct shingle hashes. Short rows are padded to one shingle; empty rows have none."""
    pad_sizes = np.where(
        hashes.sizes > 0, np.maximum(shingle_size - hashes.sizes, 0), 0
    )
    return distinct_in_rows(window_hashes(hashes.appended(0, pad_sizes), shingle_size))
