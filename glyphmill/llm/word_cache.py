"""Cache token ids per distinct word, for tokenizers whose tokens never cross a word boundary."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from glyphmill.llm.ragged import Ragged
from glyphmill.llm.words import byte_class_mask

SPACE = ord(" ")
FOLLOWS_WORD = bytes(byte in b" \n,." for byte in range(256))
IS_ASCII_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
MAX_CACHED_WORDS = 1 << 19


def word_ends(text: Ragged) -> np.ndarray:
    """Mark word boundaries: a space or newline after a visible character, or a comma or period after an ASCII letter.

    Characters with UTF-8 lead byte C2, E1, E2 or E3 are not treated as visible, as they include Unicode whitespace.
    """
    positions = np.flatnonzero(byte_class_mask(text, FOLLOWS_WORD))
    padded = np.concatenate([np.zeros(3, np.uint8), text.values])
    prev3, prev2, prev1, delimiter = (padded[shift:][positions] for shift in range(4))
    is_visible = (prev1 > SPACE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    is_end = np.zeros(len(text.values) + 1, bool)
    is_end[positions] = np.where(delimiter <= SPACE, is_visible, IS_ASCII_LETTER[prev1])
    return is_end


def all_within_word_boundaries(tokens: Iterable[str]) -> bool:
    return not word_ends(Ragged.of_text(pa.array(["\0".join(tokens)]))).any()


class WordCache:
    """Encode texts to token ids, calling ``encode`` only for words that are not in the cache."""

    def __init__(self, encode: Callable[[pa.Array], Ragged]) -> None:
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, text: Ragged) -> Ragged:
        if len(self.words) > MAX_CACHED_WORDS:
            self._forget()
        is_boundary = word_ends(text)
        is_boundary[text.offsets] = True
        input_words = Ragged(text.values, np.flatnonzero(is_boundary))
        n_cached = len(self.words)
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self.words, input_words.to_binary()]
        ).dictionary_encode()
        self.words = dict_encoded.dictionary
        if len(self.words) > n_cached:
            self.ids = pa.concat_arrays(
                [self.ids, self.encode(self.words[n_cached:]).to_lists()]
            )
        ids = Ragged.of_lists(self.ids.take(dict_encoded.indices[n_cached:]))
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(input_words.offsets, text.offsets)]
        )
