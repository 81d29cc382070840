"""SentencePiece byte-pair encoding (BPE) model, applied to one chunk of texts at a time.

Each word is first split into characters. A priority queue holds every pair of adjacent symbols that forms a vocabulary
piece. The highest-scoring pair is merged (leftmost on ties) and the two new adjacent pairs are enqueued. This repeats
until the queue is empty.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from glyphmill.llm.ragged import Ragged, sizes_to_offsets
from glyphmill.llm.word_cache import SPACE, WordCache, all_within_word_boundaries
from glyphmill.llm.words import STARTS_CHARACTER, byte_class_mask

SPACE_MARK = "▁"
REMOVED_SYMBOL = -1
# Words with up to this many symbols use the vectorised path, where each NumPy call advances all of them by one step.
MAX_LOCKSTEP_SYMBOLS = 64
NO_MERGE = 1 << 30


class PieceModel:
    """BPE codec for models with byte fallback, a dummy prefix, no normalisation and no merges across words."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        ids = list(range(processor.vocab_size()))
        pieces = processor.id_to_piece(ids)
        self.size = len(ids)
        self.is_control = np.array(processor.is_control(ids))
        is_byte = np.array(processor.is_byte(ids))
        is_normal = ~(self.is_control | is_byte | np.array(processor.is_unknown(ids)))
        vocab = {
            pieces[piece_id].replace(SPACE_MARK, " "): piece_id
            for piece_id in np.flatnonzero(is_normal).tolist()
        }
        preserves_text = processor.normalize(" ﬁ\n") == f"{SPACE_MARK}{SPACE_MARK}ﬁ\n"
        if (
            is_byte.sum() != 256
            or not preserves_text
            or not all_within_word_boundaries(vocab)
        ):
            raise ValueError(
                "the model needs byte fallback, a dummy prefix, no normalisation and pieces within words"
            )

        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        self.character_ids = np.full(0x110000, REMOVED_SYMBOL, np.int32)
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self.character_ids[ord(piece)] = piece_id

        # Pieces with equal scores share a rank, and the best rank is 0.
        ranks = np.unique(-np.array(processor.get_score(ids)), return_inverse=True)[
            1
        ].tolist()
        self.merges = {
            vocab[piece[:split]] * self.size
            + vocab[piece[split:]]: (ranks[piece_id], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self.merge_index = pd.Index(np.fromiter(self.merges, np.int64))
        self.merge_ranks, self.merge_results = np.array(
            [*self.merges.values(), (NO_MERGE, REMOVED_SYMBOL)]
        ).T.copy()

        surfaces = [b""] * self.size
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for piece, piece_id in vocab.items():
            surfaces[piece_id] = piece.encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        # The second half holds each piece's surface form at the start of a text, with the dummy prefix stripped.
        initial_surfaces = [
            surface.removeprefix(b" ") if normal else surface
            for surface, normal in zip(surfaces, is_normal)
        ]
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self.words = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        text = Ragged.of_text(pc.replace_substring(texts, SPACE_MARK, " "))
        return self.words(text.prepended(SPACE, np.minimum(text.sizes, 1)))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode ids to text. Control ids produce no output, and each invalid UTF-8 byte is replaced with U+FFFD."""
        if (
            len(ids.values)
            and not 0 <= ids.values.min() <= ids.values.max() < self.size
        ):
            raise ValueError(f"ids must be from 0 to {self.size - 1}")
        is_control = self.is_control[ids.values]
        non_control = ids.holding(np.arange(len(is_control))).where(~is_control)
        surface_indices = ids.values.copy()
        surface_indices[
            non_control.values[non_control.offsets[:-1][non_control.sizes > 0]]
        ] += self.size
        piece_bytes = Ragged.of_text(self.surfaces.take(surface_indices))

        # A character cannot span a control id, so split the bytes at control ids and decode each segment separately.
        splits = np.union1d(ids.offsets, np.flatnonzero(is_control))
        segments = Ragged.of_text(
            _decode_utf8(
                Ragged(piece_bytes.values, piece_bytes.offsets[splits]).to_binary()
            )
        )
        return (
            Ragged(
                segments.values, segments.offsets[np.searchsorted(splits, ids.offsets)]
            )
            .to_binary()
            .cast(pa.string())
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        symbols = self._characters(Ragged.of_text(words))
        self._merge_in_lockstep(
            symbols, np.flatnonzero(symbols.sizes <= MAX_LOCKSTEP_SYMBOLS)
        )
        for word_index in np.flatnonzero(symbols.sizes > MAX_LOCKSTEP_SYMBOLS):
            row = symbols.values[
                symbols.offsets[word_index] : symbols.offsets[word_index + 1]
            ]
            row[:] = self._merge_by_heap(row.tolist())
        return symbols.where(symbols.values != REMOVED_SYMBOL)

    def _characters(self, words: Ragged) -> Ragged:
        """Map each character to a symbol. Out-of-vocabulary characters fall back to byte symbols, which never merge."""
        is_char_start = byte_class_mask(words, STARTS_CHARACTER)
        code_points = np.frombuffer(
            words.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_ids = self.character_ids[code_points][np.cumsum(is_char_start) - 1]
        symbols = np.where(
            char_ids == REMOVED_SYMBOL, self.byte_ids[words.values], char_ids
        )
        return words.holding(symbols).where(
            is_char_start | (char_ids == REMOVED_SYMBOL)
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one word's symbols in O(n log n) with a heap. Each merge sets its right symbol to ``REMOVED_SYMBOL``."""
        symbols = [*symbols, REMOVED_SYMBOL]
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if REMOVED_SYMBOL not in pair and (
                merge := self.merges.get(pair[0] * self.size + pair[1])
            ):
                heapq.heappush(heap, (merge[0], left, right, pair, merge[1]))

        for position in range(len(symbols) - 1):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, pair, merged_id = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = merged_id, REMOVED_SYMBOL
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return symbols[:-1]

    def _merge_in_lockstep(self, symbols: Ragged, word_indices: np.ndarray) -> None:
        """Apply vectorised merges to short words in place. Each iteration merges every word's lowest-rank pair."""
        values = symbols.values
        active = Ragged.ranges(
            symbols.offsets[word_indices], symbols.sizes[word_indices]
        )
        # Merge table index for each symbol and its right neighbour; -1 selects the trailing NO_MERGE sentinel.
        candidates = np.full(len(values), -1)

        def update_candidates(positions: np.ndarray) -> None:
            left = active.values[positions]
            right = active.values[positions + 1]
            candidates[left] = self.merge_index.get_indexer(
                values[left].astype(np.int64) * self.size + values[right]
            )

        update_candidates(Ragged.ranges(active.offsets[:-1], active.sizes - 1).values)
        while len(active.values):
            priorities = (
                self.merge_ranks[candidates[active.values]] << 32
            ) | np.arange(len(active.values))
            best = np.minimum.reduceat(priorities, active.offsets[:-1])
            has_merge = best < NO_MERGE << 32
            positions = best[has_merge] & 0xFFFFFFFF
            left, offset_in_word = (
                active.values[positions],
                positions - active.offsets[:-1][has_merge],
            )
            values[left] = self.merge_results[candidates[left]]
            values[active.values[positions + 1]] = REMOVED_SYMBOL
            candidates[left] = -1

            keep_mask = np.repeat(has_merge, active.sizes)
            keep_mask[positions + 1] = False
            active = Ragged(
                active.values[keep_mask], sizes_to_offsets(active.sizes[has_merge] - 1)
            )
            positions = active.offsets[:-1] + offset_in_word
            update_candidates(
                np.concatenate(
                    [
                        positions[offset_in_word > 0] - 1,
                        positions[offset_in_word < active.sizes - 1],
                    ]
                )
            )


def _decode_utf8(segments: pa.Array) -> pa.Array:
    try:
        return segments.cast(pa.large_string())
    except pa.ArrowInvalid:
        escaped = (
            segment.decode(errors="surrogateescape") for segment in segments.to_pylist()
        )
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "\ufffd", segment) for segment in escaped]
        )
