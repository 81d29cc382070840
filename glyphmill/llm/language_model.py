"""Language classifier: mean-pooled hashed subword embeddings followed by a linear layer and softmax."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from glyphmill.llm.numerics import GOLDEN_RATIO_64, softmax
from glyphmill.llm.ragged import Ragged
from glyphmill.llm.words import LETTER_OR_NOT_ASCII, Words, split_words

# Subwords are byte n-grams of these lengths, taken from a lowercase word wrapped in "<" and ">".
SUBWORD_BYTES = (2, 3, 5)
BUCKET_BITS = 17
DIMENSIONS = 16
# One in this many examples is held out from training for calibration.
CALIBRATION_EVERY = 5


def _tokenize_words(texts: pa.Array) -> Words:
    return split_words(Ragged.of_text(pc.utf8_lower(texts)), LETTER_OR_NOT_ASCII)


def _subword_ids(word_bytes: Ragged) -> Ragged:
    """Return the embedding indices of each word's subwords. Subwords are truncated at the end of the word."""
    max_length = max(SUBWORD_BYTES)
    padded = word_bytes.prepended(ord("<")).appended(ord(">"), max_length - 1)
    starts = Ragged.ranges(padded.offsets[:-1], word_bytes.sizes + 1)
    hashes = np.zeros(len(starts.values), np.uint64)
    buckets = []
    for length in range(1, max_length + 1):
        hashes = (hashes + padded.values[starts.values + length - 1]) * GOLDEN_RATIO_64
        if length in SUBWORD_BYTES:
            buckets.append((hashes >> (64 - BUCKET_BITS)).astype(np.int32))
    return Ragged(
        np.stack(buckets, axis=1).ravel(), starts.offsets * len(SUBWORD_BYTES)
    )


class Calibration(NamedTuple):
    """Scales logits by a power of the subword count, capped at ``longest``, since means over few subwords are noisy."""

    scale: float = 1.0
    power: float = 0.0
    longest: float = 1.0

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        length_factor = np.minimum(n_subwords / self.longest, 1.0) ** self.power
        return softmax(logits * (self.scale * length_factor)[:, None])


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    calibration: Calibration

    def subword_logits(self) -> np.ndarray:
        """Return per-subword logits. The output layer is linear, so it can be applied before mean pooling."""
        return self.embeddings @ self.output


def mean_pool_subwords(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean subword vector, looked up in ``table``, and its subword count."""
    words = _tokenize_words(texts)
    encoded = words.spelling.to_binary().dictionary_encode()
    subwords = _subword_ids(Ragged.of_text(encoded.dictionary))
    word_ids = Ragged(encoded.indices.to_numpy(), words.offsets)
    counts = word_ids.holding(subwords.sizes[word_ids.values]).sums()
    sums = np.empty((len(texts), table.shape[1]))
    for dim, column in enumerate(table.T.copy()):
        word_sums = subwords.holding(column.take(subwords.values)).sums(np.float32)
        sums[:, dim] = word_ids.holding(word_sums.take(word_ids.values)).sums(
            np.float64
        )
    return sums / np.maximum(counts, 1)[:, None], counts


def train(
    texts: pa.Array, labels: list[str], steps: int, learning_rate: float, seed: int
) -> LanguageModel:
    """Train by stochastic gradient descent, with one random snippet per step and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    embeddings = (
        rng.random((1 << BUCKET_BITS, DIMENSIONS), np.float32) * 2 - 1
    ) / DIMENSIONS
    output_weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    words = _tokenize_words(texts)
    subwords = _subword_ids(words.spelling)

    def sample_snippet(example: int) -> np.ndarray:
        """Return a random snippet's subword ids. Lengths are log-uniform to also cover texts of one or two words."""
        first, end = words.offsets[example : example + 2]
        length = int((end - first + 1) ** rng.random())
        start = rng.integers(first, end - length + 1)
        return subwords.values[
            subwords.offsets[start] : subwords.offsets[start + length]
        ]

    is_holdout = np.zeros(len(classes), bool)
    for class_id in range(len(languages)):
        is_holdout[
            np.flatnonzero(classes == class_id)[
                CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY
            ]
        ] = True
    has_words = np.diff(words.offsets) > 0
    train_idx = np.flatnonzero(has_words & ~is_holdout)
    holdout_idx = np.repeat(np.flatnonzero(has_words & is_holdout), 4)

    for step, example in enumerate(
        rng.choice(train_idx, steps if len(train_idx) else 0)
    ):
        ids, counts = np.unique(sample_snippet(example), return_counts=True)
        frequencies = (counts / counts.sum()).astype(np.float32)
        hidden = frequencies @ embeddings[ids]
        gradient = softmax(hidden @ output_weights)
        gradient[classes[example]] -= 1
        gradient *= learning_rate * (1 - step / steps)
        embeddings[ids] -= np.outer(frequencies, output_weights @ gradient)
        output_weights -= np.outer(hidden, gradient)

    calibration = Calibration()
    if len(holdout_idx):
        snippets = [sample_snippet(example) for example in holdout_idx]
        logits = (
            np.array([embeddings[ids].mean(axis=0) for ids in snippets])
            @ output_weights
        )
        calibration = _calibrate(
            logits, np.array([len(ids) for ids in snippets]), classes[holdout_idx]
        )
    return LanguageModel(tuple(languages), embeddings, output_weights, calibration)


def _calibrate(
    logits: np.ndarray, n_subwords: np.ndarray, classes: np.ndarray
) -> Calibration:
    """Grid-search for the calibration with the lowest negative log-likelihood on the held-out snippets."""

    def log_loss(calibration: Calibration) -> float:
        likelihoods = calibration.probabilities(logits, n_subwords)[
            np.arange(len(classes)), classes
        ]
        return -np.log(np.maximum(likelihoods, 1e-6)).mean()

    grid = product(np.geomspace(1 / 8, 16, 22).tolist(), np.linspace(0, 1, 11).tolist())
    return min(
        (
            Calibration(scale, power, float(np.quantile(n_subwords, 0.9)))
            for scale, power in grid
        ),
        key=log_loss,
    )
