"""Broadcast a tokenizer file and encode text on the executors with the tokenizers library."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from glyphmill.llm.ragged import Ragged, sizes_to_offsets
from glyphmill.llm.word_cache import WordCache, all_within_word_boundaries, word_ends

MAX_TOKENIZER_BYTES = 64 << 20
WORDS_PER_RUN = 128


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a file's contents. The file only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def _supports_word_cache(tokenizer: Tokenizer) -> bool:
    """Return whether this is a lossless byte-level BPE whose tokens never cross a ``word_ends`` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or not token.content.isascii()
            for token in added
        )
        and all_within_word_boundaries(token.content for token in added)
    )


def build_text_encoder(tokenizer_json: bytes) -> Callable[[Ragged], Ragged]:
    """Return a function that encodes texts to token ids, with ``add_special_tokens=False`` and no truncation."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: Ragged) -> Ragged:
        strings = text.to_binary().cast(pa.large_string()).to_pylist()
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return Ragged.of_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )

    if not _supports_word_cache(tokenizer):
        return encode

    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: pa.Array) -> Ragged:
        """Encode words in concatenated runs for speed, then recover word boundaries from token byte lengths."""
        word_bytes = Ragged.of_text(words)
        is_run_boundary = ~word_ends(word_bytes)[word_bytes.offsets]
        is_run_boundary[::WORDS_PER_RUN] = True
        ids = encode(
            Ragged(word_bytes.values, word_bytes.offsets[is_run_boundary])
        ).values
        return Ragged(
            ids,
            np.searchsorted(sizes_to_offsets(token_lengths[ids]), word_bytes.offsets),
        )

    return WordCache(encode_words)
