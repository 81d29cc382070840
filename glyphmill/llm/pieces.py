"""SentencePiece encoding and decoding of a text column, validated at runtime against the sentencepiece library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact
from sentencepiece import SentencePieceProcessor

from glyphmill.llm.batches import ChunkFunction, add_columns, text_column
from glyphmill.llm.piece_model import PieceModel
from glyphmill.llm.ragged import Ragged
from glyphmill.llm.tokenizer import broadcast_file


class CheckedCodec:
    """Codec that, when ``check`` is set, raises on the first batch where ``PieceModel`` and sentencepiece differ."""

    def __init__(self, model_file: bytes, check: bool) -> None:
        self.library = SentencePieceProcessor(model_proto=model_file, num_threads=1)
        self.model = PieceModel(self.library)
        self.check = check

    def encode(self, texts: pa.Array) -> Ragged:
        ids = self.model.encode(texts)
        if self.check:
            expected = self.library.encode_as_numpy(texts.fill_null("").to_pylist())
            if not all(map(np.array_equal, ids.rows(), expected)):
                raise ValueError(
                    "the sentencepiece library encodes a text differently; is this a merge model?"
                )
        return ids

    def decode(self, ids: Ragged) -> pa.Array:
        texts = self.model.decode(ids)
        if self.check and texts.to_pylist() != [
            self.library.decode(row) if len(row) else "" for row in ids.rows()
        ]:
            raise ValueError("the sentencepiece library decodes some ids differently")
        return texts


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_start: bool = False,
    add_end: bool = False,
    round_trip: bool = False,
    check: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Add token ``ids`` and, if ``round_trip`` is set, their ``decoded`` text. Does not trigger a shuffle.

    ``check`` validates every batch against the sentencepiece library, which takes longer than the encoding itself.
    Null text is treated as empty and produces only the requested BOS and EOS ids. Texts are never truncated, all rows
    are kept (including duplicates), and existing columns with the output names are replaced.
    """
    model_file = broadcast_file(docs.sparkSession, model_path)

    def make_encoder() -> ChunkFunction:
        codec = CheckedCodec(model_file.value, check)

        def encode(texts: pa.Array) -> dict:
            ids = codec.encode(texts)
            if add_start:
                ids = ids.prepended(codec.library.bos_id())
            if add_end:
                ids = ids.appended(codec.library.eos_id())
            return {
                "ids": ids.to_lists(),
                "decoded": codec.decode(ids) if round_trip else None,
            }

        return encode

    output_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return add_columns(docs, text_column(text_col), output_schema, make_encoder)


def decode_pieces(
    df: DataFrame, model_path: str, check: bool = True, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded``. Null ids and null arrays decode to empty text; out-of-range ids raise an error."""
    model_file = broadcast_file(df.sparkSession, model_path)

    def make_decoder() -> ChunkFunction:
        codec = CheckedCodec(model_file.value, check)
        return lambda ids: {"decoded": codec.decode(Ragged.of_lists(ids))}

    return add_columns(
        df, array_compact(ids_col).cast("array<int>"), "decoded string", make_decoder
    )
