"""Store a tokenised corpus as flat files that can be memory-mapped for training.

Each shard consists of three files with a common stem:

- ``.bin``: the documents' concatenated token ids, as little-endian uint16, or uint32 if needed;
- ``.idx``: little-endian uint64 offsets into the token ids, one per document, followed by the total;
- ``.docs``: an Arrow stream of document ids.

The manifest lists the shards in order, each with ``base``, the number of tokens in all preceding shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from glyphmill.llm import files
from glyphmill.llm.batches import iter_chunks, map_batches, text_column
from glyphmill.llm.ragged import Ragged, sizes_to_offsets
from glyphmill.llm.ranges import ShardRanges
from glyphmill.llm.tokenizer import broadcast_file, build_text_encoder
from glyphmill.sources.folders import qualify_path

OFFSET_TYPE = "<u8"
SHARDS_SCHEMA = "stem string, dtype string, n_docs bigint, n_tokens bigint"
MANIFEST_SCHEMA = f"{SHARDS_SCHEMA}, shard_no bigint, base bigint"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_shard_docs: int = 256,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, write the tokens in document id order and return the manifest.

    Texts are read once and shuffled once into ``spark.sql.shuffle.partitions`` shards, or fewer if shards would
    average under ``min_shard_docs`` documents. The output is deterministic for the same rows and settings.

    Null or empty text is encoded as just ``end_id``. Null document ids sort first, ties within a shard are ordered by
    text, and duplicate rows are preserved. A hot key (including null) with enough rows for several shards is split
    across them by text hash. Empty input gives an empty manifest, and other columns are ignored. Raises an error if
    ``output_dir`` is already committed.
    """
    spark = docs.sparkSession
    files.require_uncommitted(spark, output_dir)
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"end_id must fit in 31 bits, not {end_id}")
    root_path = qualify_path(spark, output_dir)
    tokenizer_bc = broadcast_file(spark, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches)
        if (first := next(chunks, None)) is not None:
            stem = f"part-{TaskContext.get().partitionId():08d}"
            counts = _write_shard(
                chain([first], chunks),
                f"{root_path}/{stem}",
                tokenizer_bc.value,
                end_id,
                dtype,
            )
            yield pa.RecordBatch.from_pylist([{"stem": stem, "dtype": dtype, **counts}])

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_column(text_col).alias("text")
    )
    n_docs = max(texts.count(), 1)
    n_shards = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(n_docs // min_shard_docs, 1),
    )
    ranges = ShardRanges.balanced(texts, "doc_id", lit(1), n_docs, n_shards)
    sorted_df = ranges.deal(texts, "doc_id", col("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    shards = (
        map_batches(sorted_df, write_partition, SHARDS_SCHEMA).toArrow().sort_by("stem")
    )
    indexed_shards = shards.append_column("shard_no", pa.array(np.arange(len(shards))))
    manifest = indexed_shards.append_column(
        "base", pa.array(sizes_to_offsets(shards["n_tokens"].to_numpy())[:-1])
    )
    files.write_manifest(
        spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1), output_dir
    )
    return files.read_manifest(spark, output_dir, MANIFEST_SCHEMA)


def _write_shard(
    chunks: Iterator[pa.RecordBatch],
    stem: str,
    tokenizer_json: bytes,
    end_id: int,
    dtype: str,
) -> dict:
    encode = build_text_encoder(tokenizer_json)
    n_docs = 0
    n_tokens = 0
    with (
        files.created(f"{stem}.bin") as tokens_file,
        files.created(f"{stem}.idx") as index_file,
        files.created(f"{stem}.docs") as docs_file,
        pa.ipc.new_stream(
            docs_file, pa.schema({"doc_id": pa.int64()})
        ) as doc_id_writer,
    ):
        index_file.write(np.zeros(1, OFFSET_TYPE))
        for chunk in chunks:
            ids = encode(Ragged.of_text(chunk["text"])).appended(end_id)
            tokens_file.write(ids.values.astype(dtype))
            index_file.write((n_tokens + ids.offsets[1:]).astype(OFFSET_TYPE))
            doc_id_writer.write(pa.record_batch({"doc_id": chunk["doc_id"]}))
            n_docs += len(chunk)
            n_tokens += len(ids.values)
    return {"n_docs": n_docs, "n_tokens": n_tokens}


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document, using one task per shard.

    ``start`` is the document's global token offset. ``ids`` contains its ``n_tokens`` token ids as little-endian
    uint32, regardless of the stored dtype. Truncated files raise an error.
    """
    manifest_df = files.read_manifest(spark, input_dir, MANIFEST_SCHEMA)
    root_path = qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{root_path}/{shard['stem']}", shard["dtype"], shard["base"]
                )

    partitioned_df = manifest_df.repartitionById(
        max(1, manifest_df.count()), col("shard_no").cast("int")
    )
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_shard(stem: str, dtype: str, base_offset: int) -> Iterator[pa.RecordBatch]:
    with (
        files.open_input_file(f"{stem}.bin") as tokens_file,
        files.open_input_file(f"{stem}.idx") as index_file,
        files.open_input_file(f"{stem}.docs") as docs_file,
    ):
        docs_read = 0
        for chunk in pa.ipc.open_stream(docs_file):
            offsets = files.read_values(
                index_file, OFFSET_TYPE, docs_read, docs_read + len(chunk) + 1
            ).astype(np.int64)
            ids = Ragged(
                files.read_values(tokens_file, dtype, offsets[0], offsets[-1]).astype(
                    "<u4"
                ),
                offsets - offsets[0],
            )
            columns = [
                chunk["doc_id"],
                base_offset + offsets[:-1],
                ids.sizes,
                ids.to_binary().cast(pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
            docs_read += len(chunk)
