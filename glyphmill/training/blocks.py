"""Pack examples into binary matrices that transfer to Python tasks in one copy, avoiding per-value serialisation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from glyphmill.functions.matrices import valid_images_to_matrix
from glyphmill.network import Topology
from glyphmill.sources.folders import iter_parquet_files

BLOCK_ROWS = 128
DTYPE_BY_ITEMSIZE = {1: np.uint8, 4: np.float32, 8: np.float64}
# Spark inlines integer literals in generated code but passes decimals by reference. With a decimal column, the
# filters for all intervals therefore share one compiled class.
INTERVAL_TYPE = "decimal(18, 0)"


class Block(NamedTuple):
    worker: int
    rows: np.ndarray
    labels: np.ndarray


def to_validated_arrays(
    batch: pa.RecordBatch, topology: Topology
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the data and label columns to arrays. Raise on invalid rows so training never silently skips one."""
    return _to_validated_rows(batch["data"], topology), _to_validated_labels(
        batch["label"], topology
    )


def _to_validated_rows(data: pa.Array, topology: Topology) -> np.ndarray:
    rows = valid_images_to_matrix(data, topology.input_shape)
    if len(rows) < len(data):
        raise ValueError(
            f"every training example must be exactly {topology.n_inputs} finite values"
        )
    return rows


def _to_validated_labels(column: pa.Array, topology: Topology) -> np.ndarray:
    labels = column.fill_null(-1).to_numpy()
    if not np.isin(labels, np.arange(topology.n_outputs)).all():
        raise ValueError(
            f"every training label must be a class from 0 to {topology.n_outputs - 1}"
        )
    return labels.astype(np.int32)


def _compact_rows(data: pa.Array, topology: Topology) -> list[bytes]:
    rows = _to_validated_rows(data, topology)
    with np.errstate(invalid="ignore"):
        downcast = rows.astype(np.uint8)
    lossless = (
        downcast
        if np.array_equal(downcast, rows)
        else rows.astype(np.promote_types(rows.dtype, np.float32))
    )
    return [row.tobytes() for row in lossless]


def compact_examples(examples: DataFrame, topology: Topology) -> DataFrame:
    """Encode ``data`` as binary before the shuffle, downcasting to uint8 when lossless (e.g. greyscale pixels)."""

    def compact(data: pa.Array) -> pa.Array:
        return pa.array(_compact_rows(data, topology), pa.binary())

    return examples.withColumn("data", arrow_udf(compact, "binary")("data"))


def _concat_rows(rows: list[bytes], n_features: int) -> bytes:
    """Concatenate binary-encoded rows into one matrix, upcasting to their widest dtype."""
    widest_dtype = DTYPE_BY_ITEMSIZE[max(map(len, rows)) // n_features]
    if widest_dtype is np.uint8:
        return b"".join(rows)
    return np.array(
        [np.frombuffer(row, DTYPE_BY_ITEMSIZE[len(row) // n_features]) for row in rows],
        widest_dtype,
    ).tobytes()


def pack_blocks(examples: DataFrame, topology: Topology) -> DataFrame:
    """Pack (interval, worker, rank, data, label) rows into blocks in input order, binary-encoding them if needed.

    A block holds consecutive rows with the same worker, interval and, if that column exists, ``segment``. It
    takes the rank of its first row.
    """
    metadata = examples.drop("data", "label")
    metadata_cols = metadata.columns

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            data = batch["data"]
            rows = (
                _compact_rows(data, topology)
                if pa.types.is_nested(data.type)
                else data.to_pylist()
            )
            labels = _to_validated_labels(batch["label"], topology)
            key_changed = np.diff(
                [batch[name].to_numpy() for name in metadata_cols if name != "rank"]
            ).any(axis=0)
            boundaries = [0, *np.flatnonzero(key_changed) + 1, len(rows)]
            starts = [
                start
                for lower, upper in pairwise(boundaries)
                for start in range(lower, upper, BLOCK_ROWS)
            ]
            slices = [slice(*bounds) for bounds in pairwise([*starts, len(rows)])]
            packed = batch.select(metadata_cols).take(starts)
            packed = packed.append_column(
                "labels", pa.array([labels[s].tobytes() for s in slices])
            )
            yield packed.append_column(
                "rows",
                pa.array([_concat_rows(rows[s], topology.n_inputs) for s in slices]),
            )

    return examples.mapInArrow(
        pack_partition,
        metadata.schema.toNullable().add("labels", "binary").add("rows", "binary"),
    )


def cast_for_caching(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("interval", col("interval").cast(INTERVAL_TYPE))


def within(blocks: DataFrame, intervals: range) -> DataFrame:
    first, last = (
        f"CAST({interval} AS {INTERVAL_TYPE})"
        for interval in (intervals[0], intervals[-1])
    )
    return blocks.where(f"`interval` >= {first} AND `interval` <= {last}")


def _read_row_groups_in_range(
    file: pq.ParquetFile, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's blocks with an interval in ``[start, stop)``, loading one row group at a time."""
    intervals = file.read(["interval"], use_threads=False)["interval"].to_numpy()
    end_offsets = np.cumsum(
        [
            file.metadata.row_group(index).num_rows
            for index in range(file.num_row_groups)
        ]
    )
    for index, mask in enumerate(
        np.split((intervals >= start) & (intervals < stop), end_offsets[:-1])
    ):
        if mask.any():
            yield from file.read_row_group(
                index, ["labels", "rows"], use_threads=False
            ).filter(mask).to_batches()


def _resolve_block_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "folder" not in batch.column_names:
            yield batch
            continue
        for shard in batch.to_pylist():
            for segment in range(*shard["segments"]):
                for file in iter_parquet_files(
                    f"{shard['folder']}/worker={shard['worker']}/segment={segment}"
                ):
                    for blocks in _read_row_groups_in_range(file, *shard["intervals"]):
                        yield blocks.append_column(
                            "worker", pa.repeat(shard["worker"], len(blocks))
                        )


def unpack_blocks(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> Iterator[Block]:
    """Decode blocks stored inline or referenced by (worker, folder, segments, intervals) rows."""
    for batch in _resolve_block_batches(batches):
        for worker, packed_labels, packed_rows in zip(
            batch["worker"], batch["labels"], batch["rows"]
        ):
            labels = np.frombuffer(packed_labels.as_buffer(), np.int32)
            buffer = packed_rows.as_buffer()
            rows = np.frombuffer(
                buffer, DTYPE_BY_ITEMSIZE[len(buffer) // (len(labels) * n_features)]
            )
            yield Block(worker.as_py(), rows.reshape(-1, n_features), labels)


def take_blocks(blocks: Iterator[Block], n_rows: int) -> Iterator[Block]:
    """Yield whole blocks until they total at least ``n_rows`` rows, leaving the rest unconsumed."""
    while n_rows > 0 and (block := next(blocks, None)):
        n_rows -= len(block.rows)
        yield block


def iter_batches(blocks: Iterable[Block], batch_size: int) -> Iterator[Block]:
    """Regroup one worker's blocks into batches of ``batch_size`` rows; only the last may be smaller."""
    remainder = None
    for worker, rows, labels in blocks:
        if remainder:
            rows = np.concatenate([remainder.rows, rows])
            labels = np.concatenate([remainder.labels, labels])
        n_batched = len(rows) - len(rows) % batch_size
        for start in range(0, n_batched, batch_size):
            yield Block(
                worker,
                rows[start : start + batch_size],
                labels[start : start + batch_size],
            )
        remainder = (
            Block(worker, rows[n_batched:], labels[n_batched:])
            if n_batched < len(rows)
            else None
        )
    if remainder:
        yield remainder
