"""Sum model-sized vectors across tasks using tree aggregation, so no single process has to receive them all."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from glyphmill.functions.scalars import integer_divide
from glyphmill.sources.folders import (
    prepare_folder_cleanup,
    make_unique_path,
    qualify_path,
    iter_parquet_files,
)
from glyphmill.sources.tables import wide_row_options

Vectors = dict[str, np.ndarray]
Task = Callable[[Iterator[pa.RecordBatch]], Vectors]

CHUNK_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "piece": pa.int32(),
        "sender": pa.int32(),
        "dtype": pa.string(),
        "content": pa.binary(),
    }
)
# Vectors are split into chunks of this many values, so that different reducers can sum different parts of a model.
VALUES_PER_CHUNK = 65_536
# Results up to this size are collected directly. Larger ones are first summed on executors, FAN_IN senders at a time.
MAX_FETCHED_BYTES = 16 << 20
FAN_IN = 64


def to_chunks(vectors: Vectors, sender: int = 0) -> pa.Table:
    rows = [
        (
            name,
            chunk_index,
            sender,
            vector.dtype.name,
            vector.ravel()[start : start + VALUES_PER_CHUNK].tobytes(),
        )
        for name, vector in vectors.items()
        for chunk_index, start in enumerate(
            range(0, max(vector.size, 1), VALUES_PER_CHUNK)
        )
    ]
    return (
        pa.table(list(zip(*rows)), schema=CHUNK_SCHEMA)
        if rows
        else CHUNK_SCHEMA.empty_table()
    )


def from_chunks(pieces: pa.Table) -> Vectors:
    """Reassemble chunks into flat vectors keyed by name, summing in sender order for deterministic results."""
    keys = list(
        zip(
            *(
                pieces[column].to_pylist()
                for column in ("name", "piece", "sender", "dtype")
            )
        )
    )
    chunks_by_name: dict[str, list[np.ndarray]] = {}
    for (name, _), indices in groupby(
        sorted(range(len(keys)), key=keys.__getitem__), key=lambda i: keys[i][:2]
    ):
        first, *others = (
            np.frombuffer(pieces["content"][i].as_buffer(), keys[i][3]) for i in indices
        )
        summed = first.copy()
        for other in others:
            summed += other
        chunks_by_name.setdefault(name, []).append(summed)
    return {name: np.concatenate(chunks) for name, chunks in chunks_by_name.items()}


def _sum_chunk(pieces: pa.Table) -> pa.Table:
    (summed,) = from_chunks(pieces).values()
    head = pieces.slice(0, 1)
    return pa.table(
        [head["name"], head["piece"], head["relay"], head["dtype"], [summed.tobytes()]],
        schema=CHUNK_SCHEMA,
    )


def _with_chunked_output(
    task: Task,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_chunks(
            task(batches), TaskContext.get().partitionId()
        ).to_batches()

    return run_task


def _partial_sums(
    df: DataFrame, task: Task, n_senders: int, max_senders: int
) -> DataFrame:
    """Tree-aggregate the tasks' vector chunks on the executors until at most ``max_senders`` senders remain."""
    schema = from_arrow_schema(CHUNK_SCHEMA)
    chunks = df.mapInArrow(_with_chunked_output(task), schema)
    while n_senders > max_senders:
        bucketed = chunks.withColumn(
            "relay", integer_divide(col("sender"), FAN_IN).cast("int")
        )
        chunks = bucketed.groupBy("name", "piece", "relay").applyInArrow(
            _sum_chunk, schema
        )
        n_senders = ceil(n_senders / FAN_IN)
    return chunks


def sum_over_tasks(
    df: DataFrame, task: Task, n_senders: int, bytes_per_sender: int
) -> Vectors:
    """Run ``task`` on each of the ``n_senders`` partitions and sum the resulting vectors by name."""
    return from_chunks(
        _partial_sums(
            df, task, n_senders, max(1, MAX_FETCHED_BYTES // bytes_per_sender)
        ).toArrow()
    )


def sum_over_barrier_tasks(df: DataFrame, task: Task) -> Vectors:
    """Like ``sum_over_tasks``, but in barrier mode, for tasks whose combined output is about the size of one model."""
    chunks = df.mapInArrow(
        _with_chunked_output(task), from_arrow_schema(CHUNK_SCHEMA), barrier=True
    )
    # Spark retries a failed barrier stage only if a shuffle follows it.
    return from_chunks(chunks.repartition("piece").toArrow())


class StoredVector(NamedTuple):
    """A handle to a summed vector in shared storage. Tasks load it by passing ``uri`` to ``read_stored_vector``."""

    uri: str
    pieces: DataFrame
    remove: Callable[[], object]

    def fetch(self) -> np.ndarray:
        (vector,) = from_chunks(self.pieces.toArrow()).values()
        return vector


def sum_to_storage(
    df: DataFrame, task: Task, n_senders: int, name: str
) -> tuple[StoredVector, Vectors]:
    """Like ``sum_over_tasks``, but leave the vector ``name`` in shared storage and collect only the others."""
    spark = df.sparkSession
    path = make_unique_path(spark, "exchange")
    cleanup = prepare_folder_cleanup(spark, path)
    try:
        _partial_sums(df, task, n_senders, 1).write.options(
            **wide_row_options(VALUES_PER_CHUNK)
        ).parquet(path)
        chunks = spark.read.schema(from_arrow_schema(CHUNK_SCHEMA)).parquet(path)
        other_vectors = from_chunks(chunks.where(col("name") != name).toArrow())
    except BaseException:
        cleanup()
        raise
    return (
        StoredVector(
            qualify_path(spark, path), chunks.where(col("name") == name), cleanup
        ),
        other_vectors,
    )


def read_stored_vector(uri: str, name: str) -> np.ndarray:
    """Load a task-local copy of a vector from shared storage."""
    return from_chunks(
        pa.concat_tables(
            file.read(use_threads=False) for file in iter_parquet_files(uri)
        )
    )[name]
