"""Run NumPy code over a text column in bounded-size chunks, regardless of Spark's Arrow batch size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from glyphmill.llm.ragged import sizes_to_offsets

# A task's working memory is a small multiple of this value or of the longest text. Arrow buffers grow by doubling,
# so the value leaves headroom for one more text below a power of two.
CHUNK_BYTES = 1_900_000
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ChunkFunction = Callable[[pa.Array], dict]


def text_column(name: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 with U+FFFD so that a corrupt row cannot fail the job."""
    return make_valid_utf8(col(name).cast("string"))


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already does. Several copies of each batch are held off-heap."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, CHUNK_BYTES)


def _release_memory_after(results: Iterator) -> Iterator:
    """Yield ``results``, then release unused memory so that reused Python workers do not stay at peak usage."""
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield from results
    finally:
        pa.set_memory_pool(original_pool)
        system_pool.release_unused()


def _chunk_slices(column: pa.Array) -> Iterator[slice]:
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    chunk_ids = sizes_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(column)])
    )


def iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty chunks of about ``CHUNK_BYTES``."""
    for batch in batches:
        for row_slice in _chunk_slices(batch[column]):
            yield batch[row_slice]


def map_batches(
    df: DataFrame, generator: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a limited batch size, releasing unused memory at the end of each task."""
    _limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _release_memory_after(generator(batches)), schema
    )


def add_columns(
    df: DataFrame,
    source: Column,
    fields: str,
    make_chunk_fn: Callable[[], ChunkFunction],
) -> DataFrame:
    """Add the columns declared in ``fields``, replacing any of the same name. Only ``source`` is sent to Python.

    ``make_chunk_fn`` runs once per task and returns a function that maps a chunk of values to a dict of new columns.
    """
    _limit_batch_bytes(df.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def process_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = make_chunk_fn()
        for array in arrays:
            for row_slice in _chunk_slices(array):
                outputs = chunk_fn(array[row_slice])
                columns = [
                    pa.array(outputs[field.name]).cast(field.type)
                    for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    @arrow_udf(schema)
    def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(process_chunks(arrays))

    # Mark the UDF non-deterministic so that Catalyst does not re-evaluate it in filters on its output columns.
    temp_col = f"_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_col, compute.asNondeterministic()(source))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)
