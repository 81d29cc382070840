"""Task-side file I/O with manifest-based commits.

A file gets its final name only once fully written, and is committed only once the folder's manifest lists it. Files
left by failed or retried tasks are therefore never read.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from glyphmill.sources.folders import has_success_marker, publish, get_task_file_system

MANIFEST_DIR = "manifest"


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file unique to this attempt. Rename it on success and delete it on failure."""
    fs, path = get_task_file_system(uri)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    fs.create_dir(folder)
    try:
        with fs.open_output_stream(temp_path, compression=None) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Mounted files are memory-mapped; remote files use range reads."""
    fs, path = get_task_file_system(uri)
    return fs.open_input_file(path)


def read_values(file: pa.NativeFile, dtype: str, start: int, end: int) -> np.ndarray:
    """Read elements ``[start, end)`` from a flat numeric file. Reads from memory-mapped files are zero-copy."""
    itemsize = np.dtype(dtype).itemsize
    file.seek(int(start) * itemsize)
    return np.frombuffer(
        file.read_buffer(int(end - start) * itemsize), dtype, count=int(end - start)
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    return has_success_marker(spark, f"{folder}/{MANIFEST_DIR}")


def require_uncommitted(spark: SparkSession, folder: str) -> None:
    if is_committed(spark, folder):
        raise FileExistsError(f"{folder} already holds a finished output")


def write_manifest(entries: DataFrame, folder: str) -> None:
    publish(entries, f"{folder}/{MANIFEST_DIR}")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not is_committed(spark, folder):
        raise FileNotFoundError(f"{folder} holds no finished output")
    return spark.read.schema(schema).parquet(f"{folder}/{MANIFEST_DIR}")
