"""Utilities for folders on shared cluster storage, accessed through the session's Hadoop file systems."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = "file:" + tempfile.mkdtemp(prefix="glyphmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def table_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a table's path under the output folder. Using a subfolder keeps overwrites from affecting other data."""
    return f"{output or make_unique_path(spark, name)}/{name}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path so that it resolves identically on the driver and executors."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def get_task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return a task's PyArrow file system and path for a ``qualify_path`` URI. Mounted files are memory-mapped."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def iter_parquet_files(uri: str) -> Iterator[pq.ParquetFile]:
    """Open the Parquet files in a folder from within a task, one at a time in name order.

    ``uri`` must be fully qualified (see ``qualify_path``). Yields nothing if the folder does not exist.
    """
    arrow_fs, path = get_task_file_system(uri)
    file_infos = arrow_fs.get_file_info(fs.FileSelector(path, allow_not_found=True))
    for file_path in sorted(
        info.path for info in file_infos if info.extension == "parquet"
    ):
        with pq.ParquetFile(file_path, filesystem=arrow_fs) as file:
            yield file


def is_file(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = _resolve(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        hadoop_fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [path.rpartition("/")[2] for path in listing.splitlines()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    hadoop_fs, hadoop_path = _resolve(spark, path)
    stream = hadoop_fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if there is no such file."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    if not hadoop_fs.isFile(hadoop_path):
        return None
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def prepare_folder_cleanup(spark: SparkSession, path: str) -> Callable[[], object]:
    """Return a callback that recursively deletes a folder. Call this before creating the folder.

    The callback is a no-op if the folder already existed. All deletes in this package go through this function.
    """
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return (
        (lambda: None)
        if hadoop_fs.exists(hadoop_path)
        else partial(hadoop_fs.delete, hadoop_path, True)
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder path for a job's intermediate tables, and delete the folder on exit."""
    path = make_unique_path(spark, purpose)
    cleanup = prepare_folder_cleanup(spark, path)
    try:
        yield path
    finally:
        cleanup()


def publish(df: DataFrame, path: str) -> None:
    """Write a new table to a staging path and then rename it, so that a failed write never blocks a retry.

    Fails if ``path`` exists. The rename is atomic on a mounted file system or HDFS, but is a copy on an object store.
    """
    spark = df.sparkSession
    staging_path = f"{path.rstrip('/')}.{uuid.uuid4().hex}.tmp"
    hadoop_fs, target_path = _resolve(spark, path)
    if hadoop_fs.exists(target_path):
        raise FileExistsError(f"{path} already exists")
    cleanup = prepare_folder_cleanup(spark, staging_path)
    try:
        df.write.parquet(staging_path)
        if hadoop_fs.exists(target_path) or not hadoop_fs.rename(
            _resolve(spark, staging_path)[1], target_path
        ):
            raise OSError(f"the new table could not be renamed to {path}")
    finally:
        cleanup()


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return is_file(spark, f"{path}/_SUCCESS")
