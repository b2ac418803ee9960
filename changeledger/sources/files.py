"""Hadoop file system helpers for operations that the DataFrame API does not provide.

All deletes go through ``remove``, which only accepts paths created by this process.
"""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Embedded in every allocated path so this process can identify its own paths without tracking each one.
_run_token = uuid.uuid4().hex[:16]
_owned_paths: set[str] = set()


def _get_fs_and_path(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI with no trailing slash."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def modified_at(spark: SparkSession, location: str) -> float:
    """Return a file's modification time in epoch seconds."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getFileStatus(path).getModificationTime() / 1000


def list_data_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Recursively list the Parquet files under ``folders`` as a DataFrame, without opening them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.load(folders).select(
        F.col("path").alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write text to a path owned by this process."""
    _require_ownership(location)
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def create_text_atomic(spark: SparkSession, location: str, text: str) -> bool:
    """Create a text file atomically. Return False if the path already exists.

    As with Spark's streaming checkpoints, a race between concurrent writers is only detected on file
    systems where rename does not overwrite the destination, such as HDFS.
    """
    temp_path = allocate_unique_path(location.rpartition("/")[0], ".draft-")
    write_text(spark, temp_path, text)
    fs, path = _get_fs_and_path(spark, location)
    if fs.exists(path) or not fs.rename(_get_fs_and_path(spark, temp_path)[1], path):
        remove(spark, temp_path)
        return False
    return True


def create_owned_file(spark: SparkSession, location: str, text: str) -> bool:
    """Create a file with ``create_text_atomic`` and record ownership so this process can overwrite or delete it."""
    if created := create_text_atomic(spark, location, text):
        _owned_paths.add(location)
    return created


def allocate_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent`` that this process can write to and delete."""
    return f"{parent}/{prefix}{_run_token}{uuid.uuid4().hex[:16]}"


def is_owned_by_process(location: str) -> bool:
    """Return whether this process created the location or one of its parent folders."""
    return location in _owned_paths or (
        _run_token in location and ".." not in location.split("/")
    )


def remove(spark: SparkSession, location: str) -> None:
    _require_ownership(location)
    fs, path = _get_fs_and_path(spark, location)
    fs.delete(path, True)
    _owned_paths.discard(location)


def _require_ownership(location: str) -> None:
    if not is_owned_by_process(location):
        raise PermissionError(f"{location} was not made by this run")
