"""File operations that Spark has no DataFrame API for, on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way without Spark's configuration."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker, meaning Spark has finished writing it."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the folders directly under ``parent`` that have a ``_SUCCESS`` marker."""
    fs, pattern = _get_filesystem_and_path(
        spark, re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", parent) + "/*/_SUCCESS"
    )
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and folders directly under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds, according to the file system's clock."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str, default: Any = None) -> Any:
    """Parse a small JSON file, or return ``default`` if it doesn't exist."""
    return json.loads(read_text(spark, path)) if exists(spark, path) else default


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value as JSON using ``write_bytes_atomic``."""
    write_text_atomic(spark, path, json.dumps(value))


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text using ``write_bytes_atomic``."""
    write_bytes_atomic(spark, path, text.encode())


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it into place, so readers never see a partial write."""
    fs, target = _get_filesystem_and_path(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, target):
        # On HDFS and object stores, renaming over an existing file requires FileContext.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, target, options
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, creating the target's parent if needed."""
    fs, destination = _get_filesystem_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/riskloom-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a folder under ``parent`` that is deleted when the ``with`` block exits."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
