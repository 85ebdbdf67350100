"""File and directory helpers for any Hadoop file system available to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

from ledgerfold.workspace import shared_folder


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves identically on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. Raise ``FileNotFoundError`` if it is missing."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names in ``folder`` in descending order, or none if it is missing."""
    fs, pattern = _resolve(spark, f"{folder}/*")
    statuses = fs.globStatus(pattern)
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().getName()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory accessible to all executors and delete it on exit."""
    fs, hadoop_path = _resolve(
        spark, f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    try:
        yield fs.makeQualified(hadoop_path).toString()
    finally:
        fs.delete(hadoop_path, True)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically via a rename, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
