"""Hadoop file system helpers for marker files, small metadata files and temporary folders."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Uniquely named folders created by this process. Only these may be deleted.
_owned_folders: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a small JSON file, with sorted keys."""
    write_text(spark, path, json.dumps(value, indent=2, sort_keys=True) + "\n")


def make_owned_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` and register it as owned by this process."""
    path = f"{parent.rstrip('/')}/marginlens-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    _owned_folders.add(path)
    return path


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = make_owned_folder(spark, parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process created with ``make_owned_folder``; any other path raises ``KeyError``."""
    _owned_folders.remove(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
