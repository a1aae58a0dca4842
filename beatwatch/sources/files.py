"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of subfolders that have a `_SUCCESS` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, folder, "*/_SUCCESS")
    ]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in `folder` that match a glob pattern."""
    fs, glob_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder to `destination`, which must not already exist."""
    (fs, source_path), (_, destination_path) = _resolve_path(
        spark, source
    ), _resolve_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"{source} could not be moved to {destination}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders created by the current job."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def set_modification_time(spark: SparkSession, path: str, milliseconds: int) -> None:
    """Set a file's modification time. Object stores ignore this and set it when the file is moved."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.setTimes(hadoop_path, milliseconds, -1)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([*?\[\]{},\\])", r"\\\1", path)


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    resolved = (_resolve_path(spark, path) for path in (first, second))
    outer, inner = sorted(
        f"{fs.makeQualified(path).toString()}/" for fs, path in resolved
    )
    return inner.startswith(outer)


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small marker file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small marker file with `text`."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
