"""Folder listings and small JSON metadata files on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a local or network disk, rather than HDFS or an object store."""
    file_system, _ = _resolve_path(spark, path)
    return file_system.getUri().getScheme() == "file"


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in `folder`, or [] if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Every call into the JVM is a round trip, so fetch all paths as one delimited string.
    entries = file_system.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the byte size of each data file directly in `folder`, or [] if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [
        entry.getLen()
        for entry in entries
        if entry.getPath().getName().startswith("part-")
    ]


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file. Return None if it is missing or was left empty by an interrupted write."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        content = stream.readAllBytes()
    finally:
        stream.close()
    return json.loads(content) if content else None


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique folder name under `parent`, and delete that folder if the block succeeds."""
    name = uuid4().hex
    file_system, hadoop_path = _resolve_path(spark, f"{parent}/{name}")
    yield name
    file_system.delete(hadoop_path, True)


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create an empty folder in `parent` and return its path. It is deleted on application exit."""
    path = f"{parent}/{label}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder only if `create_temp_folder` created it in this application."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
