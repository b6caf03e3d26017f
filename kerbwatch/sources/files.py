"""Hadoop FileSystem helpers for paths and small metadata files stored alongside the tables."""

import json
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths in ``folder`` that match a glob pattern, in descending name order."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(hadoop_path) or []
    return (
        matches[index].getPath().toString() for index in reversed(range(len(matches)))
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, content) -> None:
    """Write a JSON file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    """Read and parse a JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def remove_tree(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by the current job."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
