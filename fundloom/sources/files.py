"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths, such as a relative path and a URI, are equal once fully qualified."""
    resolved_paths = [hadoop_path(spark, path) for path in (first, second)]
    return (
        len(
            {
                fs.makeQualified(jvm_path).toString().rstrip("/")
                for fs, jvm_path in resolved_paths
            }
        )
        == 1
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if not fs.exists(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination must not already exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.rename(jvm_path, hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


class CommitLog:
    """A log of versioned JSON entries stored with a table. The latest entry defines the table's current state.

    Writers write data before committing, so uncommitted data from an interrupted job is never read and the job is
    safe to rerun. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._spark = spark
        self._folder = f"{table_path}/_commits"

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None before the first commit."""
        version = self._latest_number()
        if not version:
            return None
        fs, jvm_path = hadoop_path(self._spark, self._note_path(version))
        stream = fs.open(jvm_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def commit(self, entry: dict[str, Any]) -> None:
        """Append an entry atomically by writing a temporary file and renaming it."""
        fs, temp_path = hadoop_path(
            self._spark, f"{self._folder}/{uuid.uuid4().hex}.draft"
        )
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        commit_path = self._note_path(self._latest_number() + 1)
        if not fs.rename(temp_path, hadoop_path(self._spark, commit_path)[1]):
            raise OSError(f"could not commit {commit_path}")

    def _note_path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not exists(self._spark, self._note_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
