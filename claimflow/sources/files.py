"""File utilities for any Hadoop-compatible file system configured in Spark."""

import json
import re
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def count_matching(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    return len(_glob(spark, pattern))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def renames_in_place(spark: SparkSession, path: str) -> bool:
    """Return whether renames at ``path`` are metadata-only. Object stores copy every file."""
    return _get_filesystem_and_path(spark, path)[0].getUri().getScheme() in (
        "file",
        "hdfs",
        "viewfs",
    )


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory from ``make_temporary_folder`` immediately. Other paths are ignored."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class RecordLog:
    """An append-only log of JSON files in a directory, numbered from 1 and written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._last_seen: int | None = None

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the log is empty.

        Streams append a record per micro-batch, so the directory is listed only on the first call.
        """
        sequence_number = self._last_seen
        if sequence_number is None:
            sequence_number = count_matching(self.spark, f"{self.folder}/*.json")
        else:
            while exists(self.spark, self._path(sequence_number + 1)):
                sequence_number += 1
        self._last_seen = sequence_number
        return sequence_number

    def read(self, sequence_number: int) -> dict:
        """Read the record with the given sequence number; 0 returns an empty dict."""
        if sequence_number == 0:
            return {}
        fs, hadoop_path = _get_filesystem_and_path(
            self.spark, self._path(sequence_number)
        )
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, sequence_number: int, record: dict) -> None:
        """Append a record. Raises ``FileExistsError`` if another writer has used the number."""
        temp_path = f"{self.folder}/{uuid4().hex}.draft"
        fs, hadoop_path = _get_filesystem_and_path(self.spark, temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        rename(self.spark, temp_path, self._path(sequence_number))

    def _path(self, sequence_number: int) -> str:
        return f"{self.folder}/{sequence_number:010d}.json"
