"""Marker files and atomic renames on Hadoop-compatible file systems."""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def total_size_exceeds(spark: SparkSession, uris: list[str], n_bytes: int) -> bool:
    """Check whether a DataFrame's `inputFiles` total more than `n_bytes`, stopping once the limit is exceeded."""
    resolved_paths = (locate(spark, unquote(uri)) for uri in uris)
    sizes = (
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in resolved_paths
    )
    return any(total > n_bytes for total in accumulate(sizes, initial=0))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def digest(content: dict | list) -> str:
    """Return a truncated SHA-256 hash of JSON-serializable content."""
    return hashlib.sha256(json.dumps(content, sort_keys=True).encode()).hexdigest()[:32]


def publish_atomically(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move staged output to its final path in a single rename. Fail if the target already exists."""
    file_system, target = locate(spark, path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target):
        raise FileExistsError(path)
    if not file_system.rename(locate(spark, staging_path)[1], target):
        raise OSError(f"could not rename {staging_path} to {path}")


def make_staging_path(path: str) -> str:
    """Return a unique sibling of `path`, hidden so that readers of the directory skip it."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.{uuid.uuid4().hex}"


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a JSON marker file, so readers never see a partial write."""
    staging_path = make_staging_path(path)
    file_system, hadoop_path = locate(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(json.dumps(content, sort_keys=True), "ascii"))
    finally:
        stream.close()
    publish_atomically(spark, staging_path, path)


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Return the parsed content of a marker file, or None if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def record_or_validate_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Record the settings on the first run, or validate that they are unchanged on restart."""
    saved_settings = read_marker(spark, path)
    if saved_settings is None:
        write_marker(spark, path, settings)
    elif saved_settings != settings:
        raise ValueError(f"{path} was started with {saved_settings}, not {settings}")


class MarkerSequence:
    """Marker files numbered consecutively from 1. Binary search finds the latest without a directory listing."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def count(self) -> int:
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda number: not self._exists(number)
        )

    def latest(self) -> dict | None:
        return self.read(self.count())

    def read(self, number: int) -> dict | None:
        return read_marker(self._spark, self._path(number))

    def write(self, number: int, content: dict) -> None:
        write_marker(self._spark, self._path(number), content)

    def _exists(self, number: int) -> bool:
        return exists(self._spark, self._path(number))

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
