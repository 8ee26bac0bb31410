"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _resolve_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, target = _resolve_path(spark, new)
    if file_system.exists(target) or not file_system.rename(
        _resolve_path(spark, old)[1], target
    ):
        raise OSError(f"could not rename {old} to {new}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_new_file(
    spark: SparkSession, folder: str, name: str, content: str
) -> ManagedFile:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    file_system, path = _resolve_path(spark, temp_path)
    stream = file_system.create(path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    rename(spark, temp_path, f"{folder}/{name}")
    return ManagedFile(spark, f"{folder}/{name}")


class ManagedFile:
    """A file written by this run. The library only ever deletes managed files and folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path

    def discard(self) -> None:
        """Delete the file."""
        file_system, path = _resolve_path(self._spark, self.path)
        file_system.delete(path, False)


class ManagedFolder:
    """A new, uniquely named folder that only this run writes to."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def discard(self) -> None:
        """Delete the folder recursively."""
        file_system, path = _resolve_path(self._spark, self.path)
        file_system.delete(path, True)


def _resolve_path(spark: SparkSession, location: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()
