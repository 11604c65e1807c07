"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or any match of a glob pattern, exists."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def publish_folder(spark: SparkSession, staging_path: str, target: str) -> None:
    """Publish a staged folder to readers by renaming it to `target`, which must not exist."""
    fs, source = _resolve_hadoop_path(spark, staging_path)
    _, destination = _resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not rename {staging_path} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it recursively on exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


class FolderRegistry:
    """Generates and tracks unique folder paths so that cleanup affects only those folders."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, []

    def new(self, prefix: str) -> str:
        """Register and return a path that starts with `prefix` and is unique across runs."""
        self._folders.append(folder := f"{prefix}{uuid.uuid4().hex[:8]}")
        return folder

    def empty(self, but: Collection[str]) -> None:
        """Empty the registered folders not listed in `but`, keeping their `_SUCCESS` markers."""
        excluded_names = {folder.rpartition("/")[2] for folder in but}
        for folder in self._folders:
            fs, path = _resolve_hadoop_path(self._spark, folder)
            if path.getName() not in excluded_names and fs.exists(path):
                for status in fs.listStatus(path):
                    if status.getPath().getName() != "_SUCCESS":
                        fs.delete(status.getPath(), True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
