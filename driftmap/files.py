"""File operations not covered by the DataFrame API, for any file system Spark is configured to access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to strings, joining it in the JVM to avoid one Py4J call per element."""
    joined = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        java_array
    ).mkString("\0")
    return joined.split("\0") if joined else []


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    return _java_array_to_strings(
        spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )


def literally(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path as a literal."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve symlinks and mount points in an existing path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Check whether the path is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """The sorted names directly inside a folder; none if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _statuses_to_paths(spark, fs.listStatus(hadoop_path))
    )


def walk_paths(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield all files and subdirectories under a directory breadth-first, including hidden ones."""
    pattern = literally(directory)
    while True:
        pattern += "/*"
        fs, hadoop_path = _get_fs_and_path(spark, pattern)
        if not (level_paths := _statuses_to_paths(spark, fs.globStatus(hadoop_path))):
            return
        yield from level_paths


def list_input_files(df: DataFrame) -> list[str]:
    """Return the URIs of the files Spark listed for a DataFrame's scan, including empty files."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}")


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, failing if it exists. Creating an empty file is atomic."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class CreatedFileTracker:
    """Tracks the files and directories created by this run so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def claim(self, *paths: str) -> None:
        """Track paths that are about to be created, skipping any that already exist."""
        self._made.update(path for path in paths if not exists(self._spark, path))

    def remove(self, path: str) -> bool:
        """Delete a path if it is tracked, and return whether it was tracked."""
        if path not in self._made:
            return False
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        fs.delete(hadoop_path, True)
        self._made.remove(path)
        return True


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, prefix: str = "driftmap"
) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
