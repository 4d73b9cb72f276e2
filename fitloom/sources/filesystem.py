"""File operations that the DataFrame API lacks, for any file system Spark is configured to use."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import scratch_folder


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


class ScratchFolder:
    """A scratch directory under the shared one. Its name is generated, so `discard` only deletes this run's files."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._path = qualify_path(spark, scratch_folder(spark, prefix))
        make_folder(spark, self._path)

    @property
    def path(self) -> str:
        """The fully qualified path of the directory."""
        return self._path

    def discard(self, spark: SparkSession) -> None:
        """Delete the directory recursively."""
        file_system, hadoop_path = _resolve_hadoop_path(spark, self._path)
        file_system.delete(hadoop_path, True)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{_escape_glob(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Recursively list (path, length) for non-empty files whose names match a glob pattern, without opening them."""
    files = spark.read.load(
        _escape_glob(directory),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )
    return files.select("path", "length")


def resolve_executor_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and a path within it, for use on executors."""
    if path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), path.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


@contextmanager
def create_in_task(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file on an executor and rename it on success, so a failed task exposes no partial file."""
    file_system, target_path = resolve_executor_path(path)
    temp_path = posixpath.join(
        posixpath.dirname(target_path), f".unfinished-{uuid.uuid4().hex}"
    )
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, target_path)
