"""File utilities for any file system that Spark supports (local, HDFS or an object store)."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow.fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_executor_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a ``qualify_path`` URI to a PyArrow file system and path for Python workers, which have no session."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that it resolves consistently on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def row_group_count(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its read parallelism."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(fs.getConf(), hadoop_path).getBlocks().size()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file or a prompt."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file at {path}.")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    concatenate_files(spark, path, content, [], b"")


def concatenate_files(
    spark: SparkSession,
    path: str,
    header: bytes,
    part_paths: Iterable[str],
    footer: bytes,
) -> None:
    """Concatenate ``header``, the part files and ``footer`` into a new file, streaming through a small buffer."""
    temp_path = f"{path}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    output_stream = fs.create(hadoop_path, False)
    try:
        output_stream.write(header)
        for part_path in part_paths:
            input_stream = fs.open(_resolve_hadoop_path(spark, part_path)[1])
            try:
                input_stream.transferTo(output_stream)
            finally:
                input_stream.close()
        output_stream.write(footer)
    finally:
        output_stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{target} exists already.")
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"Could not rename {source} to {target}.")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
