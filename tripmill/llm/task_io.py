"""Shared storage I/O for Python tasks, which cannot use Spark's Hadoop file systems."""

from __future__ import annotations

import posixpath
import re
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` in this session to a fully qualified URI that is the same on every node."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def to_spark_path(uri: str) -> str:
    """Convert a percent-encoded URI to the path format that Spark's readers expect."""
    return unquote(uri)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def read_range(uri: str, start: int, size: int) -> bytes:
    """Read up to ``size`` bytes from byte offset ``start``."""
    with open_file(uri) as file:
        return file.read_at(min(size, file.size() - start), start)


def read_parquet(uri: str) -> pa.Table:
    """Read a Parquet directory into an Arrow table."""
    file_system, path = _resolve_filesystem(uri)
    return parquet.read_table(
        path, filesystem=file_system, partitioning=None, use_threads=False
    )


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def rename(uri: str, new_name: str) -> None:
    """Rename a file within its directory."""
    file_system, path = _resolve_filesystem(uri)
    file_system.move(path, posixpath.join(posixpath.dirname(path), new_name))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
