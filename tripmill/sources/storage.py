"""Folder listing and small-file I/O for any Hadoop-compatible file system.

Data is read and written by Spark jobs. This module only handles paths and small metadata
files. Deletion is restricted to unique paths generated by this process.
"""

from __future__ import annotations

import posixpath
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tripmill.errors import ConcurrentModificationError

_STAGING_PREFIX = "_draft-"
_owned_paths: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str, drafts: bool = False) -> list[str]:
    """Return the sorted names of a folder's visible entries, or an empty list if it is missing.

    If ``drafts`` is true, list the staging entries instead.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    if drafts:
        return sorted(name for name in names if name.startswith(_STAGING_PREFIX))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def new_unique_path(folder: str, prefix: str) -> str:
    """Generate a unique path in ``folder`` that this process owns and may later delete."""
    path = posixpath.join(folder, prefix + uuid.uuid4().hex)
    _owned_paths.add(path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if this process generated it or its parent with ``new_unique_path``.

    Returns whether it was deleted.
    """
    if _owned_paths.isdisjoint([path, posixpath.dirname(path)]):
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.delete(hadoop_path, True)


def new_staging_path(path: str) -> str:
    """Generate a unique, hidden sibling of ``path`` to write to before publishing."""
    return new_unique_path(posixpath.dirname(path), _STAGING_PREFIX)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or folder ``draft`` to ``path``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise ConcurrentModificationError(f"{path} was written by someone else.")
    renamed = fs.rename(_resolve_hadoop_path(spark, draft)[1], hadoop_path)
    # If a concurrent writer just created a folder at the target, rename moved the source into it.
    nested_path = f"{path}/{posixpath.basename(draft)}"
    if not renamed or (fs.isDirectory(hadoop_path) and exists(spark, nested_path)):
        raise ConcurrentModificationError(f"{draft} could not be published as {path}.")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    staging_path = new_staging_path(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
