"""Session helpers for the corpus operators: executor code distribution and scratch storage."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tripmill.llm import task_io
from tripmill.llm.words import TEXT_BATCH_BYTES, iter_text_batches
from tripmill.session import new_scratch_path, session_settings
from tripmill.sources import storage

_NARROW_ROWS_PER_TASK = 250_000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit(""))


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, module in _iter_module_files(resources.files("tripmill"), "tripmill"):
            archive.writestr(name, module.read_bytes())
    path = f"{new_scratch_path(spark)}.zip"
    storage.write_bytes_atomically(spark, path, zip_buffer.getvalue())
    context.addPyFile(task_io.qualify_path(spark, path))
    _contexts_with_library.add(context)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    portion_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in batches of ``portion_bytes``."""
    ship_library(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in iter_text_batches(texts, portion_bytes)]
        )

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it in every filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(sanitised_text())


def stored(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet in scratch storage and read it back."""
    path = new_scratch_path(df.sparkSession)
    # Small row groups let a file written by one task be split across many read tasks.
    df.write.option("parquet.block.size", 8 << 20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, rows_per_task: int = _NARROW_ROWS_PER_TASK
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it, coalesced according to ``rows_per_task``, with its count.

    Use this in iterative algorithms. A checkpoint would propagate the plan's size estimate, which
    every join multiplies.
    """
    df = stored(df)
    count = df.count()
    return df.coalesce(count // rows_per_task + 1), count


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files as each action completes."""
    return session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def _iter_module_files(
    package: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
