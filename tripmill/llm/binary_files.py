"""Write files of any format from Spark tasks, and split files into blocks for parallel reads."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, sequence

from tripmill.errors import ArgumentError
from tripmill.llm import task_io
from tripmill.llm.runtime import ship_library
from tripmill.session import checkpointed, get_shuffle_partitions
from tripmill.sources import storage

# Writes a task's record batches to its output file and yields metadata about what was written.
PartWriter = Callable[
    [Iterator[pa.RecordBatch], pa.NativeFile], Iterator[pa.RecordBatch]
]


def part_file_name(partition_id: int, suffix: str) -> str:
    """Return the output file name for a partition."""
    return f"part-{partition_id:07d}{suffix}"


def write_partition_files(
    df: DataFrame, folder: str, suffix: str, writer: PartWriter, schema: str
) -> DataFrame:
    """Write one file per non-empty partition to a new or empty ``folder``.

    Returns the metadata rows yielded by ``writer``, in ``schema``, plus the partition ID (``part``)
    and file URI (``file``). Each task attempt writes its own hidden temporary file. Only files
    referenced by the returned rows are renamed to their final names, so output from failed or
    duplicate attempts is never visible.
    """
    spark = df.sparkSession
    if storage.list_folder(spark, folder):
        raise ArgumentError(f"{folder} is not empty.")
    storage.make_folder(spark, folder)
    ship_library(spark)
    uri = task_io.qualify_path(spark, folder)

    def write_temp_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with task_io.create(f"{uri}/{temp_name}") as file:
            for metadata in writer(itertools.chain([first_batch], batches), file):
                file_info = {
                    "part": partition_id,
                    "_name": part_file_name(partition_id, suffix),
                    "_draft": temp_name,
                }
                for name, value in file_info.items():
                    metadata = metadata.append_column(
                        name, pa.repeat(value, len(metadata))
                    )
                yield metadata

    manifest_schema = f"{schema}, part long, _name string, _draft string"
    manifest_df = checkpointed(df.mapInArrow(write_temp_file, manifest_schema))
    pending_renames = manifest_df.select("_draft", "_name").distinct().collect()
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda row: task_io.rename(f"{uri}/{row[0]}", row[1]), pending_renames
            )
        )
    file_uri = concat(lit(f"{uri}/"), "_name")
    return manifest_df.withColumn("file", file_uri).drop("_name", "_draft")


def list_file_blocks(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """Return ``file``, ``file_bytes`` and ``block_start`` for each block of the files at ``path``.

    File contents are not read. Blocks are repartitioned so that large files span multiple tasks.
    """
    if block_bytes < 1:
        raise ArgumentError("A block cannot be empty.")
    ship_library(spark)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    block_starts = sequence(lit(0), col("length") - 1, lit(block_bytes))
    blocks_df = files_df.filter(col("length") > 0).select(
        col("_metadata.file_path").alias("file"),
        col("length").alias("file_bytes"),
        explode(block_starts).alias("block_start"),
    )
    return blocks_df.repartition(get_shuffle_partitions(spark), "file", "block_start")
