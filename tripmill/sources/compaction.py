"""Compact the small files created by frequent appends and by out-of-month rows in source files."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tripmill.session import clone_session
from tripmill.sources.table import PartitionFolder, Table

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Folders whose average file size is at least this fraction of the target are not worth rewriting.
_MIN_FILE_SIZE_RATIO = 0.5

# Without concurrent output writers, Spark sorts each task's rows by month even if they all belong
# to one partition. The sort buffers an entire uncompressed file in memory.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def count_files_per_month(table: Table, output_column: str = "file_count") -> DataFrame:
    """Count the data files in each month partition."""
    return table.files().groupBy("month").agg(F.count("*").alias(output_column))


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Table:
    """Compact each month partition's small files into fewer files of about ``target_bytes``.

    All partitions are rewritten in one job, with one task per output file, and replaced in one
    atomic commit, so an interrupted compaction leaves the table unchanged. An unpartitioned table
    is treated as a single partition. Each task streams its rows to its file without sorting.
    """
    small_file_folders = (
        table.files()
        .groupBy("write", "month")
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .filter(col("bytes") < _MIN_FILE_SIZE_RATIO * target_bytes * col("files"))
        .collect()
    )
    file_counts, total_bytes = Counter(), Counter()
    for folder in small_file_folders:
        file_counts[folder.month] += folder.files
        total_bytes[folder.month] += folder.bytes
    target_counts = {
        month: math.ceil(total_bytes[month] / target_bytes) for month in total_bytes
    }
    target_counts = {
        month: count
        for month, count in target_counts.items()
        if count < file_counts[month]
    }
    if not target_counts:
        return table

    affected_folders = [
        PartitionFolder(row.write, row.month)
        for row in small_file_folders
        if row.month in target_counts
    ]
    month = col("month") if "month" in table.schema.names else lit(None)
    df = replace(
        table, spark=clone_session(table.spark, _UNSORTED_WRITE_SETTINGS)
    ).read(affected_folders)
    df = df.withColumn("_new_file", _assign_output_file(month, target_counts))
    df = df.repartitionById(sum(target_counts.values()), "_new_file").drop("_new_file")
    return table.commit(df, replacing=affected_folders)


def _assign_output_file(month: Column, target_counts: dict[str | None, int]) -> Column:
    """Assign each row to one of its month's output files by hashing its file name and row index.

    Unlike random assignment, this is deterministic across task retries. Unlike hashing column
    values, it spreads duplicate rows across files.
    """
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    file_id, offset = when(lit(False), 0), 0
    for partition_value, file_count in target_counts.items():
        bucket = pmod(position_hash, file_count) if file_count > 1 else 0
        file_id = file_id.when(month.eqNullSafe(partition_value), offset + bucket)
        offset += file_count
    return file_id.cast("int")
