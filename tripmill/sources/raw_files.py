"""Read and export the raw monthly trip files."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripmill.dates import validate_month
from tripmill.errors import MissingInputError
from tripmill.sources import storage

# File name under which each month's trips are published.
FILE_NAME_TEMPLATE = "yellow_tripdata_{month}.parquet"

# Takes a month (YYYY-MM) and returns the rows of that month's file.
FileReader = Callable[[str], DataFrame]


def raw_file_reader(spark: SparkSession, location: str) -> FileReader:
    """Return a reader for a folder of monthly files or a combined ``*.parquet`` archive.

    In an archive, the ``file_month`` column identifies each row's source file.
    """
    if location.endswith(".parquet"):
        read_archive = cache(lambda: spark.read.parquet(location))
        return lambda month: read_archive().filter(col("file_month") == month)
    return lambda month: read_monthly_file(spark, _file_path(location, month), month)


def read_monthly_file(spark: SparkSession, path: str, file_month: str) -> DataFrame:
    """Read a monthly file with its own schema, adding a ``file_month`` column if missing."""
    if not storage.exists(spark, path):
        raise MissingInputError(
            f"The trip file for {file_month} has not arrived at {path}."
        )
    trips_df = spark.read.parquet(path)
    if "file_month" in (name.lower() for name in trips_df.columns):
        return trips_df
    return trips_df.select(lit(validate_month(file_month)).alias("file_month"), "*")


def list_file_months(trips_df: DataFrame) -> list[str]:
    """Return the distinct ``file_month`` values (one per source file) in ascending order."""
    return sorted(row[0] for row in trips_df.select("file_month").distinct().collect())


def export_monthly_files(
    trips_df: DataFrame, raw_folder: str, months: Collection[str]
) -> dict[str, str]:
    """Export the given months from an archive to monthly files in one pass, with rows unchanged.

    A month without rows gets an empty file. Returns the output paths keyed by month.
    """
    spark = trips_df.sparkSession
    staging_path = storage.new_staging_path(f"{raw_folder.rstrip('/')}/files")
    selected_df = trips_df.filter(col("file_month").isin(list(months)))
    selected_df.withColumn("file", col("file_month")).write.partitionBy("file").parquet(
        staging_path
    )

    paths = {month: _file_path(raw_folder, month) for month in months}
    for month, path in paths.items():
        if storage.exists(spark, f"{staging_path}/file={month}"):
            storage.publish(spark, f"{staging_path}/file={month}", path)
        else:
            trips_df.limit(0).write.parquet(path)
    return paths


def _file_path(raw_folder: str, file_month: str) -> str:
    return f"{raw_folder.rstrip('/')}/{FILE_NAME_TEMPLATE.format(month=validate_month(file_month))}"
