"""Roll back the trip table and expire old versions to reclaim storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import ArgumentError
from tripmill.plans.table.schedule import get_run_versions
from tripmill.plans.table.trip_table import with_month
from tripmill.sources import storage
from tripmill.sources.table import Table


def roll_back(spark: SparkSession, location: str, version: int) -> Table:
    """Restore an earlier version in a single metadata-only commit.

    File and run markers added after that version are dropped, so those changes can be reapplied.
    Earlier files and runs remain marked as applied.
    """
    return Table.open(spark, location).restore(version)


def expire_runs(spark: SparkSession, location: str, retained_runs: int) -> list[str]:
    """Expire all versions older than those of the latest ``retained_runs`` daily runs.

    Versions are marked as expired first, so readers never see a version with missing files.
    Unreferenced files written by this process are then deleted. The remaining unreferenced paths
    are returned for the table's owner to delete. Not safe to run with concurrent writers.
    """
    if retained_runs < 1:
        raise ArgumentError("At least the latest run must be kept.")
    table = Table.open(spark, location).required()
    table = table.expire(min(get_run_versions(table)[-retained_runs:], default=1))
    obsolete_paths = table.obsolete_paths(table.oldest_version)
    return [path for path in obsolete_paths if not storage.remove_if_owned(spark, path)]


def read_all_stored_trips(table: Table) -> DataFrame:
    """Read trips from all of the table's data files, including files no version references."""
    reader = table.spark.read.schema(table.schema).option("recursiveFileLookup", True)
    return with_month(reader.parquet(f"{table.location}/data"))
