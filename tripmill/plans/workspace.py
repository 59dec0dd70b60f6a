"""Isolated workspace for running jobs on an archived dataset without affecting live tables.

A dataset folder stores each input as one Parquet table, but the jobs expect production inputs:
monthly files, a lookup CSV and stored tables. A workspace stages the dataset in those formats
in a new scratch folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmill.plans.table import trip_table
from tripmill.session import new_scratch_path
from tripmill.sources.frames import dataset_path, read_dataset
from tripmill.sources.ledger_csv import CsvLedger
from tripmill.sources.outputs import OutputStore
from tripmill.sources.raw_files import export_monthly_files, list_file_months
from tripmill.sources.table import Table
from tripmill.sources.zone_csv import write_zone_lookup

# CHANGE_DATES covers the default schedule; RUN_DATES adds one run with no scheduled change.
CHANGE_DATES = ("20230101", "20230102", "20230103", "20230104")
RUN_DATES = (*CHANGE_DATES, "20230105")


class Workspace:
    """Scratch locations for a single run of jobs on the dataset in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_scratch_path(spark)
        self.namespace = posixpath.basename(self.folder).replace("-", "_")
        self.trip_archive = dataset_path(data_dir, "trips")
        self.raw_folder = self.path("raw")
        self.table_location = self.path("trips")
        self.outputs = OutputStore(spark, self.path("output"))
        self.ledger = CsvLedger(spark, self.path("ledger"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table from the dataset."""
        return read_dataset(self.spark, self.data_dir, name)

    @cached_property
    def trips(self) -> DataFrame:
        """All trips in the dataset."""
        return self.read("trips")

    def read_file(self, file_month: str) -> DataFrame:
        """Return the trips from one monthly source file."""
        return self.trips.filter(col("file_month") == file_month)

    def table(self, name: str) -> Table:
        """Open the latest version of a workspace table, which may not exist yet."""
        return Table.open(self.spark, self.path(name))

    def monthly_files(self, months: Collection[str]) -> dict[str, str]:
        """Write the given months' files to the raw folder and return their paths."""
        return export_monthly_files(self.trips, self.raw_folder, months)

    def lookup_csv(self) -> str:
        """Write the zone lookup as CSV and return its path."""
        return write_zone_lookup(self.read("zone_lookup"), self.path("zone_lookup.csv"))

    def trip_table(self) -> Table:
        """Create the month-partitioned table from all trips in one pass."""
        return trip_table.create_from_trips(self.spark, self.table_location, self.trips)

    def trip_table_by_file(self) -> Table:
        """Create the trip table with one append per source file, so each gets its own folders."""
        months = list_file_months(self.trips)
        table = trip_table.append_files(self.table("trips"), self.read_file, *months)
        return table if table.exists else self.trip_table()
