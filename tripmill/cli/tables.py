"""CLI commands for loading, updating and maintaining stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.dates import validate_month
from tripmill.errors import ArgumentError
from tripmill.plans.quality.trips import validate
from tripmill.plans.table import history, trip_table, zone_table
from tripmill.plans.table.schedule import as_of_run
from tripmill.sources import compaction
from tripmill.sources.raw_files import read_monthly_file
from tripmill.sources.table import Table


def create_table(
    spark: SparkSession, *, table: str, file: str, file_month: str
) -> None:
    """Create the trip table from a monthly file, replacing any existing table."""
    trip_table.create_from_file(spark, table, file, file_month)


def append_file(
    spark: SparkSession,
    *,
    table: str,
    file: str,
    file_month: str,
    allow_new_columns: bool = False
) -> None:
    """Append a monthly file to the trip table unless it is already loaded."""
    read_file = partial(read_monthly_file, spark, file)
    schema_policy = "add" if allow_new_columns else "refuse"
    trip_table.append_files(
        Table.open(spark, table), read_file, file_month, new_columns=schema_policy
    )


def slide_window(
    spark: SparkSession, *, table: str, file: str, file_month: str, window_months: int
) -> None:
    """Append a monthly file to the trip table and delete months outside the retention window."""
    read_file = partial(read_monthly_file, spark, file)
    trip_table.slide_window(
        Table.open(spark, table), read_file, file_month, window_months
    )


def replace_file(
    spark: SparkSession, *, table: str, file: str, file_month: str
) -> None:
    """Replace a previously loaded monthly file with a corrected version."""
    trip_table.replace_files(
        Table.open(spark, table), read_monthly_file(spark, file, file_month)
    )


def merge_file(spark: SparkSession, *, table: str, file: str, file_month: str) -> None:
    """Upsert a file's trips by natural key, keeping existing trips that are not in the file."""
    trip_table.merge_trips(
        Table.open(spark, table), read_monthly_file(spark, file, file_month)
    )


def delete_month(spark: SparkSession, *, table: str, month: str) -> None:
    """Delete one pickup month from the trip table."""
    trip_table.delete_months(Table.open(spark, table), {validate_month(month)})


def merge_zones(
    spark: SparkSession, *, zones: str, lookup: str, quarantine: str
) -> DataFrame:
    """Upsert the zone CSV into the zone table and report the outcome for each zone."""
    return zone_table.merge_lookup(
        Table.open(spark, zones), lookup, quarantine
    ).read_annotated()


def validate_file(
    spark: SparkSession, *, file: str, file_month: str, zones: str, validated: str
) -> DataFrame:
    """Split a monthly file into valid and quarantined trips, and count rows per verdict."""
    trips_df = read_monthly_file(spark, file, file_month)
    return validate(trips_df, Table.open(spark, zones).read(), validated).summary


def read_table(
    spark: SparkSession, *, table: str, run_date: str | None = None
) -> DataFrame:
    """Read any stored table at its latest version or as of a given daily run."""
    latest_snapshot = Table.open(spark, table)
    return (
        latest_snapshot if run_date is None else as_of_run(latest_snapshot, run_date)
    ).read()


def compact(spark: SparkSession, *, table: str) -> None:
    """Compact a stored table's small files into fewer, larger files."""
    compaction.compact(Table.open(spark, table))


def name_table(spark: SparkSession, *, warehouse: str, name: str) -> None:
    """Register <warehouse>/<namespace>/<table> in the SQL catalog, tracking future commits."""
    Table.named(spark, name, warehouse).required().commit()


def roll_back(spark: SparkSession, *, table: str, run_date: str) -> None:
    """Roll a table back to its version as of a given daily run."""
    history.roll_back(
        spark, table, as_of_run(Table.open(spark, table), run_date).version
    )


def expire_history(spark: SparkSession, *, table: str, keep_runs: int) -> None:
    """Expire versions older than the retained runs and print the paths that can be deleted."""
    for path in history.expire_runs(spark, table, keep_runs):
        print(path)


def list_obsolete(spark: SparkSession, *, table: str, keep_versions: int) -> None:
    """Print the table paths that no retained version references. Nothing is deleted."""
    if keep_versions < 1:
        raise ArgumentError("At least the latest version must be kept.")
    latest_snapshot = Table.open(spark, table)
    for path in latest_snapshot.obsolete_paths(
        max(1, latest_snapshot.version - keep_versions + 1)
    ):
        print(path)
