"""Operations on the trip table, which is partitioned by pickup month.

A row's pickup month can differ from its source file's month: rows arrive late, early or with a
null pickup time. Appends and replacements therefore work on source files, while reads and deletes
work on month partitions. Every change is a single, idempotent commit.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tripmill.dates import validate_month
from tripmill.errors import ArgumentError
from tripmill.functions.amounts import exact_sum
from tripmill.functions.times import format_month, start_of_month
from tripmill.operators.combine import union_all
from tripmill.operators.groups import upsert
from tripmill.schemas import PICKUP, TRIP_KEY
from tripmill.sources.layout import NewColumnPolicy, conform_to_schema
from tripmill.sources.raw_files import FileReader, list_file_months, read_monthly_file
from tripmill.sources.table import Table


def with_month(trips: DataFrame) -> DataFrame:
    """Add ``month``, the pickup month as ``YYYY-MM``, or null if the pickup time is null."""
    return trips.withColumn("month", format_month(PICKUP))


def aggregate_by_month(
    trips: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate raw trips by ``month`` and ``keys``, formatting months only after aggregation."""
    grouped = trips.groupBy(start_of_month(PICKUP).alias("month"), *keys)
    return grouped.agg(*aggregates).withColumn("month", format_month("month"))


def create_from_trips(spark: SparkSession, location: str, trips: DataFrame) -> Table:
    """Create or replace the table at ``location`` from a DataFrame of trips."""
    return append_trips(Table.open(spark, location).cleared(), trips)


def create_from_file(
    spark: SparkSession, location: str, path: str, file_month: str
) -> Table:
    """Create or replace the table at ``location`` from one monthly file."""
    read_file = partial(read_monthly_file, spark, path)
    return append_files(Table.open(spark, location).cleared(), read_file, file_month)


def append_trips(
    table: Table, trips: DataFrame, new_columns: NewColumnPolicy = "refuse"
) -> Table:
    """Validate trips against the table schema and append them without a shuffle.

    With ``new_columns="add"``, new columns are added to the schema and are null for existing rows.
    """
    return table.commit(_conform_to_table(trips, table.schema, new_columns))


def append_deliveries(
    table: Table,
    batches: Mapping[str, DataFrame],
    new_columns: NewColumnPolicy = "refuse",
) -> Table:
    """Append each named batch of trips in its own commit, skipping batches already loaded.

    The schemas of all pending batches are validated before any batch is written.
    """
    schema, pending = table.schema, {}
    for name, trips in batches.items():
        if name not in table.marks:
            pending[name] = _conform_to_table(trips, schema, new_columns)
            schema = pending[name].schema
    return table.append_once(pending)


def append_files(
    table: Table,
    read_file: FileReader,
    *months: str,
    new_columns: NewColumnPolicy = "refuse",
) -> Table:
    """Append the given months' source files, skipping loaded files without opening them."""
    pending_months = [
        month for month in months if _file_marker(month) not in table.marks
    ]
    batches = {_file_marker(month): read_file(month) for month in pending_months}
    return append_deliveries(table, batches, new_columns)


def delete_months(table: Table, months: Collection[str | None]) -> Table:
    """Delete the given pickup month partitions without reading or rewriting any data."""
    folders = table.required().folders_of(months)
    return table.commit(replacing=folders) if folders else table


def read_month(table: Table, month: str | None) -> DataFrame:
    """Read only the partition for ``month``. Pass None for trips with a null pickup time."""
    return table.read(table.folders_of({month}))


def slide_window(
    table: Table, read_file: FileReader, file_month: str, window_months: int
) -> Table:
    """Append a source file, then delete partitions older than the retention window.

    The window spans ``window_months`` months, up to and including ``file_month``. Trips with a null
    or future pickup time are retained.
    """
    if window_months < 1:
        raise ArgumentError("The window must be at least one month long.")
    year, month = map(int, validate_month(file_month).split("-"))
    start_year, start_month_index = divmod(year * 12 + month - window_months, 12)
    cutoff = f"{start_year:04d}-{start_month_index + 1:02d}"
    table = append_files(table, read_file, file_month)
    return delete_months(
        table,
        {partition for partition in table.months if partition and partition < cutoff},
    )


def replace_files(table: Table, reissued_df: DataFrame) -> Table:
    """Replace all rows of each source file present in ``reissued_df``, ignoring new columns.

    Only folders containing rows from those files are affected. Folders with no other rows are
    dropped; folders where compaction mixed in rows from other source files are rewritten.
    """
    source_df = _conform_to_table(reissued_df, table.schema, "ignore")
    file_months = list_file_months(source_df)
    in_reissued_file = col("file_month").isin(file_months)
    affected_folders = table.folders_where(in_reissued_file)
    retained_df = table.read(affected_folders).filter(~in_reissued_file)
    for file_month in file_months:
        table = table.marking(_file_marker(file_month))
    return table.commit(retained_df.unionByName(source_df), replacing=affected_folders)


def merge_trips(table: Table, updates_df: DataFrame) -> Table:
    """Upsert trips by natural key, retaining unmatched target rows and ignoring new columns.

    The key determines a row's source file and month, so only folders matching the updates on both
    are rewritten, and only rows from those source files are shuffled. Use ``read_merge_result`` to
    get each row's merge action.
    """
    source_df = _conform_to_table(updates_df, table.schema, "ignore")
    affected_pairs = source_df.select("file_month", "month").distinct().collect()
    in_affected_file = col("file_month").isin(
        sorted({row.file_month for row in affected_pairs})
    )
    affected_folders = table.folders_of(
        {row.month for row in affected_pairs}
    ) & table.folders_where(in_affected_file)
    target_df = table.read(affected_folders)
    merged_df = union_all(
        [
            upsert(target_df.filter(in_affected_file), source_df, TRIP_KEY),
            target_df.filter(~in_affected_file),
        ]
    )
    return table.commit(
        merged_df, replacing=affected_folders, annotations=["merge_action"]
    )


def read_merge_result(merged_table: Table) -> DataFrame:
    """Read a version committed by ``merge_trips``, labeling rows as kept, replaced or inserted."""
    return merged_table.read_annotated().fillna({"merge_action": "kept"})


def compute_month_totals(table: Table, *keys: str) -> DataFrame:
    """Compute trip count and revenue, grouped by month and any additional ``keys``."""
    return (
        table.read()
        .groupBy(*keys, "month")
        .agg(
            count("*").alias("trip_count"),
            exact_sum("total_amount").alias("total_revenue"),
        )
    )


def _conform_to_table(
    trips: DataFrame, schema: StructType, new_columns: NewColumnPolicy
) -> DataFrame:
    """Conform ``trips`` to the table schema and add ``month``. A new table uses the input schema."""
    if not schema.names:
        return with_month(trips)
    data_schema = StructType([field for field in schema if field.name != "month"])
    conformed_df = with_month(conform_to_schema(trips, data_schema, new_columns))
    added_columns = [name for name in conformed_df.columns if name not in schema.names]
    return conformed_df.select(*schema.names, *added_columns)


def _file_marker(file_month: str) -> str:
    return f"file {file_month}"
