"""Run the table jobs end to end on a dataset folder, reading each result back from storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tripmill.operators.combine import with_label_columns, union_all
from tripmill.operators.summary import sum_by_key
from tripmill.plans.daily.jobs import tip_per_payment
from tripmill.plans.table import history, trip_table, zone_table
from tripmill.plans.table.schedule import (
    DEFAULT_SCHEDULE,
    apply_change,
    as_of_run,
    parse_run_number,
)
from tripmill.plans.workspace import CHANGE_DATES, RUN_DATES, Workspace
from tripmill.session import checkpointed
from tripmill.sources import compaction
from tripmill.sources.frames import create_literal_df
from tripmill.sources.raw_files import list_file_months, raw_file_reader
from tripmill.sources.table import Table


def create_trip_table(
    spark: SparkSession, data_dir: str, file_month: str = "2023-01"
) -> DataFrame:
    """Load the first monthly file into a new trip table, partitioned by pickup month.

    This is the baseline for every daily run. No cleaning is applied, so the result is the file's
    rows plus a ``month`` column.
    """
    workspace = Workspace(spark, data_dir)
    path = workspace.monthly_files([file_month])[file_month]
    return trip_table.create_from_file(
        spark, workspace.table_location, path, file_month
    ).read()


def append_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the January to March files, then append February again as a no-op.

    Schedulers retry and publishers resend, so loads must be idempotent. Returns the full table.
    """
    workspace = Workspace(spark, data_dir)
    workspace.monthly_files(DEFAULT_SCHEDULE.files)
    read_file = raw_file_reader(spark, workspace.raw_folder)
    table = trip_table.append_files(
        workspace.table("trips"), read_file, *DEFAULT_SCHEDULE.files
    )
    return trip_table.append_files(table, read_file, "2023-02").read()


def delete_month(
    spark: SparkSession, data_dir: str, month: str = "2023-01"
) -> DataFrame:
    """Delete one pickup month partition from the full trip table, regardless of source file.

    Used for data retention. Trips with a null pickup time have no month and are retained. Returns
    the remaining rows.
    """
    return trip_table.delete_months(
        Workspace(spark, data_dir).trip_table(), {month}
    ).read()


def read_month_slice(
    spark: SparkSession, data_dir: str, month: str = "2023-02"
) -> DataFrame:
    """Read one pickup month partition from the full trip table.

    Other partitions are pruned, so cost scales with the partition size rather than the table size.
    """
    return trip_table.read_month(Workspace(spark, data_dir).trip_table(), month)


def apply_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts and revenue after each of five daily runs, each retried once.

    The scheduled changes give the daily jobs a table that both grows and shrinks. The result has
    one row per run date and month partition.
    """
    workspace = Workspace(spark, data_dir)
    workspace.monthly_files(DEFAULT_SCHEDULE.files)
    results = []
    for run_date in RUN_DATES:
        for _attempt in range(2):
            apply_change(
                spark, workspace.table_location, workspace.raw_folder, run_date
            )
        totals_df = trip_table.compute_month_totals(workspace.table("trips"))
        results.append(
            with_label_columns(
                totals_df, run_date=run_date, run_number=parse_run_number(run_date)
            )
        )
    return union_all(results)


def append_drifted_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a file with schema drift: reordered columns, changed numeric types and a new column.

    Publishers change their schema without notice. Returns the full table, with the new column null
    for existing rows.
    """
    workspace = Workspace(spark, data_dir)
    baseline_df = workspace.read_file(DEFAULT_SCHEDULE.first_file)
    batches = {
        "first file": baseline_df,
        "drifted file": workspace.read("trips_reissued"),
    }
    return trip_table.append_deliveries(
        workspace.table("trips"), batches, new_columns="add"
    ).read()


def replace_reissued_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a loaded file with its reissue, preserving other files' rows in the same partitions.

    Use this when the reissued file is complete, so trips missing from it should be deleted.
    Returns the full table.
    """
    workspace = Workspace(spark, data_dir)
    return trip_table.replace_files(
        workspace.trip_table_by_file(), workspace.read("trips_reissued")
    ).read()


def upsert_reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and new trips into the table by natural key.

    Use this when the reissued file may be partial, so trips missing from it must be retained.
    Returns the full table with a ``merge_action`` for every row.
    """
    workspace = Workspace(spark, data_dir)
    merged = trip_table.merge_trips(
        workspace.trip_table_by_file(), workspace.read("trips_reissued")
    )
    return trip_table.read_merge_result(merged)


def slide_month_window(
    spark: SparkSession, data_dir: str, window_months: int = 2
) -> DataFrame:
    """Return monthly trip counts and revenue after each load under a sliding retention window.

    The window bounds the table size and therefore the cost of the daily jobs. The result has one
    row per loaded file and month partition present after that load.
    """
    workspace = Workspace(spark, data_dir)
    table, results = workspace.table("trips"), []
    for file_month in list_file_months(workspace.trips) or [
        DEFAULT_SCHEDULE.first_file
    ]:
        table = trip_table.slide_window(
            table, workspace.read_file, file_month, window_months
        )
        results.append(
            with_label_columns(
                trip_table.compute_month_totals(table), after_file=file_month
            )
        )
    return union_all(results)


def rebuild_past_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all scheduled changes, then use time travel to rebuild each past run's tip output.

    Use this to audit historical results when the raw files and outputs are gone. Returns one row
    per run and payment type.
    """
    workspace = Workspace(spark, data_dir)
    for run_date in CHANGE_DATES:
        apply_change(spark, workspace.table_location, workspace.trip_archive, run_date)
    table = workspace.table("trips")
    return union_all(
        with_label_columns(
            tip_per_payment(as_of_run(table, date).read()),
            run_number=parse_run_number(date),
        )
        for date in CHANGE_DATES
    )


def roll_back_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back an append and a delete, then resume loading files.

    Rollback recovers from a bad change without the raw files. Returns trip counts and revenue per
    source file and month after the delete (step 4), the rollback (5), and a redelivery of February
    and March (6).
    """
    workspace = Workspace(spark, data_dir)
    baseline = trip_table.append_files(
        workspace.table("trips"), workspace.read_file, "2023-01", "2023-02"
    )
    appended = trip_table.append_files(baseline, workspace.read_file, "2023-03")
    snapshots = {4: trip_table.delete_months(appended, {"2023-01"})}
    snapshots[5] = history.roll_back(spark, workspace.table_location, baseline.version)
    snapshots[6] = trip_table.append_files(
        snapshots[5], workspace.read_file, "2023-02", "2023-03"
    )
    return union_all(
        with_label_columns(
            trip_table.compute_month_totals(table, "file_month"), step_no=step
        )
        for step, table in snapshots.items()
    )


def expire_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visible and stored rows per month after retaining the last two runs, then only one.

    Deleted partitions and uncommitted writes use storage until their versions expire. The third of
    the four runs first simulates a failure between writing its data files and committing them.
    """
    workspace = Workspace(spark, data_dir)
    for run_date in CHANGE_DATES:
        if parse_run_number(run_date) == 3:
            workspace.table("trips").write(
                trip_table.with_month(workspace.read_file("2023-03"))
            )
        table = apply_change(
            spark, workspace.table_location, workspace.trip_archive, run_date
        )
    month_rows = [(month,) for month in as_of_run(table, CHANGE_DATES[2]).months]
    months_df = create_literal_df(spark, month_rows, "month string")

    results = []
    for retained_runs in (2, 1):
        history.expire_runs(spark, workspace.table_location, retained_runs)
        table = workspace.table("trips")
        visible_df = with_label_columns(table.read(), visible=True)
        stored_df = with_label_columns(
            history.read_all_stored_trips(table), stored=True
        )
        aggregates = [
            count("visible").alias("trip_count"),
            count("stored").alias("stored_rows"),
        ]
        counts_df = (
            union_all([months_df, visible_df, stored_df])
            .groupBy("month")
            .agg(*aggregates)
        )
        results.append(
            with_label_columns(checkpointed(counts_df), kept_runs=retained_runs)
        )
    return union_all(results)


def query_table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the table as ``taxis`` with Spark SQL after each of five changes.

    Readers need neither this library nor the table's location. The steps create the table, append
    twice, delete January and overwrite the table. Returns trip counts and revenue per step, source
    file and month.
    """
    workspace = Workspace(spark, data_dir)
    table_name = f"{workspace.namespace}.taxis"
    operations = [
        lambda table: trip_table.append_files(table, workspace.read_file, "2023-01"),
        lambda table: trip_table.append_files(table, workspace.read_file, "2023-02"),
        lambda table: trip_table.append_files(table, workspace.read_file, "2023-03"),
        lambda table: trip_table.delete_months(table, {"2023-01"}),
        lambda table: trip_table.append_files(
            table.cleared(), workspace.read_file, "2023-01"
        ),
    ]
    query = f"""
        SELECT file_month, month, count(*) AS trip_count,
            cast(sum(cast(total_amount AS decimal(28, 2))) AS double) AS total_revenue
        FROM {table_name} GROUP BY file_month, month
    """
    results = []
    for step, operation in enumerate(operations, 1):
        operation(
            Table.named(
                spark,
                table_name,
                warehouse=workspace.path("warehouse") if step == 1 else None,
            )
        )
        results.append(with_label_columns(checkpointed(spark.sql(query)), step_no=step))
    return union_all(results)


def compact_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table loaded with one append per source file and vendor.

    Small files slow down every later scan. Returns one row per month with its totals and its file
    counts before and after compaction.
    """
    workspace = Workspace(spark, data_dir)
    trips = workspace.trips
    batches = {
        f"file {month} of vendor {vendor}": trips.filter(
            (col("file_month") == month) & col("vendorid").eqNullSafe(vendor)
        )
        for month, vendor in trips.select("file_month", "vendorid").distinct().collect()
    }
    table = trip_table.append_deliveries(workspace.table("trips"), batches)
    fragmented = table if table.exists else workspace.trip_table()

    compacted = compaction.compact(fragmented)
    metric_dfs = [
        trip_table.compute_month_totals(compacted),
        compaction.count_files_per_month(fragmented, "files_before"),
        compaction.count_files_per_month(compacted, "files_after"),
    ]
    return sum_by_key(union_all(metric_dfs), ["month"])


def merge_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current zone CSV into the zone table and report each zone's merge action.

    Zones missing from the CSV are retained because historical trips still reference them. Returns
    one row per zone.
    """
    workspace = Workspace(spark, data_dir)
    zones = workspace.table("zones").commit(workspace.read("zones"))
    merged = zone_table.merge_lookup(
        zones, workspace.lookup_csv(), workspace.path("quarantine")
    )
    return merged.read_annotated()
