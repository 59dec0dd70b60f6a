"""CLI commands for the daily pipeline, its individual steps, and downstream results."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.daily.jobs import DAILY_JOBS, run_job
from tripmill.plans.daily.run import Deployment, run_day
from tripmill.plans.quality.reconcile import reconcile_trip_counts
from tripmill.plans.revenue import running_totals
from tripmill.plans.revenue.summary import read_summary, refresh_summary
from tripmill.plans.table.schedule import apply_change, read_schedule
from tripmill.sources.outputs import OutputStore
from tripmill.sources.raw_files import read_monthly_file
from tripmill.sources.table import Table

JOBS = {job.output_name: job for job in DAILY_JOBS}


def daily_run(
    spark: SparkSession,
    *,
    run_date: str,
    raw: str,
    lookup: str,
    table: str,
    output: str,
    ledger: str,
    progress: str,
    schedule: str | None = None,
    deployment_id: int = 0,
    one_by_one: bool = False,
) -> None:
    """Update the trip table, then run and log the four daily jobs. Resumes an interrupted run."""
    deployment = Deployment(
        raw,
        lookup,
        table,
        output,
        ledger,
        progress,
        deployment_id,
        read_schedule(spark, schedule),
    )
    run_day(spark, deployment, run_date, concurrent=not one_by_one)


def daily_change(
    spark: SparkSession,
    *,
    table: str,
    raw: str,
    run_date: str,
    schedule: str | None = None,
) -> None:
    """Apply the trip table change scheduled for a run date."""
    apply_change(spark, table, raw, run_date, read_schedule(spark, schedule))


def daily_job(
    spark: SparkSession,
    *,
    job: str,
    table: str,
    output: str,
    run_date: str,
    lookup: str | None = None,
) -> None:
    """Run one daily job on the current table and overwrite its output for a run date."""
    run_job(spark, JOBS[job], table, output, run_date, lookup)


def check_outputs(spark: SparkSession, *, output: str, run_date: str) -> DataFrame:
    """List the zones whose trip counts differ between the outputs of a run date."""
    return reconcile_trip_counts(OutputStore(spark, output), run_date).filter(
        "NOT counts_agree"
    )


def refresh_revenue(spark: SparkSession, *, table: str, summary: str) -> DataFrame:
    """Incrementally refresh the revenue and tip summary from the trip table."""
    trip_table = Table.open(spark, table).required()
    return read_summary(refresh_summary(Table.open(spark, summary), trip_table))


def extend_running_fare(
    spark: SparkSession, *, table: str, file: str, file_month: str
) -> None:
    """Add a monthly file to the running fare totals table and update the affected totals."""
    trips_df = read_monthly_file(spark, file, file_month)
    running_totals.add_trips(Table.open(spark, table), trips_df, f"file {file_month}")
