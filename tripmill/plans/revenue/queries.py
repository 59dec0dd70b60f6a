"""End-to-end revenue jobs that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripmill.operators.combine import with_label_columns, union_all
from tripmill.plans.daily.jobs import running_fare
from tripmill.plans.revenue import reports, running_totals
from tripmill.plans.revenue.summary import read_summary, refresh_summary
from tripmill.plans.table.schedule import apply_scheduled_change, parse_run_number
from tripmill.plans.workspace import CHANGE_DATES, Workspace
from tripmill.sources.frames import read_dataset


def running_fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running fare total per payment type, a heavily skewed key.

    A standard window would sort all card trips in one task, so they are split across many tasks
    instead. Returns one row per trip.
    """
    return running_fare(read_dataset(spark, data_dir, "trips"), key="payment_type")


def refresh_revenue_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored revenue and tip summary after each daily change, retrying each once.

    Each refresh reads only the inserted and deleted rows, avoiding a full table scan. Returns one
    row per run, zone and payment type.
    """
    workspace = Workspace(spark, data_dir)
    snapshots = []
    for run_date in CHANGE_DATES:
        trips = apply_scheduled_change(
            workspace.table("trips"), workspace.read_file, run_date
        )
        for _attempt in range(2):
            summary = refresh_summary(workspace.table("summary"), trips)
        snapshots.append(
            with_label_columns(
                read_summary(summary), run_number=parse_run_number(run_date)
            )
        )
    return union_all(snapshots)


def refresh_running_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest file to the stored running totals, correcting them for late-arriving rows.

    Earlier files are not reread. Returns one row per trip, with its previous and updated total.
    """
    workspace = Workspace(spark, data_dir)
    trips = workspace.trips
    latest_month = trips.agg(F.max("file_month")).first()[0]
    is_new = col("file_month") == latest_month
    totals = running_totals.add_trips(
        workspace.table("totals"), trips.filter(~is_new), "earlier files"
    )
    totals = running_totals.add_trips(
        totals, trips.filter(is_new), f"file {latest_month}"
    )
    return running_totals.read_corrections(totals)


def revenue_change_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the revenue groups that were added, removed or changed between consecutive runs.

    This tells downstream consumers of the revenue output which metrics changed. Returns one row
    per run, zone and payment type that differs.
    """
    run_numbers = [parse_run_number(run_date) for run_date in CHANGE_DATES[1:]]
    return reports.diff_revenue_between_runs(
        read_dataset(spark, data_dir, "trips"), run_numbers
    )


def net_revenue_after_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and trip counts per zone and payment type, net of reversals.

    A refunded trip is recorded twice, once with a negated amount, so raw counts overstate trip
    volume. Reversals with no matching charge are counted separately.
    """
    return reports.compute_net_revenue(read_dataset(spark, data_dir, "trips"))


def borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, tips and trip counts by month, borough and payment type.

    The result includes subtotals and a grand total, so it serves every level of a drill-down.
    Trips from unknown zones are excluded.
    """
    trips = read_dataset(spark, data_dir, "trips")
    return reports.rollup_by_borough(trips, read_dataset(spark, data_dir, "zones"))


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue per pickup borough, with pickup and dropoff zone names.

    Ranking within each borough prevents city-centre routes from dominating the result.
    """
    trips = read_dataset(spark, data_dir, "trips")
    return reports.get_top_routes(trips, read_dataset(spark, data_dir, "zones"))


def tip_percentiles_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tip rate percentiles per payment type.

    Unlike the mean, percentiles are robust to outliers.
    """
    return reports.compute_tip_rate_percentiles(read_dataset(spark, data_dir, "trips"))
