"""Run the streaming jobs end to end on a dataset folder.

The dataset's monthly files are replayed in order. A job stops once it has caught up and restarts
from its checkpoint when the next file arrives. Results are read from the job's output tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmill.functions.times import format_month
from tripmill.operators.combine import union_all
from tripmill.plans.revenue.running_totals import read_timeline
from tripmill.plans.workspace import Workspace
from tripmill.schemas import BATCH_USAGE_SCHEMA, TASK_RESULT_SCHEMA
from tripmill.streaming import spells, totals, trips, usage
from tripmill.streaming.replay import MonthlyFileSource, replay_trips


def stream_load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving trip files into the month-partitioned table with exactly-once semantics.

    This keeps the table current without waiting for the daily run. Returns the whole table.
    """
    workspace = Workspace(spark, data_dir)
    replay_trips(
        workspace, lambda stream: trips.loading(stream, workspace.path("trips"))
    )
    return workspace.table("trips").read()


def stream_enrich_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming trips with the pickup borough, quarantining those with no lookup match.

    Unlike the daily join, this drops no trips. Returns the union of the enriched and unmatched
    tables with a ``matched`` flag.
    """
    workspace = Workspace(spark, data_dir)
    lookup_df = workspace.read("zone_lookup")
    locations = (workspace.path("enriched"), workspace.path("unmatched"))
    replay_trips(
        workspace,
        lambda stream: trips.build_enrichment_job(stream, lookup_df, *locations),
    )
    return union_all(
        [
            workspace.table("enriched").read().withColumn("matched", lit(True)),
            workspace.table("unmatched").read().withColumn("matched", lit(False)),
        ]
    )


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips that cabs resend in the same file or a later one.

    Downstream consumers can count rows directly. Returns one row per distinct trip, from the
    first file that contained it.
    """
    workspace = Workspace(spark, data_dir)
    replay_trips(
        workspace,
        lambda stream: trips.dropping_repeats(stream, workspace.path("distinct")),
    )
    return workspace.table("distinct").read().drop("month")


def stream_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate revenue and trip counts by zone and payment type.

    Whenever the job stops, the table matches the daily volume job's output for the trips so far.
    """
    workspace = Workspace(spark, data_dir)
    replay_trips(
        workspace, lambda stream: totals.revenue_totals(stream, workspace.path("sums"))
    )
    return workspace.table("sums").read()


def stream_sliding_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the average tip per payment type over seven-day windows with a one-day slide.

    A full week smooths out day-of-week effects, exposing real changes in tipping. Returns one row
    per window and payment type.
    """
    workspace = Workspace(spark, data_dir)
    replay_trips(
        workspace, lambda stream: totals.sliding_tips(stream, workspace.path("tips"))
    )
    return totals.read_sliding_tips(workspace.table("tips"))


def stream_running_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each zone's running fare total, correcting it for late-arriving trips.

    The totals are independent of arrival order. Returns one row per zone and pickup time.
    """
    workspace = Workspace(spark, data_dir)
    replay_trips(
        workspace, lambda stream: totals.running_fares(stream, workspace.path("fares"))
    )
    return read_timeline(workspace.table("fares"))


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly trip counts and fares per zone, quarantining trips more than a day late.

    The lateness threshold keeps old hours stable, and ``late_count`` reports the excluded trips.
    """
    workspace = Workspace(spark, data_dir)
    locations = (workspace.path("hours"), workspace.path("set_aside"))
    replay_trips(workspace, lambda stream: totals.hourly_demand(stream, *locations))
    return totals.read_hourly_demand(workspace.table("hours"))


def stream_pickup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per zone, merging sessions when a late trip bridges the gap.

    A session is a period in which a waiting cab could expect a fare within ten minutes. Returns
    one row per session.
    """
    workspace = Workspace(spark, data_dir)
    replay_trips(
        workspace, lambda stream: spells.busy_spells(stream, workspace.path("spells"))
    )
    return spells.read_sessions(workspace.table("spells"))


def stream_usage_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each job attempt as soon as both its task result and its usage record have arrived.

    Failed attempts are included because they also incur cost. To make both sides of the join wait,
    the earliest task results and latest usage records land first, and the rest after the job stops.
    """
    workspace = Workspace(spark, data_dir)
    task_source = MonthlyFileSource(
        workspace, "task_results", TASK_RESULT_SCHEMA, format_month("pushed_at")
    )
    usage_source = MonthlyFileSource(
        workspace, "batch_usage", BATCH_USAGE_SCHEMA, format_month("create_time")
    )
    job = usage.build_usage_ledger_job(
        task_source.stream, usage_source.stream, workspace.path("tries")
    )

    usage_source.pending.reverse()
    usage_source.land_next()
    task_source.land_next()
    job.catch_up(workspace.path("checkpoint"))
    usage_source.land_rest()
    task_source.land_rest()
    job.catch_up(workspace.path("checkpoint"))
    return workspace.table("tries").read()
