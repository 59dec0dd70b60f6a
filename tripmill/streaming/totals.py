"""Streaming jobs that incrementally maintain trip aggregates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    when,
)

from tripmill.functions.times import format_month, start_of_hour
from tripmill.operators.combine import with_label_columns
from tripmill.operators.summary import (
    sum_by_key,
    partial_aggregates,
    merge_partial_aggregates,
    mean_from_partials,
    sum_from_partials,
)
from tripmill.plans.daily.jobs import revenue_per_zone_and_payment
from tripmill.plans.revenue.running_totals import add_to_timeline
from tripmill.schemas import PICKUP
from tripmill.sources.table import Table
from tripmill.streaming.runner import StreamJob


def revenue_totals(trips: DataFrame, table_location: str) -> StreamJob:
    """Maintain total revenue and trip count per zone and payment type.

    Key cardinality is bounded, so the totals are held in Spark's state store, and each
    micro-batch upserts those that changed.
    """
    keys = ("pulocationid", "payment_type")

    def upsert_totals(table: Table, updates: DataFrame) -> Table:
        if not table.exists:
            return table.commit(updates)
        combined = with_label_columns(table.read(), is_new=False).unionByName(
            with_label_columns(updates, is_new=True)
        )
        latest_metrics = [
            max_by(name, "is_new").alias(name)
            for name in ("total_revenue", "trip_count")
        ]
        return table.commit(
            combined.groupBy(*keys).agg(*latest_metrics), replacing=table.folders
        )

    return StreamJob(
        revenue_per_zone_and_payment(trips), {table_location: upsert_totals}, "update"
    )


def running_fares(trips: DataFrame, table_location: str) -> StreamJob:
    """Maintain each zone's running fare total by pickup time; late trips update later totals."""
    fares = trips.select("pulocationid", PICKUP, "fare_amount")
    return StreamJob(fares, {table_location: add_to_timeline})


def sliding_tips(trips: DataFrame, table_location: str, days: int = 7) -> StreamJob:
    """Maintain tip aggregates per payment type over sliding windows of ``days`` days.

    A window starts at every midnight. Trips are pre-aggregated by day, so only daily totals are
    exploded into their windows. The table has one row per day and payment type regardless of trip
    volume, and is rewritten in full.
    """
    keys = ["window_start", "window_end", "payment_type"]
    window_start = date_sub("day", "days_in")

    def merge_window_totals(table: Table, batch: DataFrame) -> Table:
        windows = (
            batch.groupBy("day", "payment_type")
            .agg(count("*").alias("trip_count"), *partial_aggregates("tip_amount"))
            .withColumn("days_in", explode(lit(list(range(days)))))
            .withColumn("window_start", window_start.cast("timestamp_ntz"))
            .withColumn(
                "window_end", date_add(window_start, days).cast("timestamp_ntz")
            )
            .drop("day", "days_in")
        )
        return merge_partial_aggregates(table, sum_by_key(windows, keys), keys)

    tips = trips.filter(isnotnull(PICKUP)).select(
        col(PICKUP).cast("date").alias("day"), "payment_type", "tip_amount"
    )
    return StreamJob(tips, {table_location: merge_window_totals})


def read_sliding_tips(table: Table) -> DataFrame:
    """Return the trip count and average tip per window and payment type."""
    return table.read().select(
        "window_start",
        "window_end",
        "payment_type",
        "trip_count",
        mean_from_partials("tip_amount").alias("average_tip"),
    )


def hourly_demand(
    trips: DataFrame,
    table_location: str,
    quarantine_location: str,
    allowed_lateness: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Maintain hourly trip counts and fares per zone, quarantining undated and too-late trips.

    A trip is too late if its pickup is more than ``allowed_lateness`` before the start of its
    ``file_month``. Unlike a watermark, this cutoff cannot be advanced by a future-dated trip.
    Trips with a null ``file_month`` are treated as on time.
    """
    keys = ["month", "hour_start", "pulocationid"]
    file_month_start = concat("file_month", lit("-01")).cast("timestamp_ntz")
    cutoff = file_month_start - make_dt_interval(
        secs=lit(allowed_lateness.total_seconds())
    )
    is_too_late = isnotnull("file_month") & (col(PICKUP) < cutoff)

    def merge_hourly_totals(table: Table, batch: DataFrame) -> Table:
        hourly_totals = (
            batch.filter(isnotnull(PICKUP))
            .withColumn("too_late", is_too_late)
            .withColumn("fare_amount", when(~col("too_late"), col("fare_amount")))
            .groupBy(start_of_hour(PICKUP).alias("hour_start"), "pulocationid")
            .agg(
                count_if(~col("too_late")).alias("trip_count"),
                count_if("too_late").alias("late_count"),
                *partial_aggregates("fare_amount"),
            )
        )
        return merge_partial_aggregates(
            table, hourly_totals.withColumn("month", format_month("hour_start")), keys
        )

    def quarantine_trips(table: Table, batch: DataFrame) -> Table:
        reason = when(isnull(PICKUP), "undated").when(is_too_late, "too_late")
        return table.commit(
            batch.withColumn("reason", reason).filter(isnotnull("reason"))
        )

    return StreamJob(
        trips,
        {table_location: merge_hourly_totals, quarantine_location: quarantine_trips},
    )


def read_hourly_demand(table: Table) -> DataFrame:
    """Return on-time trip counts and fares, and too-late trip counts, per hour and zone."""
    return table.read().select(
        "hour_start",
        "pulocationid",
        "trip_count",
        sum_from_partials("fare_amount").alias("total_fare"),
        "late_count",
    )
