"""Daily metrics per zone, gap-filled over the full date range."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    lag,
    lit,
    sequence,
)

from tripmill.functions.amounts import cents, exact_mean
from tripmill.schemas import PICKUP

_DAYS_PER_WEEK = 7


def compute_daily_zone_metrics(
    trips: DataFrame, zones: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per zone and ``pickup_date`` in the range, including days without trips."""
    start, end = (
        lit(datetime.combine(day, time.min).isoformat()).cast("timestamp_ntz")
        for day in (first_day, last_day + timedelta(days=1))
    )
    is_card_payment = col("payment_type") == 1
    daily_metrics = (
        trips.filter((col(PICKUP) >= start) & (col(PICKUP) < end))
        .groupBy(
            col("pulocationid").alias("locationid"),
            col(PICKUP).cast("date").alias("pickup_date"),
        )
        .agg(
            count("*").alias("trip_count"),
            F.sum(cents("total_amount")).alias("revenue_cents"),
            exact_mean("tip_amount").alias("average_tip"),
            (count_if(is_card_payment) / count("*")).alias("card_share"),
        )
    )
    day_offsets = explode(sequence(lit(0), lit((last_day - first_day).days)))
    return (
        zones.select("locationid", "borough", day_offsets.alias("day"))
        .withColumn("pickup_date", date_add(lit(first_day.isoformat()), "day"))
        .drop("day")
        .join(daily_metrics, ["locationid", "pickup_date"], "left")
        .fillna(0, ["trip_count", "revenue_cents"])
    )


def build_daily_features(
    trips: DataFrame, zones: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily trip count, revenue, tips and card share per zone, with rolling 7-day metrics.

    The week before ``first_day`` is also read so that the first days have a full lookback window.
    Each window partition holds one row per day, regardless of the zone's trip volume.
    """
    zone_window = Window.partitionBy("locationid").orderBy("pickup_date")
    week_window = zone_window.rowsBetween(1 - _DAYS_PER_WEEK, Window.currentRow)
    return (
        compute_daily_zone_metrics(
            trips, zones, first_day - timedelta(days=_DAYS_PER_WEEK), last_day
        )
        .select(
            "locationid",
            "pickup_date",
            "borough",
            "trip_count",
            (col("revenue_cents") / 100).alias("total_revenue"),
            "average_tip",
            "card_share",
            F.sum("trip_count").over(week_window).alias("trips_7d"),
            (F.sum("revenue_cents").over(week_window) / 100).alias("revenue_7d"),
            lag("trip_count", _DAYS_PER_WEEK).over(zone_window).alias("trips_week_ago"),
        )
        .filter(col("pickup_date") >= first_day.isoformat())
    )
