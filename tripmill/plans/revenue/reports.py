"""Revenue and tip reports. Trips are pre-aggregated before any join or ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count_if,
    desc,
    equal_null,
    grouping_id,
    inline,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tripmill.functions.amounts import cents, exact_sum
from tripmill.operators.quantiles import exact_quantiles
from tripmill.plans.table.schedule import DEFAULT_SCHEDULE, Schedule
from tripmill.plans.table.trip_table import aggregate_by_month
from tripmill.schemas import DROPOFF, PICKUP, order_pickup_first

_GROUP_KEY = ("pulocationid", "payment_type")
_TIP_PERCENTILES = {
    "rate_p25": 0.25,
    "rate_p50": 0.5,
    "rate_p90": 0.9,
    "rate_p99": 0.99,
}


def diff_revenue_between_runs(
    trips: DataFrame, run_numbers: Sequence[int], schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return the zone and payment groups that each run ``added``, ``removed`` or ``changed``."""
    monthly_totals = aggregate_by_month(
        trips,
        ["file_month", *_GROUP_KEY],
        F.count("*").alias("trips"),
        F.sum(cents("total_amount")).alias("cents"),
    )
    run_flags = [
        struct(
            lit(run_number).alias("run_number"),
            schedule.holds(run_number - 1).alias("before"),
            schedule.holds(run_number).alias("after"),
        )
        for run_number in run_numbers
    ]

    def sum_where(flag_col: str, measure_col: str) -> Column:
        return F.sum(when(col(flag_col), col(measure_col)))

    metrics = {
        "trips_before": coalesce(sum_where("before", "trips"), lit(0)),
        "trips_after": coalesce(sum_where("after", "trips"), lit(0)),
        "revenue_before": sum_where("before", "cents") / 100,
        "revenue_after": sum_where("after", "cents") / 100,
    }
    same_trip_count = col("trips_before") == col("trips_after")
    change_kind = (
        when(col("trips_before") == 0, "added")
        .when(col("trips_after") == 0, "removed")
        .otherwise("changed")
    )
    return (
        monthly_totals.select("*", inline(array(*run_flags)))
        .groupBy("run_number", *_GROUP_KEY)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .filter(~(same_trip_count & equal_null("revenue_before", "revenue_after")))
        .select("run_number", *_GROUP_KEY, change_kind.alias("change_kind"), *metrics)
    )


def compute_net_revenue(trips: DataFrame) -> DataFrame:
    """Compute net revenue per zone and payment type, offsetting each reversal against one charge.

    A reversal is a copy of a trip with the total negated. Charges and reversals for the same trip
    and amount are interchangeable, so counting both gives the matched pairs without a self-join.
    """
    amount = col("total_amount")
    match_key = order_pickup_first(
        [*_GROUP_KEY, "vendorid", PICKUP, DROPOFF, "dolocationid"]
    )
    matched_pairs = least("charges", "reversals")
    return (
        trips.filter(amount != 0)
        .groupBy(*match_key, F.abs(cents("total_amount")).alias("cents"))
        .agg(
            count_if(amount > 0).alias("charges"),
            count_if(amount < 0).alias("reversals"),
        )
        .groupBy(*_GROUP_KEY)
        .agg(
            F.sum(col("charges") - matched_pairs).alias("net_trips"),
            (F.sum((col("charges") - matched_pairs) * col("cents")) / 100).alias(
                "net_revenue"
            ),
            F.sum(matched_pairs).alias("reversed_trips"),
            F.sum(col("reversals") - matched_pairs).alias("lone_reversals"),
        )
    )


def rollup_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trip counts, revenue and tips for known zones by month, borough and payment type.

    ``rollup_level`` is the number of grouping columns, which distinguishes a subtotal row from a
    null in the data.
    """
    dimensions = ("month", "pickupborough", "payment_type")
    zone_totals = aggregate_by_month(
        trips,
        _GROUP_KEY,
        F.count("*").alias("trips"),
        F.sum(cents("total_amount")).alias("revenue_cents"),
        F.sum(cents("tip_amount")).alias("tip_cents"),
        F.count("tip_amount").alias("tips"),
    )
    return (
        zone_totals.join(_get_pickup_zones(zones), "pulocationid")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("rollup_level"),
            F.sum("trips").alias("trip_count"),
            (F.sum("revenue_cents") / 100).alias("total_revenue"),
            try_divide(F.sum("tip_cents") / 100, F.sum("tips")).alias("average_tip"),
        )
        .select(
            "rollup_level", *dimensions, "trip_count", "total_revenue", "average_tip"
        )
    )


def get_top_routes(trips: DataFrame, zones: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` routes between known zones by revenue for each pickup borough."""
    routes = (
        trips.filter(col("total_amount").isNotNull())
        .groupBy("pulocationid", "dolocationid")
        .agg(
            F.count("*").alias("trip_count"),
            exact_sum("total_amount").alias("total_revenue"),
        )
    )
    dropoff_zones = zones.select("locationid", "borough", "zone").toDF(
        "dolocationid", "dropoffborough", "dropoff_zone"
    )
    # The rank filter lets Spark keep only each task's top routes before the shuffle.
    rank_window = Window.partitionBy("pickupborough").orderBy(
        desc("total_revenue"), "pulocationid", "dolocationid"
    )
    return (
        routes.join(_get_pickup_zones(zones), "pulocationid")
        .join(dropoff_zones, "dolocationid")
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= count)
        .select(
            "pickupborough",
            "route_rank",
            "pulocationid",
            "pickup_zone",
            *dropoff_zones.columns,
            "trip_count",
            "total_revenue",
        )
    )


def compute_tip_rate_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact tip-to-fare percentiles per payment type for trips with a positive fare."""
    tip_rate = try_divide("tip_amount", "fare_amount")
    charged_trips = trips.filter(col("fare_amount") > 0)
    percentiles = exact_quantiles(
        charged_trips, ["payment_type"], tip_rate, _TIP_PERCENTILES
    )
    return percentiles.withColumnRenamed("value_count", "trip_count")


def _get_pickup_zones(zones: DataFrame) -> DataFrame:
    return zones.select("locationid", "borough", "zone").toDF(
        "pulocationid", "pickupborough", "pickup_zone"
    )
