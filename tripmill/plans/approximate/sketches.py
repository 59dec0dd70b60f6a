"""Quantiles, distinct counts and frequent routes from fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from tripmill.operators.combine import with_label_columns
from tripmill.plans.table.schedule import DEFAULT_SCHEDULE, Schedule
from tripmill.plans.table.trip_table import aggregate_by_month
from tripmill.schemas import PICKUP
from tripmill.sources.raw_files import FileReader
from tripmill.sources.table import Table

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_FARE_QUANTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}

# 2**14 buckets give a 16 kB HyperLogLog sketch with a standard error of 0.8%.
_SKETCH_BITS = 14
_DISTINCT_PAIRS = {
    "distinct_routes": ("pulocationid", "dolocationid"),
    "distinct_zone_times": ("pulocationid", PICKUP),
}

# Pre-merge route sketches in this many groups, so no single task merges all of a file's sketches.
_MERGE_GROUPS = 256


def estimate_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate median and tail fares per pickup zone, as actual fares within 0.05% rank error."""
    probabilities = list(_FARE_QUANTILES.values())
    quantiles = percentile_approx("fare_amount", probabilities, _QUANTILE_ACCURACY)
    return (
        trips.filter(isnotnull("fare_amount"))
        .groupBy("pulocationid")
        .agg(
            count("*").alias("fare_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_FARE_QUANTILES)
            ],
        )
    )


def store_sketches(
    sketch_table: Table, read_file: FileReader, *file_months: str
) -> Table:
    """Idempotently append a row count and distinct-count sketches per file and pickup month.

    Sketches do not support deletes. Storing one per file and month lets queries exclude a deleted
    month.
    """

    def build_pair_sketch(first_col: str, second_col: str) -> Column:
        pair_hash = when(
            isnotnull(first_col) & isnotnull(second_col),
            xxhash64(first_col, second_col),
        )
        return hll_sketch_agg(pair_hash, _SKETCH_BITS)

    sketch_cols = [
        build_pair_sketch(*pair).alias(name) for name, pair in _DISTINCT_PAIRS.items()
    ]

    def summarize_file(file_month: str) -> DataFrame:
        monthly_df = aggregate_by_month(
            read_file(file_month), [], count("*").alias("trip_count"), *sketch_cols
        )
        # Rename "month" so the table is not partitioned by it, which would create single-row files.
        return with_label_columns(monthly_df, file_month=file_month).withColumnRenamed(
            "month", "pickup_month"
        )

    return sketch_table.append_once(
        {month: summarize_file(month) for month in file_months}
    )


def estimate_distinct_per_run(
    sketch_table: Table,
    run_numbers: Sequence[int],
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Return the row count and estimated distinct pairs after each run, using only the sketches."""

    def build_run_stats(run_number: int) -> Column:
        is_in_snapshot = schedule.holds(run_number)

        def snapshot_col(name: str) -> Column:
            return when(is_in_snapshot, col(name))

        return struct(
            lit(run_number).alias("run_number"),
            coalesce(F.sum(snapshot_col("trip_count")), lit(0)).alias("trip_count"),
            *[
                hll_sketch_estimate(hll_union_agg(snapshot_col(name))).alias(name)
                for name in _DISTINCT_PAIRS
            ],
        )

    sketches_df = sketch_table.read().withColumnRenamed("pickup_month", "month")
    return sketches_df.agg(
        array(*map(build_run_stats, run_numbers)).alias("states")
    ).select(inline("states"))


def find_hot_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the heavy-hitter routes in each file.

    Returns every route with at least ``min_share`` of the file's trips that have both zones, and
    none below half that share. Counts come from frequent-items sketches, which overestimate by
    less than 3 / (items tracked) of the file's trips. The sketches are sized to keep this error
    under a quarter of ``min_share``.
    """
    max_routes = math.ceil(2 / min_share)
    max_items_tracked = lit(6 * max_routes)
    route = concat_ws(" ", "pulocationid", "dolocationid")
    partial_sketches = (
        trips.filter(isnotnull("pulocationid") & isnotnull("dolocationid"))
        .select("file_month", route.alias("route"))
        .groupBy(
            "file_month", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .agg(
            count("*").alias("trips"),
            call_function("approx_top_k_accumulate", "route", max_items_tracked).alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("file_month").agg(
        F.sum("trips").alias("file_trips"),
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
    )
    estimates = call_function("approx_top_k_estimate", "sketch", lit(max_routes))
    zone_ids = split("item", " ").cast("array<bigint>")
    return (
        merged_sketches.select("file_month", "file_trips", inline(estimates))
        .filter(col("count") >= 0.75 * min_share * col("file_trips"))
        .select(
            "file_month",
            zone_ids[0].alias("pulocationid"),
            zone_ids[1].alias("dolocationid"),
            "file_trips",
            col("count").alias("estimated_trips"),
        )
    )
