"""Data profiling: column statistics, volume per run, key skew and drift between files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    grouping,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    lower,
    median,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from tripmill.operators.combine import union_all
from tripmill.operators.split_window import SplitWindow, running_sum
from tripmill.plans.table.schedule import DEFAULT_SCHEDULE, Schedule
from tripmill.plans.table.trip_table import aggregate_by_month
from tripmill.session import checkpointed

JOB_KEYS = ("pulocationid", "payment_type")
DRIFT_MEASURES = ("fare_amount", "tip_amount", "total_amount", "trip_distance")


def profile_columns(trips: DataFrame) -> DataFrame:
    """Compute null, negative and exact distinct counts and the range per file and numeric column."""
    numeric_columns = [
        field.name for field in trips.schema if isinstance(field.dataType, NumericType)
    ]
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        _value_counts(trips, numeric_columns)
        .groupBy("file_month", lower("column_name").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value < 0).alias("negative_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def compute_volume_per_run(
    trips: DataFrame, run_count: int, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return the table's row and month counts after each run, and the change in row count."""
    monthly_counts = aggregate_by_month(
        trips, ["file_month"], count("*").alias("count")
    )
    snapshots = []
    previous_count = lit(None).cast("bigint")
    for run_number in range(1, run_count + 1):
        in_table = schedule.holds(run_number)
        row_count = coalesce(F.sum(when(in_table, col("count"))), lit(0))
        month_count = size(collect_set(when(in_table, col("month")))).cast("bigint")
        delta = row_count - previous_count
        snapshot = struct(
            lit(run_number).alias("run_number"),
            row_count.alias("trip_count"),
            month_count.alias("month_count"),
            delta.alias("delta"),
            try_divide(100 * delta, previous_count).alias("pct_delta"),
        )
        snapshots.append(snapshot)
        previous_count = row_count
    return monthly_counts.agg(array(*snapshots).alias("states")).select(
        inline("states")
    )


def profile_key_skew(trips: DataFrame, keys: Sequence[str] = JOB_KEYS) -> DataFrame:
    """Measure skew for each key and for the composite key, per file and overall.

    The median is exact. Its aggregation buffer stores only distinct row counts, and n rows can
    produce at most sqrt(2n) of those.
    """
    key_sets = list(dict.fromkeys([*((key,) for key in keys), tuple(keys)]))
    grouping_sets = [
        [*scope, *key_set] for scope in ([], ["file_month"]) for key_set in key_sets
    ]
    scope_name = when(grouping("file_month") == 0, col("file_month")).otherwise("all")
    key_name = concat_ws(",", *[when(grouping(key) == 0, key) for key in keys])
    return (
        trips.groupBy("file_month", *keys)
        .count()
        .groupingSets(grouping_sets, "file_month", *keys)
        .agg(
            scope_name.alias("scope_name"),
            key_name.alias("key_name"),
            F.sum("count").alias("n"),
        )
        .groupBy("scope_name", "key_name")
        .agg(
            count("*").alias("distinct_keys"),
            F.sum("n").alias("row_count"),
            F.max("n").alias("max_rows"),
            median("n").alias("median_rows"),
        )
        .withColumn("max_over_median", col("max_rows") / col("median_rows"))
        .withColumn("top_share", col("max_rows") / col("row_count"))
    )


def compute_drift_between_files(
    trips: DataFrame,
    keys: Sequence[str] = JOB_KEYS,
    measures: Sequence[str] = DRIFT_MEASURES,
) -> DataFrame:
    """Compute each column's exact distribution drift from the previous file, on a 0 to 1 scale.

    ``keys`` use the total variation distance, treating null as a value. ``measures`` use the
    Kolmogorov-Smirnov distance of the non-null values, which is null if either file has none.
    """
    is_key = col("column_name").isin(*keys)
    is_counted = is_key | isnotnull("value")
    counts = checkpointed(
        _value_counts(trips, [*keys, *measures]).withColumn(
            "count", when(is_counted, col("count")).otherwise(0)
        )
    )

    # At most one row per calendar month and column, which keeps the window and broadcast small.
    file_window = Window.partitionBy("column_name").orderBy("file_month")
    file_pairs = (
        counts.groupBy("file_month", "column_name")
        .agg(F.sum("count").alias("size"))
        .withColumn("previous_file", lag("file_month").over(file_window))
        .withColumn("previous_size", lag("size").over(file_window))
        .filter(col("previous_file").isNotNull())
        .withColumn("side", explode(array("file_month", "previous_file")))
    )
    pair_key = ["file_month", "previous_file", "column_name"]
    is_current = col("side") == col("file_month")
    paired_counts = checkpointed(
        counts.withColumnRenamed("file_month", "side")
        .join(broadcast(file_pairs), ["side", "column_name"])
        .groupBy(
            *pair_key, "size", "previous_size", struct("value", "whole").alias("value")
        )
        .agg(
            F.sum(when(is_current, col("count")).otherwise(0)).alias("now"),
            F.sum(when(is_current, 0).otherwise(col("count"))).alias("then"),
        )
    )
    cumulative_counts = SplitWindow.over(paired_counts, pair_key, col("value")).up_to(
        up_to_now=running_sum(col("now")), up_to_then=running_sum(col("then"))
    )

    def share_diff(current_col: str, previous_col: str) -> Column:
        return F.abs(
            try_divide(current_col, "size") - try_divide(previous_col, "previous_size")
        )

    total_variation = least(F.sum(share_diff("now", "then")) / 2, lit(1.0))
    drift = when(is_key, total_variation).otherwise(
        F.max(share_diff("up_to_now", "up_to_then"))
    )
    return cumulative_counts.groupBy(*pair_key).agg(drift.alias("drift"))


def _value_counts(trips: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per file, column and ``value``, which is returned as a double.

    Integer columns are grouped as integers and also returned in ``whole``, so large values stay
    distinct despite the precision lost in the cast to double.
    """
    schema = trips.select(*columns).schema
    integer_columns = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    other_columns = [name for name in schema.names if name not in integer_columns]

    def count_values(
        names: list[str], data_type: str, integer_value: Column
    ) -> DataFrame:
        # Group by column position, which is faster to hash than the column name.
        values = array(*[col(name).cast(data_type) for name in names])
        return (
            trips.select("file_month", posexplode(values).alias("place", "value"))
            .groupBy("file_month", "place", "value")
            .count()
            .select(
                "file_month",
                get(lit(names), "place").alias("column_name"),
                col("value").cast("double"),
                integer_value.alias("whole"),
                "count",
            )
        )

    type_groups = [
        (integer_columns, "bigint", col("value")),
        (other_columns, "double", lit(0)),
    ]
    return union_all(
        count_values(names, *type_args) for names, *type_args in type_groups if names
    )
