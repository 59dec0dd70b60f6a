"""Detect gaps and overlaps in scheduled runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    lead,
    least,
    struct,
    try_to_date,
    when,
)

from tripmill.functions.times import MICROS_PER_SECOND, micros_between
from tripmill.operators.split_window import SplitWindow, highest
from tripmill.schemas import RUN_KEY


def find_run_gaps(daily_runs: DataFrame) -> DataFrame:
    """Return date ranges with no successful run between each deployment's first and last run.

    ``attempted_days`` counts the ``missed_days`` with failed or unfinished runs; no run was started
    on the rest. A gap is ``ongoing`` if no successful run follows it. The window has one row per
    date, regardless of how many runs a deployment has.
    """
    day, succeeded = col("day"), col("succeeded")
    day_window = Window.partitionBy("deployment_id").orderBy("day")
    # Each row covers its own date (unless it succeeded) and all dates before the next row.
    first_missed = F.min(when(succeeded, date_add(day, 1)).otherwise(day))
    last_missed = F.max(coalesce(date_sub("next_day", 1), day))
    return (
        daily_runs.groupBy(
            "deployment_id", try_to_date("run_date", "yyyyMMdd").alias("day")
        )
        .agg(bool_or(col("run_state") == "success").alias("succeeded"))
        .filter(day.isNotNull())
        .withColumn("successes", count_if(succeeded).over(day_window))
        .withColumn("next_day", lead(day).over(day_window))
        .groupBy("deployment_id", "successes")
        .agg(
            first_missed.alias("first_missed"),
            last_missed.alias("last_missed"),
            (datediff(last_missed, first_missed) + 1).alias("missed_days"),
            count_if(~succeeded).cast("int").alias("attempted_days"),
            bool_or(isnull("next_day")).alias("ongoing"),
        )
        .filter(col("missed_days") > 0)
        .drop("successes")
    )


def find_overlapping_runs(daily_runs: DataFrame) -> DataFrame:
    """Return runs that started while an earlier run of the same deployment was still active.

    Overlapping runs race to write the same table and ledger. A run with no end time is treated as
    active. ``overlapped_run_id`` is the earlier run that ends last, found with a running maximum
    to avoid a self-join. ``overlap_seconds`` is null if neither run has ended.
    """
    start = col("started_at")
    end = col("ended_at")
    latest = col("latest")
    started_runs = daily_runs.filter(start.isNotNull()).select(*RUN_KEY, start, end)
    overlap = micros_between(start, least(end, latest["ended_at"])) / MICROS_PER_SECOND
    return (
        SplitWindow.over(started_runs, ["deployment_id"], struct(start, "run_id"))
        .preceding(latest=highest(struct(end.isNull().alias("is_open"), end, "run_id")))
        .filter(latest["is_open"] | (latest["ended_at"] > start))
        .select(
            *RUN_KEY,
            start,
            latest["run_id"].alias("overlapped_run_id"),
            when(end < start, 0.0).otherwise(overlap).alias("overlap_seconds"),
        )
    )
