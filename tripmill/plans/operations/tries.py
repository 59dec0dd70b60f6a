"""Measure the cost of job retries and identify the jobs that delay a run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    max_by,
    size,
    sort_array,
    try_divide,
)

from tripmill.functions.times import MICROS_PER_SECOND, micros_between
from tripmill.operators.combine import left_join_salting_nulls
from tripmill.plans.ledger.entries import (
    MILLI_DCU_SECONDS,
    get_job_attempts,
    get_latest_attempts,
)
from tripmill.schemas import JOB_KEY, JOB_RUN_KEY, JOB_TYPES, RUN_KEY


def compute_retry_cost(task_results: DataFrame, batch_usage: DataFrame) -> DataFrame:
    """Sum usage per deployment and job, split into each run's latest and earlier attempts.

    The ledger records only the latest attempts, so ``unlogged_share`` is the fraction of the cost
    missing from it. An attempt with an unknown batch or unknown usage counts as 0.
    """
    usage = batch_usage.select("batch_id", col(MILLI_DCU_SECONDS).alias("millis"))
    usage_per_run = (
        left_join_salting_nulls(
            get_job_attempts(task_results).distinct(), usage, "batch_id"
        )
        .fillna({"millis": 0})
        .groupBy(*JOB_RUN_KEY)
        .agg(
            count("*").alias("tries"),
            F.sum("millis").alias("all_millis"),
            max_by("millis", "try_number").alias("last_millis"),
        )
    )
    unlogged_millis = F.sum("all_millis") - F.sum("last_millis")
    return usage_per_run.groupBy(*JOB_KEY).agg(
        count("*").alias("run_count"),
        count_if(col("tries") > 1).alias("retried_runs"),
        F.sum("tries").alias("try_count"),
        (F.sum("last_millis") / 1000).alias("last_try_seconds"),
        (unlogged_millis / 1000).alias("earlier_try_seconds"),
        try_divide(unlogged_millis, F.sum("all_millis")).alias("unlogged_share"),
    )


def find_bottleneck_jobs(task_results: DataFrame, batch_usage: DataFrame) -> DataFrame:
    """Return, per deployment and job, how often it finished last and the total delay it caused.

    Jobs run in parallel, so only speeding up the last one shortens a run, and by at most the time
    since the second-to-last finished. A run is included only if the latest attempts of all four
    jobs succeeded. Jobs that tie for last cause no delay.
    """
    succeeded = batch_usage.filter(
        (col("batch_state") == "SUCCEEDED") & isnotnull("end_time")
    )
    # Each run has one row per daily job here, so a window partition has at most four rows.
    run_window = Window.partitionBy(*RUN_KEY)
    end_times = col("ends")
    jobs = (
        get_latest_attempts(task_results)
        .join(succeeded.select("batch_id", "end_time"), "batch_id")
        .withColumn(
            "ends", sort_array(collect_list("end_time").over(run_window), asc=False)
        )
        .filter(size(end_times) == len(JOB_TYPES))
    )
    delay_micros = greatest(micros_between(end_times[1], col("end_time")), lit(0))
    return jobs.groupBy(*JOB_KEY).agg(
        count("*").alias("run_count"),
        count_if(delay_micros > 0).alias("runs_held_up"),
        (F.sum(delay_micros) / MICROS_PER_SECOND).alias("seconds_held_up"),
    )
