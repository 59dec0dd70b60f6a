"""Reports on the compute service's autotuning decisions and batch costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    inline,
    isnotnull,
    lit,
    log,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tripmill.functions.amounts import to_thousandths
from tripmill.functions.settings import diff_settings, effective_settings
from tripmill.functions.times import seconds_between
from tripmill.operators.combine import join_null_safe
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.split_window import SplitWindow, running_sum
from tripmill.plans.ledger.entries import (
    MILLI_DCU_SECONDS,
    latest_lines,
    get_lines_with_run_size,
)
from tripmill.schemas import JOB_KEY, JOB_RUN_KEY, RUN_KEY


def compare_cost_by_tuning(lines: DataFrame, daily_runs: DataFrame) -> DataFrame:
    """Compute each job's usage per million input rows with tuning off and on, and their ratio."""
    is_tuned = col("tuned")

    def cost_per_million_rows(condition: Column) -> Column:
        total_seconds = (
            F.sum(when(condition, to_thousandths("duration_seconds"))) / 1000
        )
        total_rows = F.sum(when(condition, col("input_rows").cast("decimal(19, 0)")))
        return 1_000_000 * total_seconds / total_rows

    return (
        get_lines_with_run_size(lines, daily_runs)
        .filter(is_tuned.isNotNull())
        .groupBy(*JOB_KEY)
        .agg(
            count_if(~is_tuned).alias("untuned_batches"),
            count_if(is_tuned).alias("tuned_batches"),
            cost_per_million_rows(~is_tuned).alias("untuned_cost"),
            cost_per_million_rows(is_tuned).alias("tuned_cost"),
        )
        .withColumn("tuned_over_untuned", try_divide("tuned_cost", "untuned_cost"))
    )


def compute_learning_curve(lines: DataFrame, daily_runs: DataFrame) -> DataFrame:
    """Compute cost relative to untuned runs for each job type and ``tuned_run`` number.

    Cost is usage per input row. Each run is compared with the untuned runs of the same job in the
    same deployment, so jobs with no untuned runs are excluded. ``cost_ratio`` and ``spread_factor``
    are the geometric mean and geometric standard deviation of that ratio across deployments.

    All of a job's logged tuned runs are numbered. A run with unknown usage or input size is
    excluded from the comparison but still counts in the numbering.
    """
    is_tuned = col("tuned")
    log_cost = col("log_cost")
    # F.log returns null for null or non-positive values.
    runs = (
        latest_lines(lines)
        .groupBy(*JOB_RUN_KEY)
        .agg(
            avg(log("duration_seconds")).alias("log_usage"),
            F.min("line_no").alias("line_no"),
        )
        .join(daily_runs.filter(is_tuned.isNotNull()), RUN_KEY)
        .withColumn("log_cost", col("log_usage") - log("input_rows"))
        .select(*JOB_KEY, "run_date", "line_no", is_tuned, log_cost)
    )
    # Untuned runs get a null sort key, so they all sort before the tuned runs.
    sort_key = when(is_tuned, struct("run_date", "line_no"))
    numbered_runs = SplitWindow.over(runs, JOB_KEY, sort_key, source=lines).up_to(
        tuned_run=running_sum(when(is_tuned, 1)),
        untuned_runs=running_sum(when(~is_tuned & log_cost.isNotNull(), 1)),
        untuned_log_costs=running_sum(when(~is_tuned, log_cost)),
    )
    log_ratio = log_cost - col("untuned_log_costs") / col("untuned_runs")
    return (
        numbered_runs.filter(is_tuned & log_ratio.isNotNull())
        .groupBy("job_type", "tuned_run")
        .agg(
            count("*").alias("deployment_count"),
            exp(avg(log_ratio)).alias("cost_ratio"),
            exp(stddev_samp(log_ratio)).alias("spread_factor"),
        )
    )


def diff_batch_settings(batch_usage: DataFrame) -> DataFrame:
    """Return each setting changed since the job's previous successful batch, with the usage ratio."""
    usage = col(MILLI_DCU_SECONDS)
    settings = col("settings")
    batches = (
        batch_usage.filter(col("batch_state") == "SUCCEEDED")
        .filter(isnotnull("job_type") & settings.isNotNull())
        .select(
            *JOB_KEY,
            "create_time",
            "batch_id",
            effective_settings(settings).alias("settings"),
            when(usage > 0, usage).alias("usage"),
        )
    )
    window = SplitWindow.over(batches, JOB_KEY, struct("create_time", "batch_id"))
    previous_batch = col("earlier")[0]
    return (
        window.previous("earlier", struct("batch_id", "settings", "usage"))
        .filter(previous_batch["settings"] != settings)
        .select(
            *JOB_KEY,
            "batch_id",
            previous_batch["batch_id"].alias("previous_batch_id"),
            inline(diff_settings(previous_batch["settings"], settings)),
            (col("usage") / previous_batch["usage"]).alias("usage_ratio"),
        )
    )


def aggregate_daily_usage(batch_usage: DataFrame) -> DataFrame:
    """Aggregate usage, wasted share and median wall time by day and job type across deployments."""
    group_keys = ["usage_date", "job_type"]
    batches = batch_usage.withColumn("usage_date", col("create_time").cast("date"))
    state = col("batch_state")
    usage = coalesce(MILLI_DCU_SECONDS, lit(0))
    wasted_usage = when(state.isin("FAILED", "CANCELLED"), usage).otherwise(0)
    totals = batches.groupBy(*group_keys).agg(
        count("*").alias("batch_count"),
        count_distinct("deployment_id").alias("deployment_count"),
        (F.sum(usage) / 1000).alias("dcu_seconds"),
        try_divide(F.sum(wasted_usage), F.sum(usage)).alias("wasted_share"),
    )
    succeeded_batches = batches.filter(
        (state == "SUCCEEDED") & (col("end_time") >= col("create_time"))
    )
    medians = exact_quantiles(
        succeeded_batches,
        group_keys,
        seconds_between("create_time", "end_time"),
        {"median_wall_seconds": 0.5},
    )
    return join_null_safe(totals, medians.drop("value_count"), group_keys, "left")
