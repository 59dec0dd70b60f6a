"""Compare the failure rates and costs of job setting values across all deployments.

These are observational associations, not the results of controlled experiments: the service
chooses each value based on the job's size and history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    lower,
    rpad,
    struct,
    when,
)

from tripmill.functions.settings import get_setting_value, effective_settings
from tripmill.plans.ledger.entries import MILLI_DCU_SECONDS, get_job_attempts
from tripmill.schemas import RUN_KEY


def count_failures_by_setting(batch_usage: DataFrame) -> DataFrame:
    """Count failed batches and sum their wasted usage per job type, setting and value.

    ``memory_failures`` counts the failures whose error message reports running out of memory.
    """
    is_failed = col("batch_state") == "FAILED"
    is_out_of_memory = is_failed & lower("state_message").contains("out of memory")
    batches = _filter_finished_batches(batch_usage).select(
        "job_type",
        "settings",
        is_failed.alias("failed"),
        is_out_of_memory.alias("out_of_memory"),
        when(is_failed, _usage_millis()).otherwise(0).alias("lost_millis"),
    )
    return (
        _explode_settings(batches)
        .groupBy("job_type", "setting", "chosen")
        .agg(
            count("*").alias("batch_count"),
            count_if("failed").alias("failures"),
            count_if("out_of_memory").alias("memory_failures"),
            (count_if("failed") / count("*")).alias("failure_rate"),
            (F.sum("lost_millis") / 1000).alias("lost_seconds"),
        )
    )


def find_cheapest_setting_values(
    task_results: DataFrame,
    batch_usage: DataFrame,
    daily_runs: DataFrame,
    min_successes: int = 5,
) -> DataFrame:
    """Return the lowest-cost value per job type, table size bucket and setting.

    Sizes are bucketed by power of ten, with ``min_input_rows`` as the lower bound. A value's
    ``cost`` is the usage of all its attempts, including failures, per million input rows of the
    successful ones; it is null if none succeeded. A value with fewer than ``min_successes`` is
    chosen only if all ``candidates`` are below that threshold, and is flagged as ``thin_evidence``.
    ``saving`` is the fractional reduction relative to the pooled cost of all candidates.
    """
    batches = _filter_finished_batches(batch_usage).select(
        "batch_id",
        "settings",
        (col("batch_state") == "SUCCEEDED").alias("succeeded"),
        _usage_millis().alias("millis"),
    )
    run_sizes = daily_runs.filter(col("input_rows") > 0).select(*RUN_KEY, "input_rows")
    num_digits = length(col("input_rows").cast("string"))
    attempts = (
        get_job_attempts(task_results)
        .distinct()
        .join(run_sizes, RUN_KEY)
        .join(batches.filter(col("millis") > 0), "batch_id")
        .withColumn("min_input_rows", rpad(lit("1"), num_digits, "0").cast("bigint"))
    )

    def cost_per_million_rows(millis: Column, row_count: Column) -> Column:
        return 1000 * millis.cast("double") / row_count.cast("double")

    group_keys = ("job_type", "min_input_rows", "setting")
    processed_rows = when(col("succeeded"), col("input_rows").cast("decimal(19, 0)"))
    candidates = (
        _explode_settings(attempts)
        .groupBy(*group_keys, "chosen")
        .agg(
            count_if("succeeded").alias("successes"),
            F.sum("millis").alias("millis"),
            F.sum(processed_rows).alias("rows"),
        )
        .withColumn("thin_evidence", col("successes") < min_successes)
        .withColumn("cost", cost_per_million_rows(col("millis"), col("rows")))
    )
    best = F.min(struct("thin_evidence", isnull("cost"), "cost", "chosen", "successes"))
    return candidates.groupBy(*group_keys).agg(
        best["chosen"].alias("chosen"),
        best["successes"].alias("successes"),
        best["cost"].alias("cost"),
        count("*").alias("candidates"),
        (
            1 - best["cost"] / cost_per_million_rows(F.sum("millis"), F.sum("rows"))
        ).alias("saving"),
        best["thin_evidence"].alias("thin_evidence"),
    )


def _filter_finished_batches(batch_usage: DataFrame) -> DataFrame:
    """Keep succeeded and failed batches; cancelled or running ones have no outcome to evaluate."""
    return batch_usage.filter(col("batch_state").isin("SUCCEEDED", "FAILED"))


def _usage_millis() -> Column:
    return coalesce(MILLI_DCU_SECONDS, lit(0))


def _explode_settings(batches: DataFrame) -> DataFrame:
    """Return one row per batch and ``setting``, with the setting's value in ``chosen``."""
    return (
        batches.withColumn("settings", effective_settings(col("settings")))
        .withColumn("setting", explode(array_distinct("settings.setting")))
        .withColumn("chosen", get_setting_value(col("settings"), col("setting")))
    )
