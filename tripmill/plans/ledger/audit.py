"""Reconciliation of the ledger against the scheduler's runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tripmill.schemas import JOB_RUN_KEY, JOB_TYPES


def find_ledger_discrepancies(lines: DataFrame, daily_runs: DataFrame) -> DataFrame:
    """Find deviations from exactly one ledger line per daily job of each successful run.

    ``finding`` is ``missing``, ``several``, or ``unexpected`` for lines of any other run or job.
    """
    expected_jobs = daily_runs.filter(col("run_state") == "success").select(
        "deployment_id",
        "run_id",
        explode(lit(list(JOB_TYPES))).alias("job_type"),
        lit(True).alias("expected"),
    )
    logged_counts = lines.groupBy(*JOB_RUN_KEY).agg(
        count("*").alias("line_count"), count_distinct("batch_id").alias("batch_count")
    )
    finding = (
        when(isnull("expected"), "unexpected")
        .when(col("line_count") == 0, "missing")
        .when(col("line_count") > 1, "several")
    )
    return (
        expected_jobs.join(logged_counts, JOB_RUN_KEY, "full")
        .fillna(0, ["line_count", "batch_count"])
        .select(*JOB_RUN_KEY, finding.alias("finding"), "line_count", "batch_count")
        .filter(isnotnull("finding"))
    )
