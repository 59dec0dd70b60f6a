"""Run the operations reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.operations import choices, runs, tries
from tripmill.plans.operations.capacity import compute_daily_peak_concurrency
from tripmill.sources.frames import read_dataset


def retry_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's usage from earlier attempts, which the ledger does not record.

    A job that fails late and is retried can look cheap in the ledger while still driving up costs.
    Returns one row per deployment and job.
    """
    task_results = read_dataset(spark, data_dir, "task_results")
    return tries.compute_retry_cost(
        task_results, read_dataset(spark, data_dir, "batch_usage")
    )


def run_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the four jobs is the bottleneck in each deployment's runs, and the delay.

    Identifies the job to optimize first. Returns one row per deployment and job.
    """
    task_results = read_dataset(spark, data_dir, "task_results")
    return tries.find_bottleneck_jobs(
        task_results, read_dataset(spark, data_dir, "batch_usage")
    )


def failure_rate_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure rates and out-of-memory counts per job type, setting and value.

    Failures can cancel out the compute that a setting value saves.
    """
    return choices.count_failures_by_setting(
        read_dataset(spark, data_dir, "batch_usage")
    )


def recommend_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each setting's lowest-cost value per job and table size, including failure costs.

    Provides initial settings for a new deployment based on the history of all others.
    """
    tables = ("task_results", "batch_usage", "daily_runs")
    return choices.find_cheapest_setting_values(
        *(read_dataset(spark, data_dir, name) for name in tables)
    )


def peak_concurrent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of concurrent batches across all deployments.

    Most runs start at midnight, so quotas must allow for far more than the average concurrency.
    """
    return compute_daily_peak_concurrency(read_dataset(spark, data_dir, "batch_usage"))


def missed_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a deployment had no successful run, for backfilling.

    The scheduler does not catch up on missed runs, and a missed run may have been due to modify
    the table.
    """
    return runs.find_run_gaps(read_dataset(spark, data_dir, "daily_runs"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that started before an earlier run of the same deployment had ended.

    Tables and ledgers assume a single writer, so check these runs first after a write
    conflict.
    """
    return runs.find_overlapping_runs(read_dataset(spark, data_dir, "daily_runs"))
