"""End-to-end entry points for the ledger jobs on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.ledger import entries, files, trends, tuning
from tripmill.plans.ledger.audit import find_ledger_discrepancies
from tripmill.plans.workspace import Workspace
from tripmill.sources.frames import read_dataset


def log_run_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each job's batch, log its usage twice to simulate a retry, and return the CSV ledger.

    This ledger is the source for all cost reports. Returns one row per deployment, run and job
    whose latest attempt references a known batch.
    """
    workspace = Workspace(spark, data_dir)
    job_usage = entries.resolve_job_usage(
        workspace.read("task_results"), workspace.read("batch_usage")
    )
    for _attempt in range(2):
        entries.log_usage(workspace.ledger, job_usage)
    return workspace.ledger.read()


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each job's duration series across runs from the raw ledger files, for plotting.

    Shows whether a job is getting cheaper. Returns one row per logged line of a daily job.
    """
    ledger_files = read_dataset(spark, data_dir, "log_files")
    files.report_missing_files(ledger_files)
    return trends.file_duration_series(ledger_files)


def import_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import raw ledger files into a typed table and a quarantine table.

    This makes the ledgers of retired deployments available to the other reports while keeping
    malformed lines for inspection. Returns every line with its ``verdict``.
    """
    workspace = Workspace(spark, data_dir)
    return files.import_ledger_files(
        workspace.read("log_files"),
        workspace.path("lines"),
        workspace.path("quarantine"),
    )


def merge_late_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored ledger and merge in late-arriving usage.

    A run is often logged before the service has computed its usage, which leaves a misleading 0.
    Returns one row per run, job and batch.
    """
    workspace = Workspace(spark, data_dir)
    ledger = entries.append_ledger_lines(
        workspace.table("lines"), workspace.read("performance_log")
    )
    return entries.read_merged_lines(
        entries.refresh_ledger(ledger, workspace.read("batch_usage"))
    )


def job_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's usage per run with its first run and its previous run.

    Runs are ordered by id, since lines can be logged out of order. Returns one row per deployment,
    job and run.
    """
    return trends.usage_trend(read_dataset(spark, data_dir, "performance_log"))


def job_trend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the usage of the four daily jobs into one row per run.

    An increase in all four suggests a data change; an increase in one points to that job.
    """
    return trends.usage_matrix(read_dataset(spark, data_dir, "performance_log"))


def job_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost and variability of each job's later runs against its first run.

    Autotuning is expected to make later runs cheaper and more stable. Returns one row per
    deployment and job; unreported usage is excluded.
    """
    return trends.stability(read_dataset(spark, data_dir, "performance_log"))


def usage_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that used more than twice the median of the same job's previous five batches.

    The rolling median tracks gradual growth and is robust to a single spike, so the results are
    suitable for alerting.
    """
    return trends.regressions(read_dataset(spark, data_dir, "performance_log"))


def audit_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that were never logged, logged more than once, or logged without a successful run.

    Ledger totals depend on complete coverage. Returns one row per run and job with a discrepancy.
    """
    lines = read_dataset(spark, data_dir, "performance_log")
    return find_ledger_discrepancies(lines, read_dataset(spark, data_dir, "daily_runs"))


def tuning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's usage per million input rows with tuning off and on.

    Normalizing by row count keeps table growth from masking savings. Returns one row per
    deployment and job.
    """
    lines = read_dataset(spark, data_dir, "performance_log")
    return tuning.compare_cost_by_tuning(
        lines, read_dataset(spark, data_dir, "daily_runs")
    )


def tuning_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's cost over successive tuned runs, relative to its own untuned runs.

    Indicates how many runs a new deployment needs before tuning can be evaluated. Returns one row
    per job type and tuned run number.
    """
    lines = read_dataset(spark, data_dir, "performance_log")
    return tuning.compute_learning_curve(
        lines, read_dataset(spark, data_dir, "daily_runs")
    )


def setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the settings that changed between a job's consecutive batches, with the usage ratio.

    Serves as an audit trail of tuning decisions. Returns one row per batch and changed setting.
    """
    return tuning.diff_batch_settings(read_dataset(spark, data_dir, "batch_usage"))


def daily_usage_and_wall_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compute usage, the share lost to failed attempts, and wall time per day and job.

    Ledger durations measure cost, so use this report for actual elapsed time.
    """
    return tuning.aggregate_daily_usage(read_dataset(spark, data_dir, "batch_usage"))
