"""Build ledger entries from scheduler task results and compute service usage records."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_substr,
    struct,
    substr,
    when,
    xxhash64,
)

from tripmill.functions.parsing import extract_json_string, last_path_segment
from tripmill.operators.combine import (
    broadcast_if_small,
    left_join_salting_nulls,
    union_all,
)
from tripmill.schemas import JOB_RUN_KEY, JOB_TYPES, RUN_KEY
from tripmill.session import checkpointed
from tripmill.sources.ledger_csv import CsvLedger
from tripmill.sources.table import Table

log = logging.getLogger(__name__)

# A job's scheduler task id is this prefix followed by the job type.
TASK_PREFIX = "run_spark_"

MILLI_DCU_SECONDS = "runtime_info.approximate_usage.milli_dcu_seconds"
DCU_HOURS = "runtime_info.usage_metrics.total_dcu_hours"

ENTRY_KEY = [*JOB_RUN_KEY, "batch_id"]
USAGE_METRICS = ("duration_seconds", "total_dcu_hours")

_MERGED_MARKER = "merged"


def get_job_attempts(task_results: DataFrame) -> DataFrame:
    """Return each daily job attempt with its ``batch_id``, or null if it returned no batch name."""
    job_task_ids = [TASK_PREFIX + job_type for job_type in JOB_TYPES]
    return task_results.filter(col("task_id").isin(job_task_ids)).select(
        *RUN_KEY,
        substr("task_id", lit(len(TASK_PREFIX) + 1)).alias("job_type"),
        "try_number",
        last_path_segment(extract_json_string(col("return_value"), "name")).alias(
            "batch_id"
        ),
    )


def get_latest_attempts(task_results: DataFrame) -> DataFrame:
    """Return the latest attempt's ``batch_id`` per run and job, with no fallback to earlier ones."""
    latest_batch_id = max_by("batch_id", "try_number")
    return (
        get_job_attempts(task_results)
        .groupBy(*JOB_RUN_KEY)
        .agg(latest_batch_id.alias("batch_id"))
    )


def get_batch_metrics(batch_usage: DataFrame) -> DataFrame:
    """Return each batch's state and usage metrics. Metrics not yet reported default to 0."""
    return batch_usage.select(
        "batch_id",
        "batch_state",
        coalesce(col(MILLI_DCU_SECONDS) / 1000, lit(0.0)).alias("duration_seconds"),
        coalesce(DCU_HOURS, lit(0.0)).alias("total_dcu_hours"),
    )


def resolve_job_usage(task_results: DataFrame, batch_usage: DataFrame) -> DataFrame:
    """Return the latest attempt's usage per run and job, or a ``skip_reason`` if there is none.

    The result is checkpointed because it is used both to append to the ledger and to find skipped
    jobs.
    """
    skip_reason = when(isnull("batch_id"), "no_batch_name").when(
        isnull("duration_seconds"), "unknown_batch"
    )
    batch_metrics = get_batch_metrics(batch_usage)
    job_usage = left_join_salting_nulls(
        get_latest_attempts(task_results), batch_metrics, "batch_id"
    )
    return checkpointed(
        job_usage.select(*ENTRY_KEY, *USAGE_METRICS, skip_reason.alias("skip_reason"))
    )


def log_usage(ledger: CsvLedger, job_usage: DataFrame) -> DataFrame:
    """Idempotently append resolved ``job_usage`` to the ledger and return the skipped jobs."""
    ledger.append(job_usage.filter(isnull("skip_reason")))
    skipped_jobs = job_usage.filter(isnotnull("skip_reason")).drop(*USAGE_METRICS)
    for reason, count in skipped_jobs.groupBy("skip_reason").count().collect():
        log.warning("%d jobs were not logged: %s.", count, reason)
    return skipped_jobs


def latest_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate to the latest line per run, job and batch, since retries log a batch again."""
    return lines.groupBy(*ENTRY_KEY).agg(
        F.max("line_no").alias("line_no"),
        *[max_by(metric, "line_no").alias(metric) for metric in USAGE_METRICS],
    )


def get_reported_lines(lines: DataFrame) -> DataFrame:
    """Return the latest lines that have reported usage, i.e. ``duration_seconds`` above 0."""
    return latest_lines(lines).filter(col("duration_seconds") > 0)


def get_lines_with_run_size(lines: DataFrame, daily_runs: DataFrame) -> DataFrame:
    """Join reported lines to runs of known size, adding ``run_date``, ``input_rows`` and ``tuned``."""
    runs = daily_runs.select(*RUN_KEY, "run_date", "input_rows", "tuned")
    return get_reported_lines(lines).join(runs.filter(col("input_rows") > 0), RUN_KEY)


def with_late_usage(lines: DataFrame, batch_usage: DataFrame) -> DataFrame:
    """Return the latest lines, updating each metric for which the service reports a value above 0."""

    def get_reported_value(metric: str) -> Column:
        return when(col(f"service.{metric}") > 0, col(f"service.{metric}"))

    service_metrics = get_batch_metrics(batch_usage).select(
        "batch_id", struct(*USAGE_METRICS).alias("service")
    )
    return (
        latest_lines(lines)
        .join(service_metrics, "batch_id", "left")
        .select(
            *ENTRY_KEY,
            "line_no",
            *[
                coalesce(get_reported_value(metric), metric).alias(metric)
                for metric in USAGE_METRICS
            ],
            coalesce(*map(get_reported_value, USAGE_METRICS))
            .isNotNull()
            .alias("refreshed"),
        )
    )


def append_ledger_lines(ledger: Table, lines: DataFrame) -> Table:
    """Append lines to a ledger table, partitioned by the month extracted from the run id."""
    return ledger.commit(_with_run_month(lines))


def refresh_ledger(ledger: Table, batch_usage: DataFrame) -> Table:
    """Apply ``with_late_usage`` to a stored ledger in one commit; read it with ``read_merged_lines``.

    Only entries with duplicate lines or a reported batch are shuffled, and only the folders that
    contain them are rewritten. Duplicate detection is limited to months with new data since the
    last merge.
    """
    entry_hash = xxhash64(*ENTRY_KEY).alias("entry")
    last_merge_version = ledger.marks.get(_MERGED_MARKER, 0)
    merged_folders = (
        ledger.at(last_merge_version).folders
        if last_merge_version >= ledger.oldest_version
        else frozenset()
    )
    changed_month_folders = ledger.folders_of(
        {folder.month for folder in ledger.folders - merged_folders}
    )
    duplicate_keys = (
        ledger.read(changed_month_folders)
        .groupBy(entry_hash)
        .count()
        .filter(col("count") > 1)
        .select("entry")
    )
    reported_batches = (
        get_batch_metrics(batch_usage)
        .filter(greatest(*USAGE_METRICS) > 0)
        .select("batch_id")
    )
    matched_lines = ledger.read().join(
        broadcast_if_small(reported_batches), "batch_id", "left_semi"
    )
    affected_keys = broadcast_if_small(
        duplicate_keys.union(matched_lines.select(entry_hash))
    )

    def filter_by_affected_keys(lines: DataFrame, how: str = "left_semi") -> DataFrame:
        return (
            lines.select("*", entry_hash)
            .join(affected_keys, "entry", how)
            .drop("entry")
        )

    stale_folders = ledger.folders_holding(filter_by_affected_keys)
    existing_lines = ledger.read(stale_folders)
    merged_lines = with_late_usage(filter_by_affected_keys(existing_lines), batch_usage)
    output_df = _with_run_month(
        union_all([filter_by_affected_keys(existing_lines, "left_anti"), merged_lines])
    )
    output_df = output_df.select(*ledger.schema.names, "refreshed")
    return ledger.marking(_MERGED_MARKER).commit(
        output_df, replacing=stale_folders, annotations=["refreshed"]
    )


def read_merged_lines(ledger: Table) -> DataFrame:
    """Read a ledger version written by ``refresh_ledger``, with each line's ``refreshed`` flag."""
    lines = ledger.read_annotated().fillna({"refreshed": False})
    return lines.select(*ENTRY_KEY, "line_no", *USAGE_METRICS, "refreshed")


def _with_run_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", regexp_substr("run_id", lit("[0-9]{4}-[0-9]{2}")))
