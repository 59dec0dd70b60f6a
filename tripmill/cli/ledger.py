"""CLI commands for maintaining and reporting on the performance ledger."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.ledger import entries, files, trends
from tripmill.schemas import JOB_KEY
from tripmill.sources.ledger_csv import CsvLedger, read_ledger_file
from tripmill.sources.table import Table

_LEDGER_VIEWS = {
    "trend": trends.usage_trend,
    "matrix": trends.usage_matrix,
    "stability": trends.stability,
    "regressions": trends.regressions,
}
VIEWS = ("series", *_LEDGER_VIEWS)


def log_usage(
    spark: SparkSession, *, ledger: str, task_results: str, batch_usage: str
) -> DataFrame:
    """Append each job's compute usage to the ledger and list the skipped jobs."""
    job_usage_df = entries.resolve_job_usage(
        spark.read.parquet(task_results), spark.read.parquet(batch_usage)
    )
    return entries.log_usage(CsvLedger(spark, ledger), job_usage_df)


def report(spark: SparkSession, *, ledger: str, view: str = "series") -> DataFrame:
    """Report job durations across runs from a ledger directory or a single ledger CSV file."""
    csv_ledger = CsvLedger(spark, ledger)
    if view == "series":
        if csv_ledger.exists:
            series_df = trends.build_duration_series(csv_ledger.read())
        else:
            series_df = trends.file_duration_series(read_ledger_file(spark, ledger))
        return series_df.sort(*JOB_KEY, "point_no")
    if csv_ledger.exists:
        return _LEDGER_VIEWS[view](trends.with_line_numbers(csv_ledger.read()))
    lines_df = files.judged_lines(read_ledger_file(spark, ledger))
    return _LEDGER_VIEWS[view](lines_df.filter("verdict = 'ok'"))


def import_ledgers(
    spark: SparkSession, *, ledger_files: str, table: str, quarantine: str
) -> DataFrame:
    """Parse raw ledger files into typed and quarantine tables, and count lines per verdict."""
    lines_df = files.import_ledger_files(
        spark.read.parquet(ledger_files), table, quarantine
    )
    return lines_df.groupBy("verdict").count()


def merge_usage(spark: SparkSession, *, table: str, batch_usage: str) -> None:
    """Deduplicate retried entries in a typed ledger table and merge in late-arriving usage."""
    entries.refresh_ledger(Table.open(spark, table), spark.read.parquet(batch_usage))
