"""Job usage trends across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    max_by,
    min_by,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tripmill.functions.amounts import to_thousandths
from tripmill.functions.parsing import run_sort_key, trailing_number
from tripmill.operators.split_window import SplitWindow, highest, lowest
from tripmill.plans.ledger.entries import latest_lines, get_reported_lines
from tripmill.plans.ledger.files import parse_ledger_lines
from tripmill.schemas import JOB_KEY, JOB_TYPES, RUN_KEY

_POINT_COLUMNS = (*JOB_KEY, "point_no", "run_id", "run_number", "duration_seconds")


def build_duration_series(entries: DataFrame) -> DataFrame:
    """Convert ledger entries into one series of numbered points per daily job, for plotting.

    ``run_number`` is the numeric suffix of the run id. Points are ordered by it, nulls last, and
    then by run id.
    """
    window = SplitWindow.over(
        _get_plot_points(entries), JOB_KEY, struct(*_plot_order(), "run_id")
    )
    return window.numbered("point_no").select(*_POINT_COLUMNS)


def file_duration_series(ledger_files: DataFrame) -> DataFrame:
    """Build the duration series from raw ledger files, breaking run number ties by line order.

    Each series comes from a single file, so a window partition is never larger than one input row.
    """
    window = Window.partitionBy(*JOB_KEY).orderBy(*_plot_order(), "line_no")
    return (
        _get_plot_points(parse_ledger_lines(ledger_files))
        .withColumn("point_no", row_number().over(window).cast("bigint"))
        .select(*_POINT_COLUMNS)
    )


def with_line_numbers(entries: DataFrame) -> DataFrame:
    """Add ``line_no`` in run order to a ledger folder's entries, as the reports below require."""
    sort_key = struct(run_sort_key(col("run_id")), "job_type")
    return SplitWindow.over(entries, ["deployment_id"], sort_key).numbered("line_no")


def usage_trend(lines: DataFrame) -> DataFrame:
    """Return each job's usage per run, with its first-run baseline and delta from the previous run."""
    runs = _with_run_number(lines.select(*RUN_KEY).distinct(), lines)
    run_usage = _aggregate_usage_per_run(latest_lines(lines)).join(runs, RUN_KEY)
    point = struct("run_number", "millis")
    window = SplitWindow.over(run_usage, JOB_KEY, col("run_number"), source=lines)
    usage_with_history = window.preceding(first=lowest(point), previous=highest(point))
    return usage_with_history.select(
        *JOB_KEY,
        "run_id",
        "run_number",
        (col("millis") / 1000).alias("duration_seconds"),
        (coalesce("first", point)["millis"] / 1000).alias("baseline_seconds"),
        ((col("millis") - col("previous.millis")) / 1000).alias("delta_seconds"),
    )


def usage_matrix(lines: DataFrame) -> DataFrame:
    """Pivot usage into one row per run and one column per daily job."""

    def sum_job_usage(job_type: str) -> Column:
        millis = when(col("job_type") == job_type, to_thousandths("duration_seconds"))
        return (F.sum(millis) / 1000).alias(job_type)

    runs = latest_lines(lines).groupBy(*RUN_KEY).agg(*map(sum_job_usage, JOB_TYPES))
    return _with_run_number(runs, lines).select(*RUN_KEY, "run_number", *JOB_TYPES)


def stability(lines: DataFrame) -> DataFrame:
    """Compute each job's last-to-first usage ratio, and the mean and stddev of runs after the first.

    Sums and sums of squares are exact integers, so the first run can be subtracted after
    aggregation. This avoids sorting each job's runs.
    """
    millis = col("millis").cast("decimal(19, 0)")
    job_stats = (
        _aggregate_usage_per_run(get_reported_lines(lines))
        .withColumn("order", run_sort_key(col("run_id")))
        .groupBy(*JOB_KEY)
        .agg(
            count("*").alias("run_count"),
            min_by(millis, "order").alias("first"),
            max_by(millis, "order").alias("last"),
            F.sum(millis).alias("sum"),
            F.sum(millis * millis).alias("squares"),
        )
    )
    baseline = col("first")
    later_count = col("run_count") - 1
    later_sum = col("sum") - baseline
    later_sum_squares = col("squares") - baseline * baseline
    variance_numerator = (later_count * later_sum_squares - later_sum * later_sum).cast(
        "double"
    )
    variance = try_divide(variance_numerator, later_count * (later_count - 1.0))
    return job_stats.select(
        *JOB_KEY,
        "run_count",
        (baseline.cast("double") / 1000).alias("baseline_seconds"),
        (col("last").cast("double") / baseline).alias("last_over_baseline"),
        try_divide(later_sum.cast("double") / 1000, later_count).alias("mean_after"),
        (sqrt(variance) / 1000).alias("spread_after"),
    )


def regressions(lines: DataFrame, history: int = 5, factor: float = 2.0) -> DataFrame:
    """Find batches using over ``factor`` times the median of the job's previous ``history`` batches."""
    window = SplitWindow.over(
        get_reported_lines(lines), JOB_KEY, col("line_no"), source=lines
    )
    sorted_durations = sort_array("recent")
    median = (sorted_durations[(history - 1) // 2] + sorted_durations[history // 2]) / 2
    duration = col("duration_seconds")
    return (
        window.previous("recent", duration, history)
        .withColumn(
            "usual_seconds", when(col("recent")[history - 1].isNotNull(), median)
        )
        .filter(duration > factor * col("usual_seconds"))
        .select(
            "deployment_id",
            "line_no",
            "run_id",
            "job_type",
            "batch_id",
            duration,
            "usual_seconds",
            (duration / col("usual_seconds")).alias("times_usual"),
        )
    )


def _get_plot_points(entries: DataFrame) -> DataFrame:
    daily_job_entries = entries.filter(col("job_type").isin(*JOB_TYPES))
    return daily_job_entries.withColumn("run_number", trailing_number(col("run_id")))


def _plot_order() -> list[Column]:
    return [isnull("run_number"), col("run_number")]


def _aggregate_usage_per_run(lines: DataFrame) -> DataFrame:
    millis = F.sum(to_thousandths("duration_seconds"))
    return lines.groupBy(*JOB_KEY, "run_id").agg(millis.alias("millis"))


def _with_run_number(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``run_number``, each run's position within its deployment.

    ``runs`` must have one row per run in ``lines``.
    """
    window = SplitWindow.over(
        runs, ["deployment_id"], run_sort_key(col("run_id")), source=lines
    )
    return window.numbered("run_number")
