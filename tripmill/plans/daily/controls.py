"""Control totals (a row count and one column sum per output) for quickly comparing runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripmill.functions.amounts import cents
from tripmill.operators.combine import with_label_columns, union_all
from tripmill.operators.summary import sum_by_key
from tripmill.plans.daily.jobs import JOINS_JOB, MEMORY_JOB, SCALING_JOB, SKEW_JOB
from tripmill.sources.frames import create_literal_df
from tripmill.sources.outputs import OutputStore


def compute_control_totals(outputs: OutputStore, run_dates: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``column_total`` for each daily job output and run date."""
    total_exprs = {
        JOINS_JOB.output_name: _sum_money("total_amount"),
        SCALING_JOB.output_name: _sum_money("total_revenue"),
        SKEW_JOB.output_name: F.sum("average_tip"),
        MEMORY_JOB.output_name: _sum_money("running_total_fare"),
    }
    # Seed every output with a zero count so that empty outputs are still reported.
    zero_counts = [
        (run_date, name, 0) for run_date in run_dates for name in total_exprs
    ]
    schema = "run_date string, output_name string, row_count bigint"
    control_dfs = [create_literal_df(outputs.spark, zero_counts, schema)]
    for name, total_expr in total_exprs.items():
        grouped_by_run = outputs.read_runs(name, run_dates).groupBy("run_date")
        control_df = grouped_by_run.agg(
            count("*").alias("row_count"), total_expr.alias("column_total")
        )
        control_dfs.append(with_label_columns(control_df, output_name=name))
    return sum_by_key(union_all(control_dfs), ["run_date", "output_name"])


def _sum_money(amount_col: str) -> Column:
    # A sum of running totals grows quadratically with the row count, so it needs a wide decimal.
    return (F.sum(cents(amount_col).cast("decimal(28, 0)")) / 100).cast("double")
