"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from tripmill.operators.combine import union_all
from tripmill.operators.split_window import SplitWindow, running_sum
from tripmill.session import checkpointed


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probabilities: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return ``value_count`` and one column per named quantile for each key, ignoring null values.

    With n sorted values indexed from 0, quantile p is at position p * (n - 1). A position between
    two values is interpolated linearly, or takes the lower value if ``interpolate`` is false.

    Spark's ``percentile`` holds all of a group's values in one task's memory. This instead counts
    equal values before the shuffle and locates each position with a cumulative count.
    """
    histogram = (
        df.filter(value.isNotNull()).groupBy(*keys, value.alias("_value")).count()
    )
    # Union in each group's size as a row with a null value, which sorts first, to avoid a join.
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("_size"))
    window = SplitWindow.over(
        checkpointed(union_all([histogram, group_sizes])), keys, col("_value")
    )
    cumulative_counts = window.up_to(
        _reached=running_sum(col("count")), value_count=running_sum(col("_size"))
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_reached") > position, col("_value")))

    def quantile_expr(probability: float) -> Column:
        position = (col("value_count") - 1) * probability
        lower = value_at(floor(position))
        if not interpolate:
            return lower
        return lower + (position - floor(position)) * (value_at(ceil(position)) - lower)

    quantile_cols = [
        quantile_expr(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_counts.groupBy(*keys, "value_count").agg(*quantile_cols)
