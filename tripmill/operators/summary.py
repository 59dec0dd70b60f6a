"""Summary tables of counts and sums, maintained incrementally from inserted and deleted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    try_divide,
    when,
)

from tripmill.functions.amounts import cents
from tripmill.session import checkpointed
from tripmill.sources.table import Table


def partial_aggregates(amount_col: str, weight: Column | int = 1) -> list[Column]:
    """Return partial aggregates for an amount's sum and mean. A ``weight`` of -1 retracts a row.

    The non-null count is stored with the sum to distinguish a zero sum from having no values.
    """
    return [
        F.sum(coalesce(cents(amount_col), lit(0)) * weight).alias(
            f"{amount_col}_cents"
        ),
        F.sum(col(amount_col).isNotNull().cast("bigint") * weight).alias(
            f"{amount_col}_values"
        ),
    ]


def sum_from_partials(amount_col: str) -> Column:
    """Return an amount's sum from its partial aggregates, or null if it has no values."""
    return when(col(f"{amount_col}_values") > 0, col(f"{amount_col}_cents") / 100)


def mean_from_partials(amount_col: str) -> Column:
    """Return an amount's mean from its partial aggregates, or null if it has no values."""
    return try_divide(sum_from_partials(amount_col), col(f"{amount_col}_values"))


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    measures = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def merge_partial_aggregates(
    summary: Table, delta_df: DataFrame, keys: Sequence[str]
) -> Table:
    """Merge ``delta_df``, one row of partial aggregates per key, into a summary table.

    Groups whose measures all reach zero are removed. If ``month`` is one of the keys, only the
    months in ``delta_df`` are read and rewritten.
    """
    if not summary.exists:
        return summary.commit(delta_df)
    affected_folders = summary.folders
    if "month" in keys:
        delta_df = checkpointed(delta_df)
        affected_folders = frozenset(summary.folders_sharing_months(delta_df))
    merged_df = sum_by_key(summary.read(affected_folders).unionByName(delta_df), keys)
    nonzero_flags = [col(name) != 0 for name in merged_df.columns if name not in keys]
    return summary.commit(
        merged_df.filter(array_contains(array(*nonzero_flags), True)),
        replacing=affected_folders,
    )
