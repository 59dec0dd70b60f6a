"""Exact aggregation of monetary amounts and usage.

Summing doubles gives a result that depends on how rows are partitioned. Amounts are whole cents
and usage is whole thousandths, so both are summed as 64-bit integers and divided once at the end.
This is exact and several times cheaper than decimal arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide


def cents(amount_col: str) -> Column:
    """Convert an amount column to integer cents."""
    return rint(col(amount_col) * 100).cast("bigint")


def to_thousandths(seconds_col: str) -> Column:
    """Convert a usage column to integer thousandths."""
    return rint(col(seconds_col) * 1000).cast("bigint")


def exact_sum(amount_col: str) -> Column:
    """Aggregate: return the sum exact to the cent, or null if there are no non-null amounts."""
    return F.sum(cents(amount_col)) / 100


def exact_mean(amount_col: str, count: str | None = None) -> Column:
    """Aggregate: return the exact sum divided by the non-null count, or null if that is zero.

    For pre-aggregated rows, ``count`` names the column holding the number of amounts in each row.
    """
    return try_divide(
        exact_sum(amount_col), F.count(amount_col) if count is None else F.sum(count)
    )
