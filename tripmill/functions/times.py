"""Date and time arithmetic on wall-clock (``timestamp_ntz``) columns.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval, substring, trunc

MICROS_PER_SECOND = 1_000_000


def format_month(timestamp_col: str) -> Column:
    """Format a timestamp column as ``YYYY-MM``, preserving nulls."""
    return col(timestamp_col).cast("date").cast("string").substr(1, 7)


def start_of_month(timestamp_col: str) -> Column:
    """Return the first day of the month, a much cheaper grouping key than the formatted string."""
    return trunc(col(timestamp_col).cast("date"), "month")


def month_index(month_col: str) -> Column:
    """Convert a ``YYYY-MM`` column to an integer that increases by one each calendar month."""
    return substring(month_col, 1, 4).cast("int") * 12 + substring(
        month_col, 6, 2
    ).cast("int")


def start_of_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    # Casting an interval to an integer truncates to whole seconds, so scale the remainder up first.
    seconds = (end - start).cast("bigint")
    remainder = end - start - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (remainder * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since 1970-01-01, with no time zone conversion."""
    return micros_between(lit("1970-01-01").cast("timestamp_ntz"), col(timestamp_col))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds, including fractions, from ``start_col`` to ``end_col``."""
    return micros_between(col(start_col), col(end_col)) / MICROS_PER_SECOND
