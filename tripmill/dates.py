"""Validation of caller-supplied dates and months, which are used to build storage paths."""

from datetime import datetime

from tripmill.errors import ArgumentError


def validate_run_date(run_date: str) -> str:
    """Return ``run_date`` if it is a valid ``YYYYMMDD`` date, else raise ``ArgumentError``."""
    return _validate_format(run_date, "%Y%m%d", "A run date is written YYYYMMDD")


def validate_month(month: str) -> str:
    """Return ``month`` if it is a valid ``YYYY-MM`` month, else raise ``ArgumentError``."""
    return _validate_format(month, "%Y-%m", "A month is written YYYY-MM")


def _validate_format(value: str, date_format: str, error_prefix: str) -> str:
    try:
        is_valid = datetime.strptime(value, date_format).strftime(date_format) == value
    except ValueError:
        is_valid = False
    if not is_valid:
        raise ArgumentError(f"{error_prefix}, not {value!r}.")
    return value
