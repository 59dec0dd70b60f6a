"""Row hashing, for comparing wide rows without shuffling all of their columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.types import DoubleType

_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a null-safe SHA-256 hash of ``columns``, treating 0.0 and -0.0 as equal."""
    double_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    }
    values = [
        (col(name) + 0.0).alias(name) if name in double_cols else name
        for name in columns
    ]
    return unhex(sha2(to_json(struct(*values), _MICROSECOND_JSON_OPTIONS), 256))
