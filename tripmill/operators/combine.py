"""Helpers for unions, size-checked broadcasts and null-safe joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, lit, xxhash64

from tripmill.session import checkpointed

# Row limit for broadcasting a narrow DataFrame, equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_label_columns(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns to ``rows``, e.g. to identify each input of a union."""
    return rows.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it is within the row limit.

    Spark cannot estimate the size of an aggregate up front, and starts shuffling the other side
    of the join before runtime statistics are available.
    """
    rows = checkpointed(rows)
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def prefilter_by_keys(
    stored: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    incoming_count: int | None = None,
    keep: Column | bool = False,
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose keys appear in ``incoming_df``.

    Callers must follow this with an exact match. If ``incoming_df`` is small, its key hashes are
    broadcast so that a large history is scanned but not shuffled. Otherwise all stored rows are
    returned. Rows matching ``keep`` are always retained. Pass ``incoming_count``, if known, to
    avoid an extra pass over ``incoming_df``.
    """
    if incoming_count is None:
        incoming_count = incoming_df.count()
    if incoming_count > MAX_BROADCAST_ROWS:
        return stored
    key_hash = xxhash64(*keys)
    return stored.filter(key_hash.isin(broadcast(incoming_df.select(key_hash))) | keep)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``keys`` using null-safe equality."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def left_join_salting_nulls(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a string ``key``. Null keys never match and are salted to avoid skew."""
    salt = xxhash64(*left.columns).cast("string")
    condition = (coalesce(key, salt) == col("_right_key")) & isnotnull(key)
    return left.join(
        right.withColumnRenamed(key, "_right_key"), condition, "left"
    ).drop("_right_key")
