"""Skew-tolerant per-group operations, for groups that may be too large for one task.

A window shuffles once but puts each group in a single task. Joining back the group aggregates
leaves skew to adaptive query execution (AQE), which measures compressed bytes and so misses
millions of duplicate rows. This module detects hot keys first and avoids shuffling their rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when, xxhash64

from tripmill.operators.combine import (
    broadcast_if_small,
    join_null_safe,
    with_label_columns,
)
from tripmill.session import get_shuffle_partitions

_LARGE_GROUP_ROWS = 10_000
_SKEW_SAMPLE_FRACTION = 0.001
_ROWS_PER_TASK = 500_000


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, grouping by ``keys``. Null is a valid key.

    ``df`` is read several times, so it should be a plain scan or a checkpoint.
    """
    window = Window.partitionBy(*keys)
    window_cols = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    key_hash = xxhash64(*keys)
    hot_key_hashes = _find_hot_key_hashes(df, key_hash)
    if not hot_key_hashes:
        return df.withColumns(window_cols)

    is_hot_key = key_hash.isin(hot_key_hashes)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    hot_aggregates = broadcast_if_small(
        df.filter(is_hot_key).groupBy(*keys).agg(*agg_exprs)
    )
    hot_df = join_null_safe(df.filter(is_hot_key), hot_aggregates, keys)
    return df.filter(~is_hot_key).withColumns(window_cols).unionByName(hot_df)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, keeping partition size bounded as the input grows.

    Intended for nearly unique keys, where an aggregation would hold a whole input split in memory
    and barely reduce it. Duplicate rows are collapsed before the shuffle only for hot keys;
    ``copies`` is the number of input rows each output row represents. A window partitioned by
    ``key_hash`` and ``keys`` needs no further shuffle. ``df`` is read several times.
    """
    key_hash = xxhash64(*keys)
    counted_df = df.withColumn("copies", lit(1).cast("bigint"))
    hot_key_hashes = _find_hot_key_hashes(df, key_hash)
    if hot_key_hashes:
        is_hot_key = key_hash.isin(hot_key_hashes)
        deduplicated_df = (
            df.filter(is_hot_key).groupBy(*df.columns).agg(count("*").alias("copies"))
        )
        counted_df = counted_df.filter(~is_hot_key).unionByName(deduplicated_df)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(df.count() / _ROWS_PER_TASK))
    return counted_df.repartition(num_partitions, key_hash).withColumn(
        "key_hash", key_hash
    )


def upsert(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by ``keys``, replacing all existing rows of an incoming key with its incoming rows.

    Adds ``merge_action``: ``kept``, ``replaced`` or ``inserted``. The inputs are unioned and
    grouped instead of joined, so they are shuffled once and duplicate keys never fan out.
    """
    is_incoming = col("_is_incoming")
    combined_df = with_group_aggregates(
        with_label_columns(existing_df, _is_incoming=False).unionByName(
            with_label_columns(incoming_df, _is_incoming=True)
        ),
        keys,
        _any_incoming=F.max(is_incoming),
        _all_incoming=F.min(is_incoming),
    )
    action = when(col("_all_incoming"), "inserted").when(is_incoming, "replaced")
    return combined_df.filter(is_incoming | ~col("_any_incoming")).select(
        *existing_df.columns, action.otherwise("kept").alias("merge_action")
    )


def _find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of hot keys, estimated from a sample. A miss only affects performance.

    The result is capped at the number of shuffle partitions, since any further key has no more
    rows than an average partition.
    """
    sample_counts = (
        df.sample(_SKEW_SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("hash")).count()
    )
    hot_keys = sample_counts.filter(
        col("count") > _LARGE_GROUP_ROWS * _SKEW_SAMPLE_FRACTION
    )
    return [
        row.hash
        for row in hot_keys.sort(desc("count")).take(
            get_shuffle_partitions(df.sparkSession)
        )
    ]
