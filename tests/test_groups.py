from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_sorted_rows,
)
from tripmill.operators import combine
from tripmill.operators.groups import upsert, with_group_aggregates


def test_upsert_matches_null_keys_without_multiplying_duplicates(spark):
    target_df = create_df(
        spark, "key int, value int", [(1, 0), (1, 0), (2, 0), (2, 0), (None, 0)]
    )
    source_df = create_df(
        spark, "key int, value int", [(1, 1), (1, 2), (1, 2), (None, 1), (3, 1)]
    )
    merged_df = upsert(target_df, source_df, ["key"])
    assert_rows_equal(
        merged_df,
        [(2, 0, "kept")] * 2
        + [
            (1, 1, "replaced"),
            (1, 2, "replaced"),
            (1, 2, "replaced"),
            (None, 1, "replaced"),
        ]
        + [(3, 1, "inserted")],
    )
    assert physical_plan(merged_df.select("*")).count("Exchange") == 1


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_group_aggregates_spread_hot_key_across_partitions(spark, configure, hot_key):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids_df = spark.range(0, 200_000, numPartitions=16)
    skewed_df = ids_df.selectExpr(f"if(id % 2 = 0, {hot_key}, id % 5000) AS key")
    result_df = with_group_aggregates(skewed_df, ["key"], size=F.count("*"))

    key_counts = Counter(key for (key,) in collect_sorted_rows(skewed_df))
    assert_rows_equal(
        result_df.groupBy("key", "size").count(),
        [(key, n, n) for key, n in key_counts.items()],
    )
    partition_counts = (
        result_df.groupBy(spark_partition_id()).agg(count_if(col("size") > 0)).collect()
    )
    assert max(count for _, count in partition_counts) < 200_000 / 10


@pytest.mark.parametrize("limit, is_broadcast", [(3, True), (2, False)])
def test_broadcast_depends_on_row_count_and_preserves_join_result(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(combine, "MAX_BROADCAST_ROWS", limit)
    existing_df = spark.range(100)
    incoming_df = spark.range(98, 101)
    joined_dfs = [
        existing_df.join(combine.broadcast_if_small(incoming_df), "id"),
        combine.prefilter_by_keys(existing_df, incoming_df, ["id"]).join(
            incoming_df, "id"
        ),
    ]
    for joined_df in joined_dfs:
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
        assert_rows_equal(joined_df, [(98,), (99,)])
