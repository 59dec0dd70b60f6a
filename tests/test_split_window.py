from dataclasses import replace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, spark_partition_id, struct

from tests.support import assert_rows_equal, create_df, physical_plan
from tripmill.operators import split_window
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.split_window import (
    SLICE_ROWS_SETTING,
    SplitWindow,
    highest,
    lowest,
    running_sum,
)

SCHEMA = "key int, place int, value int"

hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
keyed_rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, None]),
        st.none() | st.integers(-6, 6),
        st.none() | st.integers(-9, 9),
    ),
    min_size=20,
    max_size=60,
)


def reference_aggregates(values: list) -> tuple:
    non_null = [value for value in values if value is not None]
    return (
        (sum(non_null), max(non_null), min(non_null))
        if non_null
        else (None, None, None)
    )


def make_window_aggregates() -> dict:
    value = col("value")
    return {"sum": running_sum(value), "max": highest(value), "min": lowest(value)}


@hypothesis_settings
@given(rows=keyed_rows_strategy)
def test_up_to_includes_ties_and_sorts_nulls_first(spark, tiny_slices, rows):
    def is_in_frame(current, other):
        return other is None or (current is not None and other <= current)

    df = create_df(spark, SCHEMA, rows).repartition(3)
    assert_rows_equal(
        SplitWindow.over(df, ["key"], col("place")).up_to(**make_window_aggregates()),
        [
            (
                *row,
                *reference_aggregates(
                    [v for k, p, v in rows if k == row[0] and is_in_frame(row[1], p)]
                ),
            )
            for row in rows
        ],
    )


@hypothesis_settings
@given(rows=keyed_rows_strategy)
def test_before_excludes_ties(spark, tiny_slices, rows):
    def is_in_frame(current, other):
        return current is not None and (other is None or other < current)

    df = create_df(spark, SCHEMA, rows).repartition(3)
    assert_rows_equal(
        SplitWindow.over(df, ["key"], col("place")).before(**make_window_aggregates()),
        [
            (
                *row,
                *reference_aggregates(
                    [v for k, p, v in rows if k == row[0] and is_in_frame(row[1], p)]
                ),
            )
            for row in rows
        ],
    )


@pytest.mark.parametrize("count", [1, 5])
def test_previous_returns_lagged_values_across_multiple_slices(
    spark, tiny_slices, count
):
    rows = [
        (key, position, position * 10) for key in (1, None) for position in range(25)
    ]
    rows += [(1, 25, None), (1, 26, 260), (2, 0, 7)]
    values = {(key, position): value for key, position, value in rows}
    df = create_df(spark, SCHEMA, rows)
    window = SplitWindow.over(df, ["key"], col("place"))
    assert window.most_cuts > count
    assert_rows_equal(
        window.previous("earlier", col("value"), count),
        [
            (k, p, v, [values.get((k, p - 1 - offset)) for offset in range(count)])
            for k, p, v in rows
        ],
    )


def test_preceding_over_aggregate_with_hot_key_in_source(spark, tiny_slices):
    rows = [
        (key, position, position % 7 or None)
        for key in (1, None)
        for position in range(20)
    ]
    source_df = create_df(spark, SCHEMA, rows * 2)
    window = SplitWindow.over(source_df.distinct(), ["key"], struct("place"), source_df)
    assert window.most_cuts > 1
    assert_rows_equal(
        window.preceding(**make_window_aggregates()),
        [
            (
                *r,
                *reference_aggregates(
                    [v for k, p, v in rows if k == r[0] and p < r[1]]
                ),
            )
            for r in rows
        ],
    )


def test_slice_boundaries_from_other_data_do_not_affect_result(spark, tiny_slices):
    sample_df = create_df(
        spark, SCHEMA, [(1, position, 0) for position in range(0, 40, 3)]
    )
    rows = [(key, position, 0) for key in (1, 2) for position in range(-5, 50)]
    window = SplitWindow.over(sample_df, ["key"], col("place"))
    window = replace(window, rows=create_df(spark, SCHEMA, rows))
    assert_rows_equal(window.numbered("n"), [(*r, r[1] + 6) for r in rows])


def test_plan_without_hot_key_has_single_shuffle_and_no_join(spark):
    df = create_df(spark, SCHEMA, [(1, 1, 1), (2, 1, 1)])
    plan = physical_plan(SplitWindow.over(df, ["key"], col("place")).numbered("n"))
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "key_count, tasks, is_split", [(3, 8, True), (9, 8, False), (9, 64, True)]
)
def test_keys_larger_than_average_partition_are_split(
    spark, configure, key_count, tasks, is_split
):
    configure("spark.sql.shuffle.partitions", tasks)
    df = spark.range(900_000).withColumn("key", col("id") % key_count)
    assert (SplitWindow.over(df, ["key"], col("id")).most_cuts > 0) == is_split


@pytest.mark.parametrize("key_count", [2, 500])
def test_large_input_uses_more_partitions_without_extra_shuffle(
    spark, monkeypatch, key_count
):
    monkeypatch.setattr(split_window, "_MOST_ROWS_PER_TASK", 10_000)
    df = spark.range(230_000).withColumn("key", col("id") % key_count)
    numbered_df = SplitWindow.over(df, ["key"], col("id")).numbered("n")

    plan_above_scan = physical_plan(numbered_df).partition("Range (")[0]
    assert (
        plan_above_scan.count("Exchange") == 1
        and ", 23), REPARTITION" in plan_above_scan
    )
    assert numbered_df.filter(f"n != id DIV {key_count} + 1").isEmpty()


@pytest.mark.parametrize(
    "place",
    ["id", "if(id % 2 = 0, 5, id)", "if(id % 2 = 0, null, id)"],
    ids=["distinct", "half tied", "half null"],
)
def test_single_hot_key_is_distributed_across_partitions(spark, configure, place):
    configure(SLICE_ROWS_SETTING, 500)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids_df = spark.range(0, 200_000, numPartitions=64)
    df = ids_df.selectExpr("1 AS key", f"{place} AS place", "id")
    actual_df = SplitWindow.over(df, ["key"], col("place")).up_to(
        sum=running_sum(col("id"))
    )

    partition_counts = (
        actual_df.groupBy(spark_partition_id())
        .agg(F.count("sum").alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partition_counts) < 200_000 / 5
    expected_df = df.withColumn(
        "sum", F.sum("id").over(Window.partitionBy("key").orderBy("place"))
    )
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(actual_df).isEmpty()
    )


@hypothesis_settings
@given(rows=keyed_rows_strategy)
def test_exact_quantiles_match_spark_percentile(spark, tiny_slices, rows):
    fractions = {"least": 0.0, "third": 1 / 3, "median": 0.5, "most": 1.0}
    df = create_df(spark, SCHEMA, rows)
    expected_df = (
        df.filter("value IS NOT NULL")
        .groupBy("key")
        .agg(
            F.count("*"),
            *[percentile("value", fraction) for fraction in fractions.values()],
        )
    )
    assert_rows_equal(
        exact_quantiles(df, ["key"], col("value"), fractions),
        map(tuple, expected_df.collect()),
    )
