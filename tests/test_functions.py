"""Tests for the string parsers and exact aggregates. The malformed inputs are synthetic."""

from pyspark.sql.functions import col

from tests.support import assert_rows_equal, create_df
from tripmill.functions import parsing
from tripmill.functions.amounts import exact_mean, exact_sum


def assert_parses(spark, parser, expected: dict) -> None:
    input_df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.select("text", parser(col("text"))).collect()) == expected


def test_parses_integers(spark):
    valid = {"7": 7, " +007 ": 7, "-3": -3, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    invalid = [None, "", " ", "x", "7.0", "1e3", "\t7", "7\n", "٧", "- 7", str(2**63)]
    assert_parses(spark, parsing.whole_number, {**valid, **dict.fromkeys(invalid)})


def test_parses_finite_numbers(spark):
    valid = {"1": 1.0, "-1.": -1.0, "+.5": 0.5, "4e-05": 4e-05, "1E3": 1000.0}
    invalid = [None, "", ".", "nan", "inf", "None", "1e999", " 1", "1d", "0x1p3", "1\n"]
    assert_parses(spark, parsing.finite_number, {**valid, **dict.fromkeys(invalid)})


def test_extracts_trailing_numbers(spark):
    valid = {"run_12": 12, "1a02": 2, "x+00:00": 0}
    invalid = ["abc", "7\n", "run_٧", "9" * 20]
    assert_parses(spark, parsing.trailing_number, {**valid, **dict.fromkeys(invalid)})


def test_extracts_json_strings(spark):
    valid = {' {"x": {"name": "no"}, "name": "a\\/b"} ': "a/b", '{"name": ""}': ""}
    invalid = [
        None,
        "",
        "null",
        "{}",
        '{"name": 5}',
        '{"name": null}',
        '{"Name": "a"}',
        '{"name": "a"',
    ]
    invalid += [
        '[{"name": "a"}]',
        "{'name': 'a'}",
        '{"name": "a"} x',
        '{"name": "a"}, 1',
    ]
    invalid += [
        '{"name": "a"}]',
        '{"name": ["a"]}',
        '{"name": "a"},"end"',
        '{"name": "a"},{"_end":1}]',
    ]
    invalid += [
        '{"name": "a", "x": NaN}',
        '{"name": "a", "x": [1,]}',
        '{"name": "a"},{"name": "b"}',
    ]
    valid |= {
        '{"name": "a", "labels": {"k": 1, "k": 2}}': "a",
        '{"name": "a", "name": "b"}': "b",
    }
    assert_parses(
        spark,
        lambda text: parsing.extract_json_string(text, "name"),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_extracts_last_path_segment(spark):
    assert_parses(
        spark, parsing.last_path_segment, {"a/b/c": "c", "c": "c", "a/": None, "": None}
    )


def test_run_ids_sort_by_timestamp_then_number_then_text(spark):
    expected_order = [
        "manual__2023-01-02T05:00+05:30",
        "manual__2023-01-01T23:59:59.5Z",
        "a__2023-01-02T00:30:00+00:30",
        "b__2023-01-02T00:00:00+00:00",
        "manual__2023-01-01T16:00:01-08:00",
        "bad__2023-02-30T00:00:00+00:00",
        "run_09",
        "run_9",
        "run_10",
        "Z",
        "a",
        "ü",
    ]
    run_ids_df = create_df(
        spark, "run_id string", [(run_id,) for run_id in reversed(expected_order)]
    )
    sorted_df = run_ids_df.sort(parsing.run_sort_key(col("run_id")))
    assert [row.run_id for row in sorted_df.collect()] == expected_order


def test_sum_and_mean_are_exact_and_null_for_all_null_groups(spark):
    amounts_df = create_df(
        spark, "key int, amount double", [(1, 0.1)] * 3 + [(1, None), (2, None)]
    )
    totals_df = amounts_df.groupBy("key").agg(exact_sum("amount"), exact_mean("amount"))
    assert_rows_equal(totals_df, [(1, 0.3, 0.1), (2, None, None)])
    assert totals_df.filter("key = 1").first()[1] == 0.3
