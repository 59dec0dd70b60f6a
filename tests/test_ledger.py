"""Tests for ledger reports (against hand-computed rows) and incremental ledger maintenance."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.records import (
    A,
    B,
    C,
    D,
    make_batch,
    create_batches_df,
    create_ledger_df,
    run,
    create_runs_df,
)
from tests.support import assert_rows_equal, at, create_df
from tripmill.operators.combine import left_join_salting_nulls
from tripmill.plans.ledger import entries, tuning
from tripmill.plans.ledger.audit import find_ledger_discrepancies
from tripmill.sources.ledger_csv import LEDGER_SCHEMA, CsvLedger
from tripmill.sources.table import Table

OLD_RUN = "scheduled__2022-05-01T00:00:00+00:00"
NEW_RUN = "scheduled__2023-01-01T00:00:00+00:00"


def test_audit_finds_missing_duplicate_and_unexpected_lines(spark):
    lines = [
        ("ok", A, "b1", 1),
        ("ok", B, "b2", 1),
        ("ok", B, "b2", 2),
        ("ok", C.upper(), "b3", 1),
    ]
    lines += [("ok", D, "b4", 1), ("bad", A, "b5", 1)]
    runs_df = create_runs_df(spark, [run("ok"), run("bad", state="failed")])
    assert_rows_equal(
        find_ledger_discrepancies(create_ledger_df(spark, lines), runs_df),
        [
            (1, "ok", B, "several", 2, 1),
            (1, "ok", C, "missing", 0, 0),
            (1, "ok", C.upper(), "unexpected", 1, 1),
            (1, "bad", A, "unexpected", 1, 1),
        ],
    )


def test_tuning_comparison_uses_cost_per_million_rows_from_latest_lines(spark):
    lines = [
        ("off", A, "b1", 999),
        ("off", A, "b1", 100),
        ("on", A, "b2", 160),
        ("on", A, "b3", 0),
    ]
    runs = [run("off", tuned=False), run("on", tuned=True, input_rows=4_000_000)]
    comparison_df = tuning.compare_cost_by_tuning(
        create_ledger_df(spark, lines), create_runs_df(spark, runs)
    )
    assert_rows_equal(comparison_df, [(1, A, 1, 1, 100.0, 40.0, 0.4)])


def test_learning_curve_numbering_includes_tuned_runs_without_cost(spark):
    durations = [100, None, 0, 80, 70, 50]
    lines = [
        (f"r{day}", A, f"b{day}", seconds) for day, seconds in enumerate(durations, 1)
    ]
    runs = [run(f"r{day}", day, tuned=day > 2) for day in (1, 2, 3, 4, 6)]
    runs += [run("r5", 5, tuned=True, input_rows=None)]
    curve_df = tuning.compute_learning_curve(
        create_ledger_df(spark, lines), create_runs_df(spark, runs)
    )
    assert_rows_equal(curve_df, [(A, 2, 1, 0.8, None), (A, 4, 1, 0.5, None)])


def test_settings_are_compared_with_previous_successful_batch(spark):
    batches = [
        make_batch(
            "b1", 10, chosen=[("memory", "4g"), ("cores", "2"), ("disk", "ssd")]
        ),
        make_batch("b2", 1, "FAILED", [("memory", "1g")]),
        make_batch(
            "b3", 5, chosen=[("memory", "4g"), ("memory", "8g"), ("disk", "ssd")]
        ),
    ]
    changes = [("memory", "4g", "8g"), ("cores", "2", None)]
    expected = [(1, A, "b3", "b1", *change, 0.5) for change in changes]
    assert_rows_equal(
        tuning.diff_batch_settings(create_batches_df(spark, batches)), expected
    )


def test_unsuccessful_batches_count_toward_daily_usage_but_not_wall_time(spark):
    batches = [
        make_batch("b1", 1, end_time=at("2023-01-01 00:01")),
        make_batch("b2", 2, end_time=at("2023-01-01 00:02")),
        make_batch("b3", 1, "CANCELLED", end_time=at("2023-01-02"), deployment_id=2),
    ]
    usage_df = tuning.aggregate_daily_usage(create_batches_df(spark, batches))
    assert_rows_equal(usage_df, [(date(2023, 1, 1), A, 3, 2, 4.0, 0.25, 90.0)])


def test_append_reads_only_affected_runs_and_is_idempotent(spark, tmp_path):
    ledger = CsvLedger(spark, str(tmp_path))
    ledger.append(create_df(spark, LEDGER_SCHEMA, [(1, OLD_RUN, A, "b1", 1.0, None)]))
    # Corrupt the old run's files so that any job reading them would fail.
    for file in tmp_path.glob("entries-*/*/*.csv"):
        file.write_text("torn")
    for _attempt in range(2):
        ledger.append(
            create_df(spark, LEDGER_SCHEMA, [(1, NEW_RUN, A, "b2", 1.0, None)])
        )
    folders = sorted(path.name for path in tmp_path.iterdir() if path.is_dir())
    assert folders == ["entries-00000001", "entries-00000002"]


def test_merge_deduplicates_only_affected_entries_and_rewrites_only_their_partitions(
    spark, tmp_path, monkeypatch
):
    processed_line_numbers = []
    original_latest_lines = entries.latest_lines

    def spy_latest_lines(lines_df):
        processed_line_numbers.append(sorted(row.line_no for row in lines_df.collect()))
        return original_latest_lines(lines_df)

    monkeypatch.setattr(entries, "latest_lines", spy_latest_lines)
    lines = [(OLD_RUN, A, "b1", 5), (NEW_RUN, A, "b2", 0), (NEW_RUN, B, "b3", 7)]
    initial = entries.append_ledger_lines(
        Table.open(spark, str(tmp_path)), create_ledger_df(spark, lines)
    )
    merged = entries.refresh_ledger(
        initial, create_batches_df(spark, [make_batch("b2", 9)])
    )
    durations_df = entries.read_merged_lines(merged).select(
        "line_no", "duration_seconds", "refreshed"
    )
    assert_rows_equal(durations_df, [(1, 5.0, False), (2, 9.0, True), (3, 7.0, False)])

    retried = entries.append_ledger_lines(
        merged, create_ledger_df(spark, [(NEW_RUN, B, "b3", 8)], first_line=4)
    )
    remerged = entries.refresh_ledger(retried, create_batches_df(spark, []))
    assert_rows_equal(
        remerged.read().select("line_no", "duration_seconds"),
        [(1, 5.0), (2, 9.0), (4, 8.0)],
    )
    assert processed_line_numbers == [[2], [3, 4]]
    assert initial.folders & remerged.folders == initial.folders_of({"2022-05"})


def test_salted_join_spreads_null_keys_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    left_df = spark.range(800).withColumn("batch_id", when(col("id") == 0, "b"))
    right_df = create_df(spark, "batch_id string, n int", [("b", 1), (None, 2)])
    joined_df = left_join_salting_nulls(left_df, right_df, "batch_id")
    assert_rows_equal(joined_df.groupBy("n").count(), [(1, 1), (None, 799)])
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 200
