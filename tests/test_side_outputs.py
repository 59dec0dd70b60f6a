"""Tests for job side outputs: quarantine tables, skipped jobs and missing-file warnings."""

import pytest
from pyspark.sql.functions import lit

from tests.awkward_data import write_dataset
from tests.support import assert_rows_equal, collect_sorted_rows
from tripmill.errors import SchemaError
from tripmill.plans.ledger import entries, files
from tripmill.plans.quality.trips import validate
from tripmill.plans.table.zone_table import merge_lookup
from tripmill.plans.workspace import Workspace
from tripmill.schemas import JOB_RUN_KEY


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, write_dataset(tmp_path))


def test_every_trip_is_accepted_unchanged_or_quarantined(spark, work):
    trips = work.read("trips")
    result = validate(trips, work.read("zones"), work.path("validated"))
    assert_rows_equal(
        result.accepted.unionByName(result.quarantined.drop("verdict")),
        collect_sorted_rows(trips),
    )
    assert result.quarantined.filter("verdict = 'ok'").isEmpty()

    accepted_partition_df = spark.read.parquet(
        work.path("validated/outcome=accepted/verdict=ok")
    )
    assert accepted_partition_df.columns == trips.columns
    assert_rows_equal(accepted_partition_df, collect_sorted_rows(result.accepted))


def test_validation_reports_all_missing_and_mistyped_columns(work):
    trips = (
        work.read("trips").drop("payment_type").withColumn("fare_amount", lit("free"))
    )
    with pytest.raises(SchemaError, match="payment_type and has fare_amount as string"):
        validate(trips, work.read("zones"), work.path("validated"))


def test_merge_lookup_quarantines_invalid_ids_and_is_idempotent(work):
    lookup_path = work.lookup_csv()
    quarantine_path = work.path("quarantine")
    merged = merge_lookup(
        work.table("zones").commit(work.read("zones")), lookup_path, quarantine_path
    )
    remerged = merge_lookup(merged, lookup_path, quarantine_path)
    assert_rows_equal(remerged.read(), collect_sorted_rows(merged.read()))
    actions_df = remerged.read_annotated().select("merge_action").distinct()
    assert_rows_equal(actions_df, [("kept",), ("unchanged",)])
    assert_rows_equal(
        work.table("quarantine").read().groupBy("zone").count(),
        [("Bad id", 7), (None, 1)],
    )


def test_every_job_is_logged_or_reported_as_skipped(work, caplog):
    tasks = work.read("task_results")
    skipped_df = entries.log_usage(
        work.ledger, entries.resolve_job_usage(tasks, work.read("batch_usage"))
    )
    assert_rows_equal(
        skipped_df.select(JOB_RUN_KEY).union(work.ledger.read().select(JOB_RUN_KEY)),
        collect_sorted_rows(
            entries.get_job_attempts(tasks).select(JOB_RUN_KEY).distinct()
        ),
    )
    assert (
        "not logged: no_batch_name" in caplog.text
        and "not logged: unknown_batch" in caplog.text
    )


def test_imported_lines_are_routed_to_ledger_or_quarantine(work, caplog):
    lines_df = files.import_ledger_files(
        work.read("log_files"), work.path("lines"), work.path("quarantine")
    )
    stored_df = work.table("lines").read().drop("month")
    assert_rows_equal(
        stored_df,
        collect_sorted_rows(lines_df.filter("verdict = 'ok'").drop("verdict")),
    )

    quarantine_df = work.table("quarantine").read()
    rejected_df = lines_df.filter("verdict NOT IN ('ok', 'header')")
    assert_rows_equal(
        quarantine_df.drop("text"),
        collect_sorted_rows(rejected_df.select(quarantine_df.columns[:-1])),
    )
    assert (1, 10, "bad_shape", "run_5,job_d_mem") in collect_sorted_rows(quarantine_df)
    assert "1 deployments have no ledger file, such as 4" in caplog.text


def test_merging_late_usage_is_idempotent(work):
    ledger = work.table("lines").commit(work.read("performance_log"))
    refreshed = entries.refresh_ledger(ledger, work.read("batch_usage"))
    assert_rows_equal(
        entries.refresh_ledger(refreshed, work.read("batch_usage")).read(),
        collect_sorted_rows(refreshed.read()),
    )
