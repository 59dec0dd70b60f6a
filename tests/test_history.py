"""Tests for table rollback, version expiry and reading a table by name."""

import uuid

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, trip, create_trips_df
from tripmill.errors import ArgumentError, MissingInputError
from tripmill.plans.table import history, trip_table
from tripmill.plans.table.schedule import as_of_run, apply_scheduled_change
from tripmill.plans.workspace import CHANGE_DATES
from tripmill.sources import storage
from tripmill.sources.table import Table


@pytest.fixture
def read_file(spark):
    return lambda month: create_trips_df(spark, [trip(f"{month}-09", file_month=month)])


@pytest.fixture
def table(spark, tmp_path, read_file):
    table = Table.open(spark, f"{tmp_path}/trips")
    for run_date in CHANGE_DATES:
        table = apply_scheduled_change(table, read_file, run_date)
    return table


@pytest.fixture
def name():
    return f"lake_{uuid.uuid4().hex}.taxis"


def months(df):
    return sorted(row.month or "" for row in df.collect())


def test_rolled_back_runs_can_be_replayed(spark, table, read_file):
    restored = history.roll_back(
        spark, table.location, as_of_run(table, "20230102").version
    )
    assert months(restored.read()) == ["2023-01", "2023-02"]
    replayed = apply_scheduled_change(
        apply_scheduled_change(restored, read_file, "20230103"), read_file, "20230104"
    )
    before_rollback = replayed.at(table.version)
    assert (
        months(replayed.read())
        == months(before_rollback.read())
        == ["2023-02", "2023-03"]
    )


def test_failed_rollback_leaves_table_unchanged_and_draft_obsolete(
    spark, table, monkeypatch
):
    def fail_publish(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(storage, "publish", fail_publish)
    with pytest.raises(RuntimeError):
        history.roll_back(spark, table.location, 1)
    assert Table.open(spark, table.location) == table
    assert ["/versions/_draft-" in path for path in table.obsolete_paths(1)] == [True]


def test_expiry_removes_old_versions_and_uncommitted_writes_idempotently(
    spark, table, read_file
):
    table.write(trip_table.with_month(read_file("2023-07")))
    assert history.expire_runs(spark, table.location, 2) == []
    assert months(history.read_all_stored_trips(table)) == [
        "2023-01",
        "2023-02",
        "2023-03",
    ]
    assert as_of_run(Table.open(spark, table.location), "20230103").read().count() == 3

    history.expire_runs(spark, table.location, 1)
    latest = Table.open(spark, table.location)
    assert (
        months(history.read_all_stored_trips(latest))
        == months(latest.read())
        == ["2023-02", "2023-03"]
    )
    for retained_runs in (1, 3):
        history.expire_runs(spark, table.location, retained_runs)
        assert Table.open(spark, table.location) == latest
    with pytest.raises(MissingInputError, match="has expired"):
        as_of_run(latest, "20230103")
    with pytest.raises(MissingInputError, match="has expired"):
        history.roll_back(spark, table.location, 1)


def test_expiry_reports_but_does_not_delete_writes_from_other_processes(
    spark, table, tmp_path
):
    external_dir = tmp_path / "trips/data/write=elsewhere"
    external_dir.mkdir()
    assert history.expire_runs(spark, table.location, 1) == [str(external_dir)]
    assert external_dir.exists()


def test_folders_restored_by_rollback_are_not_obsolete(table):
    restored = table.restore(1)
    assert restored.obsolete_paths(oldest_kept=table.version) == []


def test_named_table_reflects_commits_made_by_path(spark, tmp_path, read_file, name):
    warehouse = f"{tmp_path}/it's here"
    trip_table.append_files(Table.named(spark, name, warehouse), read_file, "2023-01")
    reader_session = spark.newSession()
    location = Table.named(spark, name).location
    assert months(reader_session.table(name)) == ["2023-01"]

    appended = trip_table.append_files(
        Table.open(spark, location), read_file, "2023-02"
    )
    assert months(reader_session.table(name)) == ["2023-01", "2023-02"]
    evolved = create_trips_df(spark, [trip(None)]).withColumn("channel", lit("app"))
    evolved = trip_table.delete_months(
        trip_table.append_trips(appended, evolved, "add"), {"2023-01"}
    )
    assert reader_session.table(name).columns == evolved.schema.names
    assert_rows_equal(
        reader_session.table(name).select("month", "channel"),
        [("2023-02", None), (None, "app")],
    )
    trip_table.delete_months(evolved, evolved.months)
    assert reader_session.table(name).isEmpty()


def test_rejects_unknown_malformed_and_conflicting_table_names(spark, tmp_path, name):
    with pytest.raises(MissingInputError):
        Table.named(spark, name)
    with pytest.raises(ArgumentError):
        Table.named(spark, "taxis; DROP", str(tmp_path))
    Table.named(spark, name, f"{tmp_path}/one").commit(spark.range(2))
    with pytest.raises(ArgumentError, match="already names"):
        Table.named(spark, name, f"{tmp_path}/other").commit(spark.range(3))
    assert spark.table(name).count() == 2
