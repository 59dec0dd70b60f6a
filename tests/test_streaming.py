"""Streaming jobs must produce the same tables regardless of restarts and micro-batch boundaries."""

import os
import re
from dataclasses import replace
from unittest.mock import patch

import pytest
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    physical_plan,
    collect_sorted_rows,
    task_metrics,
    trip,
    create_trips_df,
)
from tripmill.catalog import discover_queries
from tripmill.operators import combine
from tripmill.schemas import BATCH_USAGE_SCHEMA, PICKUP, TASK_RESULT_SCHEMA, TRIP_SCHEMA
from tripmill.session import session_settings
from tripmill.sources.table import Table
from tripmill.streaming import spells, totals, usage
from tripmill.streaming.runner import ROCKSDB_STATE_STORE_CONF, read_parquet_stream
from tripmill.streaming.trips import append_first_sightings, dropping_repeats, loading

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


class TripStreamHarness:
    """A file stream of trips with its input directory, checkpoint and output table paths."""

    def __init__(self, spark, folder, files_per_batch=None):
        self.spark = spark
        self.inbox, self.checkpoint, self.location = (
            f"{folder}/{name}" for name in "ict"
        )
        (folder / "i").mkdir()
        self.stream = read_parquet_stream(
            spark, self.inbox, TRIP_SCHEMA, files_per_batch
        )

    def land(self, *trips):
        create_trips_df(self.spark, trips).coalesce(1).write.mode("append").parquet(
            self.inbox
        )

    def table(self):
        return Table.open(self.spark, self.location)


class UsageStreamHarness:
    """The usage ledger streaming job with input directories for task results and usage records."""

    SCHEMAS = {"tasks": TASK_RESULT_SCHEMA, "batches": BATCH_USAGE_SCHEMA}

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        for name in self.SCHEMAS:
            (folder / name).mkdir()
        streams = [
            read_parquet_stream(spark, f"{folder}/{n}", s)
            for n, s in self.SCHEMAS.items()
        ]
        self.job = usage.build_usage_ledger_job(*streams, f"{folder}/ledger")

    def logged_after(self, attempts=(), batch_ids=()):
        tasks = [
            (1, None, "run_spark_job_c_skew", try_number, None, payload)
            for try_number, payload in attempts
        ]
        for name, rows in {
            "tasks": tasks,
            "batches": [{"batch_id": b} for b in batch_ids],
        }.items():
            input_df = create_df(self.spark, self.SCHEMAS[name], rows)
            input_df.write.mode("append").parquet(f"{self.folder}/{name}")
        self.job.catch_up(f"{self.folder}/checkpoint")
        ledger = Table.open(self.spark, f"{self.folder}/ledger")
        return collect_sorted_rows(ledger.read().select("try_number", "batch_id"))


def test_running_stream_processes_one_file_per_micro_batch(spark, tmp_path):
    harness = TripStreamHarness(spark, tmp_path, files_per_batch=1)
    query = loading(harness.stream, harness.location).start(
        harness.checkpoint, "50 milliseconds"
    )
    try:
        for _ in range(3):
            harness.land(trip("2023-01-01"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert harness.table().version == harness.table().read().count() == 3


def test_stream_loads_new_file_with_old_modification_time(spark, tmp_path):
    harness = TripStreamHarness(spark, tmp_path)
    job = loading(harness.stream, harness.location)
    harness.land(trip("2023-02-01"))
    job.catch_up(harness.checkpoint)
    harness.land(trip("2023-01-01"))
    for file in os.scandir(harness.inbox):
        os.utime(file, (1_000_000_000, 1_000_000_000))
    job.catch_up(harness.checkpoint)
    assert harness.table().months == {"2023-01", "2023-02"}


def test_stream_compacts_table_periodically(spark, tmp_path):
    harness = TripStreamHarness(spark, tmp_path, files_per_batch=1)
    for _ in range(4):
        harness.land(trip("2023-01-01"))
    replace(loading(harness.stream, harness.location), compact_every=3).catch_up(
        harness.checkpoint
    )
    loaded_df = harness.table().read()
    assert (loaded_df.count(), len(loaded_df.inputFiles())) == (4, 2)


def test_late_trip_merges_sessions_across_month_boundary(spark, tmp_path):
    harness = TripStreamHarness(spark, tmp_path)
    job = spells.busy_spells(harness.stream, harness.location)
    harness.land(trip("2022-12-01"), trip("2023-01-31 23:55"), trip("2023-02-01 00:15"))
    job.catch_up(harness.checkpoint)
    december_folders = harness.table().folders_of({"2022-12"})
    harness.land(trip("2023-02-01 00:05", fare_amount=None))
    job.catch_up(harness.checkpoint)

    assert december_folders < harness.table().folders
    assert_rows_equal(
        spells.read_sessions(harness.table()),
        [
            (1, at("2022-12-01"), at("2022-12-01"), 1, 10.0),
            (1, at("2023-01-31 23:55"), at("2023-02-01 00:15"), 3, 20.0),
        ],
    )


def test_undated_and_too_late_trips_are_quarantined(spark, tmp_path):
    harness = TripStreamHarness(spark, tmp_path)
    harness.land(*map(trip, ["2036-01-01", "2022-12-31", "2022-12-30 23:59:59", None]))
    totals.hourly_demand(
        harness.stream, harness.location, f"{tmp_path}/aside"
    ).catch_up(harness.checkpoint)
    assert_rows_equal(
        Table.open(spark, f"{tmp_path}/aside").read().select(PICKUP, "reason"),
        [(at("2022-12-30 23:59:59"), "too_late"), (None, "undated")],
    )


def test_trip_with_null_file_month_is_counted(spark, tmp_path):
    harness = TripStreamHarness(spark, tmp_path)
    harness.land(trip("2023-01-05 10:30", file_month=None))
    job = totals.hourly_demand(harness.stream, harness.location, f"{tmp_path}/aside")
    job.catch_up(harness.checkpoint)
    hourly_df = totals.read_hourly_demand(harness.table())
    assert_rows_equal(hourly_df, [(at("2023-01-05 10:00"), 1, 1, 10.0, 0)])


def test_attempt_is_logged_as_soon_as_both_join_sides_arrive(spark, tmp_path):
    schemas = {"tasks": TASK_RESULT_SCHEMA, "batches": BATCH_USAGE_SCHEMA}
    for name in schemas:
        (tmp_path / name).mkdir()
    streams = [
        read_parquet_stream(spark, f"{tmp_path}/{name}", schemas[name])
        for name in schemas
    ]
    job = usage.build_usage_ledger_job(*streams, f"{tmp_path}/ledger")

    def make_task_result(try_number):
        return (
            1,
            "run_1",
            "run_spark_job_c_skew",
            try_number,
            None,
            f'{{"name": "x/b{try_number}"}}',
        )

    def ingest_and_get_batch_ids(name, *rows):
        create_df(spark, schemas[name], rows).write.mode("append").parquet(
            f"{tmp_path}/{name}"
        )
        job.catch_up(f"{tmp_path}/checkpoint")
        ledger = Table.open(spark, f"{tmp_path}/ledger")
        return sorted(row.batch_id for row in ledger.read().collect())

    assert ingest_and_get_batch_ids("batches", {"batch_id": "b1"}) == []
    assert ingest_and_get_batch_ids(
        "tasks", make_task_result(1), make_task_result(2)
    ) == ["b1"]
    assert ingest_and_get_batch_ids(
        "tasks", make_task_result(1), make_task_result(2)
    ) == ["b1"]
    assert ingest_and_get_batch_ids("batches", {"batch_id": "b2"}) == ["b1", "b2"]
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()


def test_each_task_result_is_parsed_once(spark, tmp_path, capsys):
    UsageStreamHarness(spark, tmp_path).job.stream.explain()
    assert capsys.readouterr().out.count("from_json") == 1


def test_attempt_is_logged_with_first_referenced_batch(spark, tmp_path):
    harness = UsageStreamHarness(spark, tmp_path)
    # Synthetic malformed return values, none of which yields a batch ID.
    malformed_payloads = [
        None,
        "",
        "{}",
        '{"name": "a"',
        '{"name": "a"} x',
        '{"name": 1}',
        '{"name": "a/"}',
    ]
    assert (
        harness.logged_after(enumerate(malformed_payloads), ["a", "a", "1", "", None])
        == []
    )
    valid_attempts = [
        (0, '{"name": "a"}'),
        (0, '{"name": "a"}'),
        (1, '{"name": "x/a"}'),
    ]
    assert harness.logged_after(valid_attempts) == [(0, "a"), (1, "a")]
    assert harness.logged_after([(0, '{"name": "b"}')], ["a", "b"]) == [
        (0, "a"),
        (1, "a"),
    ]


@pytest.mark.parametrize("is_older, stores", [(False, 3), (True, 6)])
def test_usage_stream_snapshots_fewer_state_stores_and_resumes_legacy_state(
    spark, tmp_path, configure, is_older, stores
):
    configure("spark.sql.shuffle.partitions", 1)
    harness = UsageStreamHarness(spark, tmp_path)
    legacy_conf = {
        **ROCKSDB_STATE_STORE_CONF,
        "spark.sql.streaming.join.stateFormatVersion": "2",
    }
    with session_settings(spark, legacy_conf if is_older else {}):
        assert harness.logged_after([(1, '{"name": "a"}')], ["b"]) == []
    assert harness.logged_after([(2, '{"name": "b"}')], ["a"]) == [(1, "a"), (2, "b")]
    state_files = [file.name for file in (tmp_path / "checkpoint/state").rglob("*")]
    assert state_files.count("2.zip") == stores and "2.changelog" not in state_files


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_deduplication_shuffles_only_digests_of_stored_trips(
    spark, tmp_path, monkeypatch, configure, max_broadcast_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(combine, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    existing_trip = trip("2023-01-01")
    new_trip = trip("2023-01-01 00:00:00.000001")
    table = append_first_sightings(
        Table.open(spark, str(tmp_path)), create_trips_df(spark, [existing_trip])
    )
    with patch.object(
        Table, "write", autospec=True, side_effect=Table.write
    ) as write_spy:
        table = append_first_sightings(
            table, create_trips_df(spark, [existing_trip, new_trip, new_trip])
        )
    assert_rows_equal(
        table.read().select(PICKUP), [(existing_trip[PICKUP],), (new_trip[PICKUP],)]
    )
    plan_above_scan = physical_plan(write_spy.call_args.args[1]).partition("FileScan")[
        0
    ]
    shuffle_input_plan = plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    assert re.search(
        r"Project \[xxhash64.* AS quick_hash#\w+, .* AS digest#\d+\]",
        shuffle_input_plan,
    )


def test_large_batch_is_read_once_and_shuffled_once(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(combine, "MAX_BROADCAST_ROWS", 8000)
    january_trips, february_trips = (
        [trip(day, vendorid=vendor_id) for vendor_id in range(10_000)]
        for day in ("2023-01-09", "2023-02-09")
    )
    harness = TripStreamHarness(spark, tmp_path)
    job = dropping_repeats(harness.stream, harness.location)
    harness.land(*january_trips, february_trips[0])
    job.catch_up(harness.checkpoint)
    harness.land(*february_trips, january_trips[0])
    with task_metrics(spark) as tasks:
        job.catch_up(harness.checkpoint)

    assert harness.table().read().count() == 20_000
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) == 2 * 10_001
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 10_100
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 100, 6000, 10_000])
def test_deduplication_handles_hash_collisions_at_any_broadcast_threshold(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(combine, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    pickup_times = (None, "2023-01-09", "2023-02-09")
    existing_trips = [trip(time, extra=1.0) for time in pickup_times]
    existing_trips += [trip("2023-01-09", vendorid=vendor_id) for vendor_id in range(5)]
    # Spark's hash skips nulls, so these collide with the hashes of existing trips.
    new_trips = [trip(time, mta_tax=1.0, file_month="2023-02") for time in pickup_times]
    new_trips += [
        trip("2023-02-09", vendorid=vendor_id, file_month="2023-02")
        for vendor_id in range(2000)
    ]
    new_trips += [trip("2023-03-09", file_month="2023-02"), {"file_month": "2023-02"}]
    duplicates = [
        {**row, "file_month": "2023-03"} for row in existing_trips[:3] + new_trips
    ]

    table = Table.open(spark, str(tmp_path))
    for batch in (existing_trips, [], new_trips + duplicates):
        table = append_first_sightings(table, create_trips_df(spark, batch))
    assert_rows_equal(
        table.read().drop("month"),
        collect_sorted_rows(create_trips_df(spark, existing_trips + new_trips)),
    )


def test_digest_is_computed_only_for_trips_with_matching_hashes(spark, tmp_path):
    trips = create_trips_df(spark, [trip("2023-01-01")])
    table = append_first_sightings(Table.open(spark, str(tmp_path)), trips)
    with patch.object(
        Table, "write", autospec=True, side_effect=Table.write
    ) as write_spy:
        append_first_sightings(table, trips)
    plan = physical_plan(write_spy.call_args.args[1])
    digest_operators = [
        re.search(r"\w+", line)[0] for line in plan.splitlines() if "sha2" in line
    ]
    assert digest_operators == ["BroadcastHashJoin", "Project"]
    assert plan.index("LeftAnti") < plan.index("sha2")
