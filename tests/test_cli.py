"""End-to-end tests that run CLI commands against files and tables, as a scheduler would."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from tests.support import assert_rows_equal, dataset, trip, create_trips_df
from tripmill.catalog import discover_queries
from tripmill.cli import main
from tripmill.cli.streams import STREAMS
from tripmill.sources.raw_files import export_monthly_files
from tripmill.sources.table import Table

# Each trip has a unique vendorid, which serves as its row ID in these tests.
TRIPS = [
    trip("2023-05-09", vendorid=1, file_month="2023-05"),
    trip("2023-06-09", vendorid=2, file_month="2023-06"),
    trip("2023-06-10", vendorid=3, file_month="2023-06", pulocationid=9),
    trip("2023-07-09", vendorid=4, file_month="2023-07"),
]


@pytest.fixture
def files(spark, tmp_path):
    (tmp_path / "lookup").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,,\nx,,,\n"
    )
    months = ["2023-05", "2023-06", "2023-07"]
    paths = export_monthly_files(
        create_trips_df(spark, TRIPS), f"{tmp_path}/raw", months
    )
    return {month: {"file": path, "file_month": month} for month, path in paths.items()}


@pytest.fixture
def run(spark, tmp_path):
    """Return a command runner. Each extra positional name becomes ``--name=<tmp_path>/name``."""

    def run_command(command, *path_options, status=0, **options):
        options |= {name: tmp_path / name for name in path_options}
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([command, *flags]) == status

    return run_command


@pytest.fixture
def result(spark, run, tmp_path_factory):
    """Return a function that runs a command and reads its saved output as a DataFrame."""

    def run_and_read(command, *path_options, **options):
        path = tmp_path_factory.mktemp("result") / "rows"
        run(command, *path_options, save_to=path, **options)
        return spark.read.parquet(str(path))

    return run_and_read


def test_table_lifecycle(spark, run, result, files, tmp_path, capsys):
    def read_vendor_ids():
        return sorted(row.vendorid for row in result("read-table", "table").collect())

    run("create-table", "table", **files["2023-05"])
    run("append-file", "table", **files["2023-06"])
    run("slide-window", "table", window_months=2, **files["2023-07"])
    assert read_vendor_ids() == [2, 3, 4]

    reissue_options = {"file": f"{tmp_path}/reissue", "file_month": "2023-06"}
    reissued_df = create_trips_df(spark, [trip("2023-06-11", vendorid=5)]).drop(
        "file_month"
    )
    reissued_df.write.parquet(reissue_options["file"])
    run("merge-file", "table", **reissue_options)
    run("compact", "table")
    assert read_vendor_ids() == [2, 3, 4, 5]
    run("replace-file", "table", **reissue_options)
    run("delete-month", "table", month="2023-07")
    assert read_vendor_ids() == [5]

    run("list-obsolete", "table", keep_versions=2)
    obsolete_paths = map(Path, capsys.readouterr().out.splitlines())
    obsolete_partitions = {
        file.parent.name for path in obsolete_paths for file in path.rglob("*.parquet")
    }
    assert (
        "month=2023-05" in obsolete_partitions
        and "month=2023-07" not in obsolete_partitions
    )


def test_validates_file_against_new_zone_table(result, files):
    zones_df = result("merge-zones", "zones", "lookup", "quarantine")
    assert_rows_equal(zones_df, [(1, "North", None, None, "inserted")])
    assert_rows_equal(
        result("validate-file", "zones", "validated", **files["2023-06"]),
        [("2023-06", "ok", 1, 12.0), ("2023-06", "unknown_zone", 1, 12.0)],
    )


@pytest.mark.usefixtures("files")
def test_daily_steps_with_custom_schedule(run, result, tmp_path):
    schedule = {
        "first_file": "2023-05",
        "appends": {"7": "2023-06"},
        "deletes": {"8": "2023-05"},
    }
    (tmp_path / "schedule").write_text(json.dumps(schedule))
    for run_date in ("20230707", "20230708"):
        run("daily-change", "table", "raw", "schedule", run_date=run_date)
    assert result("read-table", "table", run_date="20230707").count() == 3

    for job in ("joins", "scaling", "memory"):
        run("daily-job", "table", "output", "lookup", job=job, run_date="20230708")
    discrepancies_df = result("check-outputs", "output", run_date="20230708")
    assert_rows_equal(discrepancies_df, [(9, 0, 1, 1, 12.0, 10.0, False)])
    summary_df = result("refresh-revenue", "table", "summary")
    assert_rows_equal(summary_df, [(1, 1, 1, 12.0, 2.0), (9, 1, 1, 12.0, 2.0)])


def test_extend_running_fare_is_idempotent_per_file(run, result, files):
    for month in ("2023-07", "2023-05", "2023-05"):
        run("extend-running-fare", "table", **files[month])
    totals_df = result("read-table", "table").select("month", "running_total_fare")
    assert_rows_equal(totals_df, [("2023-05", 10.0), ("2023-07", 20.0)])


@pytest.mark.usefixtures("files")
@pytest.mark.parametrize("stream", STREAMS)
def test_each_trip_stream_populates_its_table(spark, run, tmp_path, stream):
    path_options = ("checkpoint", "table", "side_table", "lookup")
    run("stream-trips", *path_options, stream=stream, inbox=tmp_path / "raw")
    assert not Table.open(spark, f"{tmp_path}/table").read().isEmpty()


def test_reports_from_single_ledger_file(result, tmp_path):
    durations = [10, 8, 8, 8, 8, 40]
    lines = [
        f"run_{n},job_c_skew,b{n},{duration},0\n"
        for n, duration in enumerate(durations, 7)
    ]
    (tmp_path / "ledger").write_text("".join(lines))
    stability_df = result("report", "ledger", view="stability")
    assert_rows_equal(
        stability_df.select("run_count", "last_over_baseline"), [(6, 4.0)]
    )
    regressions_df = result("report", "ledger", view="regressions")
    assert_rows_equal(regressions_df.select("run_id", "times_usual"), [("run_12", 5.0)])


@pytest.mark.parametrize(
    "text",
    [
        "[",
        "[]",
        "{}",
        '{"first_file": "May"}',
        '{"first_file": "2023-05", "append": {}}',
    ],
)
def test_rejects_invalid_schedule(run, tmp_path, capsys, text):
    (tmp_path / "schedule").write_text(text)
    run("daily-change", "table", "raw", "schedule", run_date="20230101", status=1)
    assert "is not valid" in capsys.readouterr().err


def test_rejects_malformed_month_instead_of_matching_no_rows(run, capsys):
    run("delete-month", "table", month="2023-1", status=1)
    assert "YYYY-MM" in capsys.readouterr().err


def test_lists_every_query_with_its_description(run, capsys):
    run("list-queries")
    stdout = capsys.readouterr().out
    for name, query in discover_queries().items():
        assert f"{name}\n    {query.__doc__.splitlines()[0]}\n" in stdout


def test_runs_in_subprocess_without_spark_config(tmp_path, pytestconfig):
    query_args = [
        "run-query",
        "--query=import_log_files",
        f"--data={dataset('sf0.001')}",
    ]
    subprocess.run(
        [sys.executable, "-m", "tripmill", *query_args, f"--save-to={tmp_path}/lines"],
        cwd=pytestconfig.rootpath,
        env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)},
        check=True,
        timeout=300,
    )
    assert (tmp_path / "lines" / "_SUCCESS").exists()
