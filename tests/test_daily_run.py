from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import ArithmeticException

from tests.support import (
    assert_rows_equal,
    at,
    collect_sorted_rows,
    task_metrics,
    trip,
    create_trips_df,
)
from tripmill.cli import main
from tripmill.errors import MissingInputError
from tripmill.plans.daily.jobs import (
    DAILY_JOBS,
    JOINS_JOB,
    MEMORY_JOB,
    SCALING_JOB,
    SKEW_JOB,
    running_fare,
)
from tripmill.plans.daily.run import Deployment, run_day
from tripmill.plans.table import trip_table
from tripmill.schemas import JOB_TYPES
from tripmill.sources.ledger_csv import CsvLedger
from tripmill.sources.outputs import OutputStore
from tripmill.sources.raw_files import export_monthly_files
from tripmill.sources.table import Table


@pytest.fixture
def deployment(spark, tmp_path):
    trips_df = create_trips_df(
        spark, [trip("2023-01-09"), trip("2023-02-09", file_month="2023-02")]
    )
    raw_df = trips_df.withColumnRenamed("pulocationid", "PULocationID")
    export_monthly_files(raw_df, f"{tmp_path}/raw", ["2023-01", "2023-02"])
    lookup_csv = '"LocationID","Borough","Zone","service_zone"\n1,"North",,\n'
    (tmp_path / "zones.csv").write_text(lookup_csv)
    names = ("raw", "zones.csv", "trips", "output", "ledger", "progress")
    return Deployment(*(str(tmp_path / name) for name in names))


@pytest.fixture
def outputs(spark, deployment):
    return OutputStore(spark, deployment.output_folder)


@pytest.fixture
def ledger(spark, deployment):
    return CsvLedger(spark, deployment.ledger_folder)


def make_failing_job(job):
    def raise_error(*_):
        raise RuntimeError("stopped")

    return replace(job, compute=raise_error)


def create_trip_table(spark, deployment, trips):
    return trip_table.create_from_trips(
        spark, deployment.table_location, create_trips_df(spark, trips)
    )


def test_running_fare_includes_ties_skips_null_fares_and_orders_null_pickups_first(
    spark,
):
    fares = [
        (None, None),
        ("2023-01-01", 0.1),
        ("2023-01-01", 0.2),
        ("2023-02-01", None),
    ]
    trips_df = create_trips_df(
        spark, [trip(pickup, fare_amount=fare) for pickup, fare in fares]
    )
    expected_totals = [None, 0.3, 0.3, 0.3]
    assert_rows_equal(
        running_fare(trips_df),
        [
            (1, at(pickup), fare, total)
            for (pickup, fare), total in zip(fares, expected_totals)
        ],
    )


def test_each_job_is_logged_once_with_its_duration(spark, deployment, ledger):
    assert run_day(spark, deployment, "20230101") == list(DAILY_JOBS)
    assert run_day(spark, deployment, "20230101") == []
    assert_rows_equal(
        ledger.read().selectExpr("run_id", "job_type", "duration_seconds > 0"),
        [("run_20230101", job_type, True) for job_type in JOB_TYPES],
    )


def test_restart_skips_completed_jobs_and_overwrites_partial_output(
    spark, deployment, outputs, ledger
):
    with pytest.raises(RuntimeError):
        run_day(
            spark,
            deployment,
            "20230102",
            [JOINS_JOB, SCALING_JOB, make_failing_job(SKEW_JOB), MEMORY_JOB],
            False,
        )
    assert not ledger.exists
    joins_output_files = outputs.read("joins", "20230102").inputFiles()

    # Simulate the truncated file that a killed writer would leave behind.
    partial_dir = Path(outputs.path("skew", "20230102"))
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-00000.parquet").write_bytes(b"PAR1")
    with pytest.raises(MissingInputError, match="no finished output"):
        outputs.read("skew", "20230102")
    trip_table.delete_months(Table.open(spark, deployment.table_location), {"2023-01"})

    assert run_day(spark, deployment, "20230102") == [SKEW_JOB, MEMORY_JOB]
    assert outputs.read("joins", "20230102").inputFiles() == joins_output_files
    assert_rows_equal(outputs.read("skew", "20230102"), [(1, 2.0, 2)])
    assert ledger.read().count() == 4


def test_failing_job_does_not_block_concurrent_jobs(spark, deployment, ledger):
    with pytest.raises(RuntimeError):
        run_day(
            spark,
            deployment,
            "20230101",
            [make_failing_job(JOINS_JOB), SCALING_JOB, SKEW_JOB, MEMORY_JOB],
        )
    assert not ledger.exists
    assert run_day(spark, deployment, "20230101") == [JOINS_JOB]


def test_four_jobs_share_three_table_scans(spark, deployment):
    create_trip_table(spark, deployment, [trip("2023-01-09")] * 1000)
    with task_metrics(spark) as tasks:
        run_day(spark, deployment, "20230101")
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) // 1000 == 3


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("copies", [0, 3])
def test_combined_run_matches_standalone_job_output(spark, deployment, outputs, copies):
    trips = [
        trip("2023-01-01", tip_amount=0.1),
        trip("2023-01-02", tip_amount=None, total_amount=-12.0),
        trip("2023-01-02", pulocationid=2, tip_amount=0.29, total_amount=None),
        trip(None, pulocationid=None, tip_amount=1_000_000_000.07),
        trip(None, payment_type=2, tip_amount=None),
        {"file_month": "2023-01"},
    ]
    table = create_trip_table(spark, deployment, trips * copies)
    run_day(spark, deployment, "20230101")
    for job in DAILY_JOBS:
        combined_df = outputs.read(job.output_name, "20230101")
        standalone_df = job.result(table, deployment.lookup_path)
        assert (combined_df.dtypes, collect_sorted_rows(combined_df)) == (
            standalone_df.dtypes,
            collect_sorted_rows(standalone_df),
        )


def test_infinite_tip_fails_only_the_skew_job(spark, deployment, outputs):
    create_trip_table(spark, deployment, [trip("2023-01-09", tip_amount=float("inf"))])
    with pytest.raises(ArithmeticException):
        run_day(spark, deployment, "20230101")
    completed_jobs = [
        job for job in DAILY_JOBS if outputs.is_complete(job.output_name, "20230101")
    ]
    assert completed_jobs == [JOINS_JOB, SCALING_JOB, MEMORY_JOB]


@pytest.mark.parametrize("run_date", ["", "..", "2023-01-01", "2023011", "20230230"])
def test_output_path_rejects_invalid_run_date(spark, run_date):
    with pytest.raises(ValueError):
        OutputStore(spark, "output").path("joins", run_date)


def test_cli_runs_daily_jobs_and_generates_reports(
    spark, deployment, outputs, tmp_path, capsys
):
    report_args = [
        "report",
        "--ledger",
        deployment.ledger_folder,
        "--save-to",
        f"{tmp_path}/report",
    ]
    assert main(report_args) == 1
    assert "There is no ledger" in capsys.readouterr().err

    path_args = [
        f"--{name}={tmp_path}/{name}"
        for name in ("raw", "output", "ledger", "progress")
    ]
    path_args += [
        "--lookup",
        deployment.lookup_path,
        "--table",
        deployment.table_location,
    ]
    for run_date in ("20230101", "20230102"):
        assert main(["daily-run", "--run-date", run_date, *path_args]) == 0
    assert_rows_equal(
        outputs.read("joins", "20230102").select("pickupborough"), [("North",)] * 2
    )

    assert main(report_args) == 0
    points_df = spark.read.parquet(f"{tmp_path}/report").filter(
        "job_type = 'job_c_skew'"
    )
    assert_rows_equal(
        points_df.select("point_no", "run_number"), [(1, 20230101), (2, 20230102)]
    )

    assert main([*report_args[:-1], f"{tmp_path}/matrix", "--view", "matrix"]) == 0
    runs_df = (
        spark.read.parquet(f"{tmp_path}/matrix").dropna().select("run_id", "run_number")
    )
    assert_rows_equal(runs_df, [("run_20230101", 1), ("run_20230102", 2)])
