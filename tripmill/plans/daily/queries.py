"""End-to-end entry points for the daily jobs on a dataset folder. Results are read back from storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tripmill.plans.daily.controls import compute_control_totals
from tripmill.plans.daily.drill import run_with_injected_failure
from tripmill.plans.daily.jobs import (
    DAILY_JOBS,
    JOINS_JOB,
    MEMORY_JOB,
    SCALING_JOB,
    SKEW_JOB,
    Job,
    run_job,
)
from tripmill.plans.daily.run import Deployment, run_day, format_run_id
from tripmill.plans.table import trip_table
from tripmill.plans.workspace import RUN_DATES, Workspace
from tripmill.sources.frames import create_literal_df


def enrich_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join job: enrich each trip with its pickup borough from the zone lookup CSV.

    Reports group by borough, but trips only carry a zone id. Returns one row per trip and matching
    lookup row; ``audit_join_coverage`` reports trips that do not have exactly one match.
    """
    return _run_on_all_trips(Workspace(spark, data_dir), JOINS_JOB)


def revenue_by_zone_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scaling job: aggregate revenue and trip count by pickup zone and payment type.

    Cost scales with table size. Refunds are included, and null keys form their own groups.
    """
    return _run_on_all_trips(Workspace(spark, data_dir), SCALING_JOB)


def tip_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the skew job: compute the average tip and trip count by payment type.

    Most trips are paid by card, so the grouping key is heavily skewed. Trips with a null tip are
    counted but excluded from the average.
    """
    return _run_on_all_trips(Workspace(spark, data_dir), SKEW_JOB)


def running_fare_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the memory job: compute the running fare total per pickup zone, ordered by pickup time.

    This is the only daily job that sorts the whole table. Returns one row per trip.
    """
    return _run_on_all_trips(Workspace(spark, data_dir), MEMORY_JOB)


def overwrite_run_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue outputs for two run dates, then rerun the later date without January's trips.

    A rerun must fully overwrite its previous output and leave other dates unchanged. Returns one
    row per run date, zone and payment type.
    """
    workspace = Workspace(spark, data_dir)
    trips = trip_table.with_month(workspace.trips)
    runs = [
        ("20230102", trips.filter(col("file_month").isin("2023-01", "2023-02"))),
        ("20230103", trips),
        ("20230103", trips.filter(~col("month").eqNullSafe("2023-01"))),
    ]
    for run_date, input_df in runs:
        workspace.outputs.write(
            SCALING_JOB.output_name, run_date, SCALING_JOB.compute(input_df)
        )
    return workspace.outputs.read_runs(
        SCALING_JOB.output_name, ["20230102", "20230103"]
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute five full daily runs and return the row count and control total of each output.

    The runs create the table, append to it twice, delete January and finally make no change.
    Returns one row per run date and output.
    """
    workspace = Workspace(spark, data_dir)
    deployment = _build_deployment(workspace)
    for run_date in RUN_DATES:
        run_day(spark, deployment, run_date)
    return compute_control_totals(workspace.outputs, RUN_DATES)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by failing the third run while it writes its third output, then resuming.

    Returns one row per output, with its control totals, whether it was written on restart, and its
    ledger line count.
    """
    workspace = Workspace(spark, data_dir)
    deployment = _build_deployment(workspace)
    run_date = "20230103"
    trip_table.append_files(
        workspace.table("trips"), workspace.read_file, "2023-01", "2023-02"
    )
    run_with_injected_failure(spark, deployment, run_date, at=SKEW_JOB)
    resumed_jobs = run_day(spark, deployment, run_date)

    jobs = create_literal_df(
        spark,
        [(job.job_type, job.output_name, job in resumed_jobs) for job in DAILY_JOBS],
        "job_type string, output_name string, written_on_restart boolean",
    )
    ledger_lines = workspace.ledger.read().filter(
        col("run_id") == format_run_id(run_date)
    )
    outcomes = (
        jobs.join(ledger_lines, "job_type", "left")
        .groupBy("output_name", "written_on_restart")
        .agg(count("run_id").alias("ledger_lines"))
    )
    return (
        compute_control_totals(workspace.outputs, [run_date])
        .drop("run_date")
        .join(outcomes, "output_name")
    )


def _run_on_all_trips(workspace: Workspace, job: Job) -> DataFrame:
    table = workspace.trip_table()
    lookup_path = workspace.lookup_csv() if job.needs_lookup else None
    return run_job(
        workspace.spark,
        job,
        table.location,
        workspace.outputs.folder,
        RUN_DATES[0],
        lookup_path,
    )


def _build_deployment(workspace: Workspace) -> Deployment:
    return Deployment(
        raw_location=workspace.trip_archive,
        lookup_path=workspace.lookup_csv(),
        table_location=workspace.table_location,
        output_folder=workspace.outputs.folder,
        ledger_folder=workspace.ledger.folder,
        progress_folder=workspace.path("progress"),
    )
