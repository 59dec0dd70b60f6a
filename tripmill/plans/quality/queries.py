"""End-to-end data quality jobs that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.daily.jobs import JOINS_JOB, MEMORY_JOB, SCALING_JOB, run_job
from tripmill.plans.quality import editions, profiles
from tripmill.plans.quality.lookup import compute_join_coverage, validate_lookup_rows
from tripmill.plans.quality.reconcile import reconcile_trip_counts
from tripmill.plans.quality.trips import audit_billing, audit_deliveries, validate
from tripmill.plans.workspace import RUN_DATES, Workspace
from tripmill.session import run_concurrently
from tripmill.sources.frames import read_dataset
from tripmill.sources.zone_csv import read_zone_lookup


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trips and return trip counts and revenue per file and verdict.

    The daily jobs do not validate their input, so this shows how much revenue comes from invalid
    rows.
    """
    workspace = Workspace(spark, data_dir)
    return validate(
        workspace.trips, workspace.read("zones"), workspace.path("validated")
    ).summary


def validate_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows in the zone CSV that would cause the join to drop or duplicate trips.

    A single duplicate ID doubles that zone's trips. Returns one row per CSV row.
    """
    return validate_lookup_rows(
        read_zone_lookup(spark, Workspace(spark, data_dir).lookup_csv())
    )


def audit_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones whose trips the borough join drops or duplicates, and lookup zones with no trips.

    This accounts for the full row count difference between the join output and the table. Returns
    one row per zone with a finding.
    """
    trips = read_dataset(spark, data_dir, "trips")
    return compute_join_coverage(trips, read_dataset(spark, data_dir, "zone_lookup"))


def audit_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-month, duplicate and previously delivered rows in each monthly file.

    This shows how long a month's metrics keep changing and how much double counting they include.
    Returns one row per file and pickup month.
    """
    return audit_deliveries(read_dataset(spark, data_dir, "trips"))


def audit_billed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips whose total differs from the sum of its eight components, per file and vendor.

    A recurring discrepancy for one vendor suggests that its meters omit or double-count a charge.
    """
    return audit_billing(read_dataset(spark, data_dir, "trips"))


def diff_reissued_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row-level diff between a loaded file and its reissued version.

    Run this to preview the effect of replacing the file. A corrected trip appears twice: once with
    its old values and once with its new values.
    """
    trips = read_dataset(spark, data_dir, "trips")
    return editions.diff_file_versions(
        trips, read_dataset(spark, data_dir, "trips_reissued")
    )


def reissue_changes_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that changed in each column of a reissued file.

    This shows which outputs the correction makes stale. Returns one row per file and column.
    """
    trips = read_dataset(spark, data_dir, "trips")
    return editions.count_changes_by_column(
        trips, read_dataset(spark, data_dir, "trips_reissued")
    )


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, negative and distinct counts and the range per file and numeric column.

    Use this to catch an all-null column or a change of units before loading the file.
    """
    return profiles.profile_columns(read_dataset(spark, data_dir, "trips"))


def volume_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table size after each daily change and the difference from the previous run.

    A job's cost is only meaningful relative to its input row count. Returns one row per run.
    """
    return profiles.compute_volume_per_run(
        read_dataset(spark, data_dir, "trips"), len(RUN_DATES)
    )


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew in the join, grouping and sort keys used by the daily jobs.

    Use this to detect hot keys before they affect a job. Returns one row per key, for each file
    and overall.
    """
    return profiles.profile_key_skew(read_dataset(spark, data_dir, "trips"))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in keys and amounts between consecutive files.

    Settings and models tuned for one month may not suit a month with a different distribution.
    Returns one row per file and column.
    """
    return profiles.compute_drift_between_files(read_dataset(spark, data_dir, "trips"))


def reconcile_job_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the join, revenue and running-total outputs and reconcile them per zone.

    All three jobs read the same trips, so a count mismatch means that one of them dropped or
    duplicated rows.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.trip_table()
    lookup_path = workspace.lookup_csv()
    run_date = RUN_DATES[0]
    run_concurrently(
        spark,
        lambda job: run_job(
            spark, job, table.location, workspace.outputs.folder, run_date, lookup_path
        ),
        [JOINS_JOB, SCALING_JOB, MEMORY_JOB],
    )
    return reconcile_trip_counts(workspace.outputs, run_date)
