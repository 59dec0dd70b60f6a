"""Tests for data profiles, revenue reports and features against hand-computed expected rows."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    task_metrics,
    trip,
    create_trips_df,
)
from tripmill.plans.features.trailing import build_past_hour_features
from tripmill.plans.features.zone_days import build_daily_features
from tripmill.plans.quality import profiles
from tripmill.plans.quality.trips import audit_deliveries
from tripmill.plans.revenue import reports
from tripmill.schemas import PICKUP, ZONE_SCHEMA

JAN, FEB, MAR = "2023-01", "2023-02", "2023-03"
THREE_FILE_TRIPS = [
    trip("2023-01-05"),
    trip(None, pulocationid=None),
    trip("2023-01-31", file_month=FEB),
    trip("2023-02-01", file_month=FEB, pulocationid=2, total_amount=None),
]


@pytest.fixture
def zones(spark):
    return create_df(
        spark, ZONE_SCHEMA, [(1, "North", "One", None), (2, None, "Two", None)]
    )


def test_column_profile_counts_distinct_null_and_negative_values(spark):
    trips = create_trips_df(
        spark, [trip(None, fare_amount=fare) for fare in (5.0, 5.0, -2.0, None)]
    )
    profile_df = profiles.profile_columns(trips).filter(
        "column_name IN ('fare_amount', 'extra')"
    )
    expected = [
        (JAN, "fare_amount", 4, 1, 1, 2, -2.0, 5.0),
        (JAN, "extra", 4, 4, 0, 0, None, None),
    ]
    assert_rows_equal(profile_df, expected)


def test_volume_drops_january_pickups_from_all_files_but_keeps_undated_trips(spark):
    assert_rows_equal(
        profiles.compute_volume_per_run(create_trips_df(spark, THREE_FILE_TRIPS), 4),
        [
            (1, 2, 1, None, None),
            (2, 4, 2, 2, 100.0),
            (3, 4, 2, 0, 0.0),
            (4, 2, 1, -2, -50.0),
        ],
    )


def test_skew_profile_counts_null_as_a_key(spark):
    trips = create_trips_df(
        spark, [trip(None, pulocationid=zone) for zone in (1, 1, 1, None)]
    )
    profile_df = profiles.profile_key_skew(trips, ["pulocationid"])
    expected_stats = ("pulocationid", 2, 4, 3, 2.0, 1.5, 0.75)
    assert_rows_equal(profile_df, [("all", *expected_stats), (JAN, *expected_stats)])


def test_drift_is_measured_against_previous_available_file(spark):
    values = [(JAN, 1, 1.0), (JAN, 1, 2.0), (MAR, 1, 2.0), (MAR, 1, 3.0), (MAR, 1, 3.0)]
    rows = [
        trip(None, file_month=month, payment_type=payment, fare_amount=fare)
        for month, payment, fare in values
    ]
    rows += [trip(None, file_month=MAR, payment_type=None, fare_amount=None)]
    trips = create_trips_df(spark, rows)
    assert_rows_equal(
        profiles.compute_drift_between_files(
            trips, ["payment_type"], ["fare_amount", "extra"]
        ),
        [
            (MAR, JAN, "payment_type", 0.25),
            (MAR, JAN, "fare_amount", 2 / 3),
            (MAR, JAN, "extra", None),
        ],
    )


def test_delivery_audit_distinguishes_duplicates_from_resent_rows_at_microsecond_precision(
    spark,
):
    original = trip("2023-01-31 23:00", tip_amount=0.0)
    resent = original | {"file_month": MAR, "tip_amount": -0.0}
    near_duplicates = [
        trip("2023-01-31 23:00:00.000001", file_month=MAR, tip_amount=0.0)
    ]
    near_duplicates += [resent | {"tip_amount": None, "tolls_amount": 0.0}]
    audit_df = audit_deliveries(
        create_trips_df(spark, [original, original, resent, resent, *near_duplicates])
    )
    assert_rows_equal(audit_df, [(JAN, JAN, 0, 2, 1, 0), (MAR, JAN, 2, 4, 1, 2)])


def create_undated_trips_df(spark, row_count, vendor_expr):
    """Create a single partition of undated trips alternating between the January and March files."""
    return spark.range(0, row_count, numPartitions=1).select(
        when(col("id") % 2 == 0, JAN).otherwise(MAR).alias("file_month"),
        lit(None).cast("timestamp_ntz").alias(PICKUP),
        expr(vendor_expr).alias("vendorid"),
    )


def test_delivery_audit_task_memory_does_not_grow_with_input_size(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)

    def measure_peak_memory(row_count):
        with task_metrics(spark) as tasks:
            audit_df = audit_deliveries(
                create_undated_trips_df(spark, row_count, "id div 2")
            )
            half = row_count // 2
            assert_rows_equal(
                audit_df,
                [(JAN, None, None, half, 0, 0), (MAR, None, None, half, 0, half)],
            )
        scan_tasks = [task for task in tasks if task["Input Metrics"]["Records Read"]]
        assert (
            max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
            < 550_000
        )
        return max(task["Peak Execution Memory"] for task in scan_tasks)

    assert measure_peak_memory(800_000) <= measure_peak_memory(100_000)


def test_delivery_audit_counts_heavily_duplicated_trip_without_shuffle_skew(spark):
    trips = create_undated_trips_df(spark, 100_008, "if(id < 100000, null, id div 4)")
    with task_metrics(spark) as tasks:
        assert_rows_equal(
            audit_deliveries(trips),
            [
                (JAN, None, None, 50_004, 50_001, 0),
                (MAR, None, None, 50_004, 50_001, 50_004),
            ],
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) <= 10
    )


def test_revenue_diff_reports_added_changed_and_removed_groups(spark):
    assert_rows_equal(
        reports.diff_revenue_between_runs(
            create_trips_df(spark, THREE_FILE_TRIPS), [2, 3, 4]
        ),
        [
            (2, 1, 1, "changed", 1, 2, 12.0, 24.0),
            (2, 2, 1, "added", 0, 1, None, None),
            (4, 1, 1, "removed", 2, 0, 24.0, None),
        ],
    )


def test_reversal_cancels_one_charge_of_matching_amount(spark):
    rows = [
        trip("2023-01-01", total_amount=amount)
        for amount in (12.0, 12.0, -12.0, -5.0, 0.0)
    ]
    assert_rows_equal(
        reports.compute_net_revenue(create_trips_df(spark, rows)),
        [(1, 1, 1, 12.0, 1, 1)],
    )


def test_rollup_distinguishes_null_borough_from_subtotal(spark, zones):
    rows = [trip("2023-01-01"), trip("2023-01-02", pulocationid=2, tip_amount=None)]
    rows += [trip("2023-01-03", pulocationid=9)]
    assert_rows_equal(
        reports.rollup_by_borough(create_trips_df(spark, rows), zones),
        [
            (3, JAN, "North", 1, 1, 12.0, 2.0),
            (3, JAN, None, 1, 1, 12.0, None),
            (2, JAN, "North", None, 1, 12.0, 2.0),
            (2, JAN, None, None, 1, 12.0, None),
            (1, JAN, None, None, 2, 24.0, 2.0),
            (0, None, None, None, 2, 24.0, 2.0),
        ],
    )


def test_top_routes_breaks_ties_by_lowest_zone_id(spark, zones):
    routes = [(2, 6.0), (2, 6.0), (1, 12.0), (1, None), (9, 99.0)]
    rows = [
        trip(None, dolocationid=zone, total_amount=amount) for zone, amount in routes
    ]
    top_routes_df = reports.get_top_routes(create_trips_df(spark, rows), zones, count=1)
    assert_rows_equal(
        top_routes_df, [("North", 1, 1, "One", 1, "North", "One", 1, 12.0)]
    )


def test_tip_percentiles_use_linear_interpolation(spark):
    rows = [trip(None, tip_amount=tip) for tip in (0.0, 1.0, 3.0, None)]
    rows += [trip(None, fare_amount=0.0)]
    percentiles_df = reports.compute_tip_rate_percentiles(create_trips_df(spark, rows))
    assert_rows_equal(percentiles_df, [(1, 3, 0.05, 0.1, 0.26, 0.296)])


def test_past_hour_window_includes_lower_bound_and_excludes_ties(spark):
    times = ["10:00:00", "10:00:00", "11:00:00", "11:00:01"]
    rows = [trip(f"2023-01-01 {time}") for time in times] + [trip(None)]
    assert_rows_equal(
        build_past_hour_features(create_trips_df(spark, rows)).drop(
            "pulocationid", "fare_amount"
        ),
        [
            *[(at("2023-01-01 10:00"), 0, None, None)] * 2,
            (at("2023-01-01 11:00"), 2, 20.0, 3600.0),
            (at("2023-01-01 11:00:01"), 1, 10.0, 1.0),
            (None, None, None, None),
        ],
    )


def test_daily_features_fill_missing_days_and_look_back_before_start_date(spark, zones):
    rows = [
        trip("2022-12-25"),
        trip("2022-12-26"),
        trip("2023-01-01"),
        trip("2023-01-02"),
    ]
    rows += [trip("2023-01-01 23:59", payment_type=2, tip_amount=0.0)]
    day = date(2023, 1, 1)
    assert_rows_equal(
        build_daily_features(create_trips_df(spark, rows), zones, day, day),
        [
            (1, day, "North", 2, 24.0, 1.0, 0.5, 3, 36.0, 1),
            (2, day, None, 0, 0.0, None, None, 0, 0.0, 0),
        ],
    )
