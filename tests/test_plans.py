"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, pmod

from tests.support import dataset, physical_plan
from tripmill.plans.daily.jobs import JOINS_JOB, MEMORY_JOB, SCALING_JOB, SKEW_JOB
from tripmill.plans.features.trailing import build_past_hour_features
from tripmill.plans.features.zone_days import build_daily_features
from tripmill.plans.ledger.files import judged_lines
from tripmill.plans.ledger.trends import file_duration_series
from tripmill.plans.quality.editions import diff_file_versions
from tripmill.plans.quality.trips import audit_deliveries
from tripmill.plans.revenue.reports import get_top_routes
from tripmill.plans.workspace import Workspace


@pytest.fixture(scope="module")
def work(spark):
    return Workspace(spark, dataset("sf0.001"))


@pytest.fixture(scope="module")
def table(work):
    return work.trip_table()


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 1000)


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(<.*>)", plan)))
    )


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*)\)", plan)


@pytest.mark.parametrize(
    "job, columns",
    [
        (SCALING_JOB, {"pulocationid", "payment_type", "total_amount"}),
        (SKEW_JOB, {"payment_type", "tip_amount"}),
    ],
)
def test_aggregations_prune_columns_and_partially_aggregate_before_single_shuffle(
    work, table, job, columns
):
    plan = physical_plan(job.result(table))
    assert table.schema.names == [*work.trips.columns, "month"]
    assert get_scanned_columns(plan) == columns
    assert len(get_shuffle_keys(plan)) == 1 and plan.index("Exchange") < plan.index(
        "partial_sum"
    )


def test_lookup_table_is_broadcast_only_below_threshold(work, table, configure):
    lookup_path = work.lookup_csv()
    plan = physical_plan(JOINS_JOB.result(table, lookup_path))
    assert "BroadcastHashJoin" in plan and not get_shuffle_keys(plan)
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in physical_plan(JOINS_JOB.result(table, lookup_path))


@pytest.mark.usefixtures("tiny_slices")
def test_split_running_totals_use_only_broadcast_joins(table):
    plan = physical_plan(MEMORY_JOB.result(table))
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}
    assert get_scanned_columns(plan) == {
        "pulocationid",
        "tpep_pickup_datetime",
        "fare_amount",
    }


def test_window_computes_derived_columns_after_shuffle(work):
    plan = physical_plan(build_past_hour_features(work.trips))
    assert "rint(" in plan and "rint(" not in plan.partition("Exchange")[2]


def test_month_filter_prunes_partitions(table):
    plan = physical_plan(table.read().filter("month = '2023-02'"))
    assert re.search(r"PartitionFilters: \[.*month#\d+ = 2023-02", plan)


def test_date_range_filter_is_pushed_down_to_scan(work):
    features_df = build_daily_features(
        work.trips, work.read("zones"), date(2023, 2, 8), date(2023, 2, 9)
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-02-01T00:00)" in physical_plan(
        features_df
    )


def test_audits_shuffle_full_rows_once(work):
    trips_df = work.read("trips")
    for audit_df in (
        audit_deliveries(trips_df),
        diff_file_versions(trips_df, work.read("trips_reissued")),
    ):
        assert (
            sum(
                "total_amount" in keys
                for keys in get_shuffle_keys(physical_plan(audit_df))
            )
            == 1
        )


def test_delivery_audit_aggregates_are_independent_of_file_count(work):
    def get_aggregate_functions(num_files):
        file_index = pmod(F.hash("fare_amount"), num_files)
        trips_df = work.trips.withColumn(
            "file_month", format_string("%d-01", 1900 + file_index)
        )
        plan = re.sub(r"#\d+", "", physical_plan(audit_deliveries(trips_df)))
        return re.findall(r"functions=\[(.*?)\]", plan)

    assert get_aggregate_functions(3) == get_aggregate_functions(120) != []


def test_rankings_apply_window_group_limit_before_shuffle(work):
    plan = physical_plan(get_top_routes(work.read("trips"), work.read("zones")))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("parse", [judged_lines, file_duration_series])
def test_ledger_files_are_shuffled_once_before_explode(work, parse):
    plan = physical_plan(parse(work.read("log_files")))
    assert len(get_shuffle_keys(plan)) == 1 and plan.index("posexplode") < plan.index(
        "Exchange"
    )
