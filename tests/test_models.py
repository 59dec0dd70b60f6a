from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_rows_equal,
    dataset,
    create_df,
    collect_sorted_rows,
    run_sql,
    trip,
    create_trips_df,
)
from tripmill.plans.ledger.entries import get_lines_with_run_size
from tripmill.plans.models import cash, demand, queries, tips, usage
from tripmill.plans.models.attribution import attribute_usage_change
from tripmill.plans.models.tariff import fit_tariffs, find_off_tariff_trips
from tripmill.schemas import BATCH_USAGE_SCHEMA, DROPOFF, JOB_TYPES, PICKUP
from tripmill.sources.frames import read_dataset
from tripmill.sources.table import Table

LINE_SCHEMA = """
    deployment_id long, line_no long, run_id string, job_type string, batch_id string,
    duration_seconds double, total_dcu_hours double
"""
RUN_SCHEMA = (
    "deployment_id long, run_id string, run_date string, input_rows long, tuned boolean"
)

parametrize_sizes = pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])


def read_trips(size: str) -> pd.DataFrame:
    return pd.read_parquet(f"{dataset(size)}/trips.parquet")


@parametrize_sizes
def test_tip_model_beats_mean_baseline_on_holdout_month(spark, size):
    card_trips = read_trips(size).query(
        "payment_type == 1 & 0 < fare_amount <= 500 & tip_amount >= 0"
    )
    result = queries.predict_card_tip(spark, dataset(size)).toPandas()

    assert len(result) == (card_trips.file_month == "2023-03").sum()
    assert np.isfinite(result.predicted_tip).all() and (result.predicted_tip >= 0).all()
    mean_tip = card_trips[card_trips.file_month < "2023-03"].tip_amount.mean()
    mae = (result.predicted_tip - result.tip_amount).abs().mean()
    assert mae <= 0.6 * (result.tip_amount - mean_tip).abs().mean()


def test_tip_model_fits_per_zone_rates_only_for_high_volume_zones(spark, tmp_path):
    training_trips = (
        [trip(None, pulocationid=1, tip_amount=3.0)] * 200
        + [trip(None, pulocationid=None, tip_amount=1.0)] * 300
        + [trip(None, pulocationid=2, tip_amount=9.0)]
    )
    model = tips.train_tip_model(
        Table.open(spark, str(tmp_path)), create_trips_df(spark, training_trips)
    )
    fares = [(zone, 20.0) for zone in (1, 2, 3, None)]
    test_df = create_df(spark, "pulocationid long, fare_amount double", fares)
    assert_rows_equal(
        tips.with_predicted_tip(test_df, model),
        [(1, 20.0, 6.0), (2, 20.0, 2.0), (3, 20.0, 2.0), (None, 20.0, 2.0)],
    )


@pytest.mark.parametrize(
    "size, least_area", [("sf0.001", 0.5), ("sf0.01", 0.62), ("sf0.1", 0.62)]
)
def test_cash_model_exceeds_min_auc_on_holdout_month(spark, size, least_area):
    holdout_trips = read_trips(size).query("file_month == '2023-03'")
    result = queries.predict_cash_payment(spark, dataset(size)).toPandas()

    assert len(result) == holdout_trips.payment_type.fillna(0).isin([0, 1, 2]).sum()
    assert result.cash_probability.between(0, 1).all()
    labeled = result[result.payment_type.isin([1, 2])]
    is_cash = labeled.payment_type == 2
    mean_rank = labeled.cash_probability.rank()[is_cash].mean()
    assert (mean_rank - (is_cash.sum() + 1) / 2) / (~is_cash).sum() > least_area


def test_cash_model_handles_null_features_and_avoids_label_leakage(spark):
    training_trips = [
        trip(None, pulocationid=zone, payment_type=zone) for zone in (1, 2)
    ] * 50
    model = cash.train_cash_model(create_trips_df(spark, training_trips))
    test_trips = [
        trip(None, pulocationid=1),
        trip(None, pulocationid=1, payment_type=2, tip_amount=0.0, total_amount=10.0),
        trip(None, pulocationid=2),
        {"file_month": "2023-03"},
    ]
    scored_rows = cash.with_cash_probability(
        create_trips_df(spark, test_trips), model
    ).collect()
    p_card_zone, p_card_zone_paid_cash, p_cash_zone, p_null_features = (
        row.cash_probability for row in scored_rows
    )
    assert p_card_zone == p_card_zone_paid_cash < p_null_features < p_cash_zone


@pytest.mark.parametrize("only_type, probability", [(1, 0.0), (2, 1.0), (3, 0.5)])
def test_cash_model_handles_missing_classes_in_training_data(
    spark, only_type, probability
):
    trips_df = create_trips_df(spark, [trip(None, payment_type=only_type)])
    scored_df = cash.with_cash_probability(trips_df, cash.train_cash_model(trips_df))
    assert scored_df.first().cash_probability == probability


def test_tariffs_match_numpy_least_squares(spark):
    trips = read_trips("sf0.01")
    trips["minutes"] = (trips[DROPOFF] - trips[PICKUP]).dt.total_seconds() / 60
    metered_trips = trips.query(
        "ratecodeid == 1 and 0 < fare_amount <= 500 and 0 < trip_distance <= 100"
        " and 0 < minutes <= 180"
    )
    expected = []
    for (file_month, vendor), group in metered_trips.groupby(
        ["file_month", "vendorid"], dropna=False
    ):
        if len(group) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(group)), group.trip_distance, group.minutes]
            )
            coefficients, rss, *_ = np.linalg.lstsq(design_matrix, group.fare_amount)
            key = (file_month, None if pd.isna(vendor) else int(vendor))
            expected.append(
                (*key, len(group), *coefficients, (rss[0] / len(group)) ** 0.5)
            )
    assert_rows_equal(queries.fit_fare_tariff(spark, dataset("sf0.01")), expected)


def make_metered_trip(vendor, miles, minutes):
    fare = 3 + 2 * miles + 0.5 * minutes
    overrides = {"ratecodeid": 1.0, "trip_distance": miles, "fare_amount": fare}
    return trip(
        "2023-01-01 10:00", f"2023-01-01 10:{minutes:02d}", vendorid=vendor, **overrides
    )


def test_off_tariff_fares_match_numpy_least_squares(spark):
    trips = read_trips("sf0.01").query("ratecodeid == 1 and fare_amount > 0")
    trips = trips.assign(
        one=1, minutes=(trips[DROPOFF] - trips[PICKUP]).dt.total_seconds() / 60
    )
    feature_columns = ["one", "trip_distance", "minutes"]
    expected = []
    valid_filter = "fare_amount <= 500 & 0 < trip_distance <= 100 & 0 < minutes <= 180"
    for (file_month, _), group in trips.groupby(
        ["file_month", "vendorid"], dropna=False
    ):
        pools = (group, trips[trips.file_month == file_month], trips)
        training_trips = next(
            rows for pool in pools if len(rows := pool.query(valid_filter)) >= 30
        )
        coefficients, rss, *_ = np.linalg.lstsq(
            training_trips[feature_columns], training_trips.fare_amount
        )
        predicted_fare = group[feature_columns] @ coefficients
        is_outlier = (group.fare_amount - predicted_fare).abs() > max(
            5 * (rss[0] / len(training_trips)) ** 0.5, 5
        )
        expected += zip(group.fare_amount[is_outlier], predicted_fare[is_outlier])
    result_df = queries.flag_off_tariff_fares(spark, dataset("sf0.01"))
    assert expected
    assert_rows_equal(result_df.select("fare_amount", "tariff_fare"), expected)


def test_metered_standard_rate_fares_are_checked_against_vendor_or_fallback_tariff(
    spark,
):
    base_trip = make_metered_trip(None, 2.0, 10)
    edge_cases = [
        {"fare_amount": 900.0},
        {"trip_distance": 1000.0},
        {"fare_amount": 14.0},
        {"fare_amount": -900.0},
        {"fare_amount": 900.0, "ratecodeid": 5.0},
        {"fare_amount": 900.0, "trip_distance": None},
        {"fare_amount": 901.0, "vendorid": 7},
        {"fare_amount": 902.0, "vendorid": 8},
        {"fare_amount": 903.0, "file_month": "2023-09"},
    ]
    trips = [make_metered_trip(None, 1.0 + n % 7, n) for n in range(1, 60)]
    trips += [make_metered_trip(8, n * 0.3, n) for n in range(1, 40)]
    flagged_df = find_off_tariff_trips(
        create_trips_df(spark, trips + [base_trip | case for case in edge_cases])
    )
    assert_rows_equal(
        flagged_df.select("fare_amount", "pool"),
        [
            (900.0, "vendor"),
            (12.0, "vendor"),
            (901.0, "file"),
            (902.0, "file"),
            (903.0, "all"),
        ],
    )


def test_tariff_is_exact_for_noiseless_fares_and_null_for_collinear_features(spark):
    trips = [make_metered_trip(None, 1.0 + n % 7, n) for n in range(1, 31)]
    trips += [make_metered_trip(1, n * 0.3, n) for n in range(1, 31)]
    trips += [make_metered_trip(2, 1.1, n) for n in range(1, 31)]
    trips += [make_metered_trip(3, 1.0 + n % 7, n) for n in range(1, 30)]
    fits_by_vendor = {
        row[1]: row[3:]
        for row in collect_sorted_rows(fit_tariffs(create_trips_df(spark, trips)))
    }
    assert fits_by_vendor == {
        None: pytest.approx((3, 2, 0.5, 0), abs=1e-6),
        1: (None,) * 4,
        2: (None,) * 4,
    }


@pytest.mark.parametrize(
    "size, limit", [("sf0.001", 1.2), ("sf0.01", 1.2), ("sf0.1", 0.8)]
)
def test_forecast_error_is_bounded_relative_to_zone_mean_baseline(spark, size, limit):
    trips = read_trips(size)
    result = queries.forecast_zone_demand(spark, dataset(size)).toPandas()

    assert len(result) == 7 * len(pd.read_parquet(f"{dataset(size)}/zones.parquet"))
    daily_counts = (
        trips.groupby(["pulocationid", trips[PICKUP].dt.date]).size().to_dict()
    )
    keys = zip(result.locationid, result.pickup_date)
    assert list(result.actual_trips) == [daily_counts.get(key, 0) for key in keys]
    assert (
        np.isfinite(result.forecast_trips).all() and (result.forecast_trips >= 0).all()
    )

    training_trips = trips[
        trips[PICKUP].between("2023-01-01", "2023-03-25", inclusive="left")
    ]
    baseline = result.locationid.map(
        training_trips.groupby("pulocationid").size() / 83
    ).fillna(0)
    total_error = (result.forecast_trips - result.actual_trips).abs().sum()
    assert total_error <= limit * (baseline - result.actual_trips).abs().sum()


def test_forecast_does_not_leak_data_from_forecast_week(spark):
    trips_df, zones_df = (
        read_dataset(spark, dataset("sf0.001"), name) for name in ("trips", "zones")
    )
    with_week_df, without_week_df = (
        demand.forecast_demand(df, zones_df, date(2023, 1, 1), date(2023, 3, 25))
        for df in (trips_df, trips_df.where(col(PICKUP) < "2023-03-25"))
    )
    assert collect_sorted_rows(
        with_week_df.drop("actual_trips")
    ) == collect_sorted_rows(without_week_df.drop("actual_trips"))


@parametrize_sizes
def test_clusters_explain_at_least_half_of_profile_variance(spark, size):
    trips = read_trips(size)
    counts = pd.crosstab(trips.pulocationid, trips[PICKUP].dt.hour)
    counts = counts[counts.sum(axis=1) >= 30]
    result = queries.cluster_zones_by_demand(spark, dataset(size)).toPandas()
    result = result.sort_values("pulocationid")

    assert list(result.pulocationid) == list(counts.index)
    assert list(result.trip_count) == list(counts.sum(axis=1))
    assert list(result.peak_hour) == list(counts.idxmax(axis=1))
    assert set(result.cluster_id) == {0, 1, 2, 3}
    profiles = counts.div(counts.sum(axis=1), axis=0)
    residuals = profiles - profiles.groupby(result.cluster_id.to_numpy()).transform(
        "mean"
    )
    assert (residuals**2).to_numpy().sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2


@pytest.mark.parametrize("hours", [[], [8], [8, 8, 20], [1, 1, 1, 1, 2, 3, 4]])
def test_assigns_one_cluster_per_profile_when_distinct_profiles_are_few(spark, hours):
    trips = [
        trip(f"2023-01-01 {h:02d}:00", pulocationid=zone)
        for zone, h in enumerate(hours)
    ] * 30
    result = demand.cluster_zones(create_trips_df(spark, trips)).collect()
    assert len(result) == len(hours)
    assert len({(row.peak_hour, row.cluster_id) for row in result}) == len(set(hours))
    assert len({row.cluster_id for row in result}) == len(set(hours))


@parametrize_sizes
def test_usage_model_beats_per_job_geometric_mean_baseline(spark, size):
    table_names = ("performance_log", "daily_runs")
    input_dfs = (read_dataset(spark, dataset(size), name) for name in table_names)
    lines = (
        get_lines_with_run_size(*input_dfs)
        .where(col("job_type").isin(*JOB_TYPES))
        .toPandas()
    )
    training_lines = lines[lines.run_date < "20230320"]
    result = queries.predict_job_usage(spark, dataset(size)).toPandas()

    assert len(result) == len(lines) - len(training_lines)
    assert (
        np.isfinite(result.predicted_seconds).all()
        and (result.predicted_seconds > 0).all()
    )
    log_actual = np.log(result.duration_seconds)
    log_baseline = result.job_type.map(
        np.log(training_lines.duration_seconds).groupby(training_lines.job_type).mean()
    )
    log_mae = (np.log(result.predicted_seconds) - log_actual).abs().mean()
    assert log_mae <= 0.6 * (log_baseline - log_actual).abs().mean()


def test_usage_model_falls_back_for_unseen_categories(spark):
    feature_schema = (
        "deployment_id long, job_type string, tuned boolean, input_rows long"
    )
    training_rows = [(1, "a", True, 1_000_000, 100.0), (1, "a", True, 4_000_000, 400.0)]
    test_rows = [(2, "a", None, 9_000_000), (1, "new", False, 5)]
    predictions_df = usage.with_predicted_usage(
        create_df(spark, feature_schema, test_rows),
        create_df(spark, f"{feature_schema}, duration_seconds double", training_rows),
    )
    assert_rows_equal(predictions_df, [(*test_rows[0], 900.0), (*test_rows[1], 200.0)])


def test_attributions_sum_to_usage_change_per_job(spark):
    result = queries.explain_usage_change(spark, dataset("sf0.01")).toPandas()
    by_job = result.groupby(["deployment_id", "job_type"])
    assert np.allclose(by_job.explained_seconds.sum(), by_job.change_seconds.first())
    assert np.allclose(by_job.share.sum()[by_job.change_seconds.first() != 0], 1)
    assert set(result.cause) == {"data_growth", "setting", "chance"}
    assert (result.setting.notna() == (result.cause == "setting")).all()
    attributed_settings = result.setting[result.explained_seconds.abs() > 0]
    assert {"executors", "executor_memory", "shuffle_partitions"} <= set(
        attributed_settings
    )
    assert (result.settings_basis == "recorded").mean() > 0.8

    multi_run_jobs_sql = """
        SELECT deployment_id, job_type
        FROM (
            SELECT deployment_id, run_id, job_type, batch_id,
                last(duration_seconds ORDER BY line_no) AS used
            FROM performance_log GROUP BY ALL
        ) JOIN daily_runs USING (deployment_id, run_id)
        WHERE input_rows > 0 AND (used > 0 OR batch_id IN (
            SELECT batch_id FROM (FROM batch_usage UNION ALL FROM batch_archive)
            WHERE runtime_info.approximate_usage.milli_dcu_seconds > 0
        ))
        GROUP BY ALL HAVING count(DISTINCT run_id) > 1
    """
    assert set(by_job.groups) == set(
        collect_sorted_rows(run_sql(multi_run_jobs_sql, dataset("sf0.01")))
    )


def test_attribution_recovers_known_effects_from_synthetic_data(spark):
    """Usage is proportional to row count; more memory halves it, and the label has no effect.

    Each job's latest ledger line records 0, as if logged before the service reported its usage.
    """
    lines, runs, batches = [], [], []
    for deployment_id in range(600):
        for run_number in (1, 2):
            has_more_memory = run_number == 2 and deployment_id % 2
            is_relabelled = run_number == 2 and deployment_id % 3
            input_rows = 1000 * (
                4 if run_number == (2 if deployment_id < 300 else 1) else 1
            )
            batch_id = f"b-{deployment_id}-{run_number}"
            dcu_seconds = input_rows / (20 if has_more_memory else 10)
            lines.append(
                (
                    deployment_id,
                    run_number,
                    f"run_{run_number}",
                    "job",
                    batch_id,
                    dcu_seconds * (run_number == 1),
                    None,
                )
            )
            runs.append(
                (
                    deployment_id,
                    f"run_{run_number}",
                    f"2023010{run_number}",
                    input_rows,
                    True,
                )
            )
            settings = {
                "memory": "16g" if has_more_memory else "8g",
                "label": "b" if is_relabelled else "a",
            }
            batches.append(
                {
                    "batch_id": batch_id,
                    "deployment_id": deployment_id,
                    "job_type": "job",
                    "batch_state": "SUCCEEDED",
                    "create_time": datetime(2023, 1, 1) + timedelta(days=run_number),
                    "runtime_info": {
                        "approximate_usage": {
                            "milli_dcu_seconds": int(dcu_seconds * 1000)
                        }
                    },
                    "settings": [
                        {"setting": k, "chosen": v} for k, v in settings.items()
                    ],
                }
            )
    result_df = attribute_usage_change(
        create_df(spark, LINE_SCHEMA, lines),
        create_df(spark, RUN_SCHEMA, runs),
        create_df(spark, BATCH_USAGE_SCHEMA, batches),
    )
    rows_with_all_changes = result_df.where("deployment_id = 1").collect()
    shares = {row.setting or row.cause: row.share for row in rows_with_all_changes}
    expected_shares = {"data_growth": 2, "memory": -1, "label": 0, "chance": 0}
    assert shares == pytest.approx(expected_shares, abs=0.06)
