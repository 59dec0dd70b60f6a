import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_rows_equal,
    dataset,
    collect_sorted_rows,
    trip,
    create_trips_df,
)
from tripmill.plans.approximate import queries, sketches
from tripmill.plans.approximate.tip_sample import write_tip_sample
from tripmill.schemas import PICKUP
from tripmill.sources.table import Table


@pytest.fixture(scope="module", params=["sf0.001", "sf0.1"])
def data_dir(request):
    return dataset(request.param)


@pytest.fixture(scope="module")
def trips(data_dir):
    return pd.read_parquet(f"{data_dir}/trips.parquet")


def group_by_key(values: pd.Series, keys: pd.Series) -> dict:
    groups = values.groupby(keys, dropna=False)
    return {None if pd.isna(key) else key: group for key, group in groups}


def test_fare_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, trips
):
    trips_with_fare = trips.dropna(subset="fare_amount")
    fares_by_zone = group_by_key(
        trips_with_fare.fare_amount, trips_with_fare.pulocationid
    )
    result = collect_sorted_rows(queries.approx_fare_quantiles(spark, data_dir))
    assert len(result) == len(fares_by_zone)
    for zone, count, *quantiles in result:
        assert count == len(fares_by_zone[zone]) and quantiles == sorted(quantiles)
        for fraction, fare in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = (fares_by_zone[zone] < fare).sum() + 1
            max_rank = (fares_by_zone[zone] <= fare).sum()
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )


def test_approx_distinct_counts_track_table_snapshots(spark, data_dir, trips):
    snapshots = [
        trips[trips.file_month <= month] for month in ("2023-01", "2023-02", "2023-03")
    ]
    snapshots.append(trips[trips[PICKUP].dt.strftime("%Y-%m") != "2023-01"])
    result = sorted(
        collect_sorted_rows(queries.approx_distinct_by_run(spark, data_dir))
    )
    assert [row[:2] for row in result] == [
        (n, len(snapshot)) for n, snapshot in enumerate(snapshots, 1)
    ]
    for snapshot, (_, _, *estimates) in zip(snapshots, result):
        for column, estimate in zip(("dolocationid", PICKUP), estimates):
            exact_count = len(
                snapshot[["pulocationid", column]].dropna().drop_duplicates()
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_sketches_skip_nulls_exclude_deleted_months_and_load_idempotently(
    spark, tmp_path
):
    duplicate_trip = trip("2023-02-01", dolocationid=7)
    january_trips = [trip("2023-01-05"), trip(None, dolocationid=None), duplicate_trip]
    dfs_by_month = {
        "2023-01": create_trips_df(spark, january_trips),
        "2023-02": create_trips_df(spark, [duplicate_trip]),
    }
    sketch_table = sketches.store_sketches(
        Table.open(spark, str(tmp_path)), dfs_by_month.get, "2023-01"
    )
    sketch_table = sketches.store_sketches(
        sketch_table, dfs_by_month.get, "2023-01", "2023-02"
    )
    assert_rows_equal(
        sketches.estimate_distinct_per_run(sketch_table, [1, 2, 4]),
        [(1, 3, 2, 2), (2, 4, 2, 2), (4, 3, 1, 1)],
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_finds_all_hot_routes_with_counts_within_tolerance(
    spark, data_dir, trips, partitions
):
    exact_counts = trips.groupby(["file_month", "pulocationid", "dolocationid"]).size()
    monthly_counts = exact_counts.groupby("file_month").sum()
    trips_df = spark.read.parquet(f"{data_dir}/trips.parquet").repartition(partitions)
    routes_df = sketches.find_hot_routes(trips_df)
    hot_routes = {row[:3]: row[3:] for row in collect_sorted_rows(routes_df)}

    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * monthly_counts[key[0]]
    } <= hot_routes.keys()
    for key, (file_trips, estimate) in hot_routes.items():
        assert file_trips == monthly_counts[key[0]]
        assert (
            exact_counts[key] >= 0.001 * file_trips >= abs(estimate - exact_counts[key])
        )


def test_stratified_sample_is_exact_for_small_strata_and_approximates_large_ones(
    spark, data_dir, trips
):
    trips_with_tip = trips.dropna(subset="tip_amount")
    tips_by_type = group_by_key(trips_with_tip.tip_amount, trips_with_tip.payment_type)
    result = collect_sorted_rows(queries.approx_tip_from_sample(spark, data_dir))
    assert len(result) == len(tips_by_type)
    for payment_type, count, sample_size, estimate in result:
        tips = tips_by_type[payment_type]
        assert count == len(tips)
        if count <= 2000:
            assert sample_size == count and estimate == pytest.approx(
                tips.mean(), abs=1e-6
            )
        else:
            assert 1700 <= sample_size <= 2300
            assert abs(estimate - tips.mean()) <= 5 * tips.std() / sample_size**0.5


def test_sample_depends_on_seed_but_not_on_partitioning(spark, tmp_path, configure):
    def collect_sample(name, seed):
        trips_df = spark.read.parquet(f"{dataset('sf0.1')}/trips.parquet")
        return collect_sorted_rows(
            write_tip_sample(trips_df, str(tmp_path / name), 50, seed)
        )

    baseline = collect_sample("first", 1)
    configure("spark.sql.files.minPartitionNum", 1)
    assert collect_sample("again", 1) == baseline != collect_sample("other", 2)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    duplicates_df = spark.range(10_000).withColumns(
        {"payment_type": lit(1), "tip_amount": lit(2.0)}
    )
    duplicates_df.drop("id").write.parquet(str(tmp_path / "copies"))
    source_df = spark.read.parquet(str(tmp_path / "copies"))
    assert (
        400
        < write_tip_sample(source_df, str(tmp_path / "sample"), 500, 0).count()
        < 600
    )
