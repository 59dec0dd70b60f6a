"""Tests that incrementally updated tables match a full recomputation."""

from unittest.mock import patch

from tests.support import (
    assert_rows_equal,
    at,
    collect_sorted_rows,
    trip,
    create_trips_df,
)
from tripmill.operators.split_window import SplitWindow
from tripmill.plans.daily.jobs import revenue_per_zone_and_payment, running_fare
from tripmill.plans.revenue import running_totals
from tripmill.plans.revenue.summary import read_summary, refresh_summary
from tripmill.plans.table import trip_table
from tripmill.sources import compaction
from tripmill.sources.table import Table


def test_summary_refresh_matches_full_recompute_after_each_table_operation(
    spark, tmp_path
):
    def to_df(*trips):
        return create_trips_df(spark, trips)

    unpriced_trip = trip("2023-02-01", total_amount=None, tip_amount=None)
    corrected_trip = {**unpriced_trip, "total_amount": 0.0}
    operations = [
        lambda t: trip_table.append_trips(t, to_df(trip("2023-01-01"), unpriced_trip)),
        lambda t: trip_table.append_trips(
            t, to_df(trip("2023-01-02", pulocationid=None))
        ),
        compaction.compact,
        lambda t: trip_table.delete_months(t, {"2023-01"}),
        lambda t: trip_table.merge_trips(
            trip_table.append_trips(t, to_df(unpriced_trip)), to_df(corrected_trip)
        ),
        lambda t: trip_table.create_from_trips(
            spark, t.location, to_df(trip(None, payment_type=2))
        ),
    ]
    source_table, summary_table = (
        Table.open(spark, f"{tmp_path}/{name}") for name in ("trips", "summary")
    )
    for operation in operations:
        source_table = operation(source_table)
        summary_table = refresh_summary(summary_table, source_table)
        assert (
            refresh_summary(Table.open(spark, summary_table.location), source_table)
            == summary_table
        )
        recomputed_df = revenue_per_zone_and_payment(source_table.read())
        assert_rows_equal(
            read_summary(summary_table).select(recomputed_df.columns),
            collect_sorted_rows(recomputed_df),
        )


def test_late_arriving_trips_update_later_totals_without_rewriting_earlier_partitions(
    spark, tmp_path
):
    existing_trips = [trip(None), trip("2023-01-05"), trip("2023-02-09")]
    existing_trips += [trip("2023-01-05", pulocationid=None)]
    late_trips = [trip("2023-02-01", fare_amount=1.0)]
    late_trips += [trip("2023-03-01", pulocationid=None, fare_amount=None)]
    empty_table = Table.open(spark, str(tmp_path))
    initial = running_totals.add_trips(
        empty_table, create_trips_df(spark, existing_trips), "a"
    )
    updated = running_totals.add_trips(initial, create_trips_df(spark, late_trips), "b")

    assert_rows_equal(
        running_totals.read_corrections(updated),
        [
            (1, None, 10.0, False, 10.0, 10.0),
            (1, at("2023-01-05"), 10.0, False, 20.0, 20.0),
            (1, at("2023-02-01"), 1.0, True, None, 21.0),
            (1, at("2023-02-09"), 10.0, False, 30.0, 31.0),
            (None, at("2023-01-05"), 10.0, False, 10.0, 10.0),
            (None, at("2023-03-01"), None, True, None, 10.0),
        ],
    )
    assert initial.folders & updated.folders == initial.folders_of({None, "2023-01"})
    assert (
        running_totals.add_trips(updated, create_trips_df(spark, late_trips), "b")
        == updated
    )


def test_null_pickup_time_recomputes_window_only_for_its_zone_and_month(
    spark, tmp_path
):
    existing_trips = [
        trip(None),
        trip("2023-01-05", fare_amount=None),
        *[trip("2023-02-09")] * 2,
    ]
    existing_trips += [
        trip(pickup, pulocationid=2) for pickup in (None, "2023-01-07", "2023-03-01")
    ]
    late_trips = [trip(None, fare_amount=0.07)]
    recomputed_df = running_fare(
        create_trips_df(spark, existing_trips + late_trips)
    ).drop("fare_amount")
    update_fns = {
        "trips": lambda table, trips_df: running_totals.add_trips(
            table, trips_df, str(table.version)
        ),
        "times": running_totals.add_to_timeline,
    }
    for name, update_fn in update_fns.items():
        initial = update_fn(
            Table.open(spark, f"{tmp_path}/{name}"),
            create_trips_df(spark, existing_trips),
        )
        with patch.object(SplitWindow, "over", wraps=SplitWindow.over) as over_spy:
            updated = update_fn(initial, create_trips_df(spark, late_trips))
        assert_rows_equal(
            over_spy.call_args.args[0].select("pulocationid", "month").distinct(),
            [(1, None)],
        )
        assert initial.folders & updated.folders == initial.folders_of({"2023-03"})
        expected_df = recomputed_df if name == "trips" else recomputed_df.distinct()
        assert_rows_equal(
            updated.read().select(expected_df.columns), collect_sorted_rows(expected_df)
        )
