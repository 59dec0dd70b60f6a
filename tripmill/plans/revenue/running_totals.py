"""Incrementally maintain running fare totals per zone, including late-arriving trips.

Totals are partitioned by pickup month, and a *zone-month* is one zone's rows for one month. Only
zone-months with new trips are re-sorted. In any other zone-month, every total shifts by the same
offset (the new fares in that zone's earlier months), so its rows are adjusted without a sort.
Unaffected months are not rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, when

from tripmill.functions.amounts import cents, exact_sum
from tripmill.operators.combine import (
    broadcast_if_small,
    join_null_safe,
    with_label_columns,
    union_all,
)
from tripmill.operators.split_window import SplitWindow, running_sum
from tripmill.plans.table.trip_table import with_month
from tripmill.schemas import PICKUP
from tripmill.sources.table import PartitionFolder, Table

_ZONE_COLUMN = "pulocationid"
_ZONE_MONTH_KEY = [_ZONE_COLUMN, "month"]
_FARE_COLUMNS = (_ZONE_COLUMN, PICKUP, "fare_amount")
_RUNNING_TOTAL_COLUMN = "running_total_fare"


def add_trips(totals: Table, trips: DataFrame, delivery_id: str) -> Table:
    """Add trips to the per-trip running totals, unless ``delivery_id`` was already committed.

    Use ``read_corrections`` to see which totals changed.
    """
    if delivery_id in totals.marks:
        return totals
    updated, stale_partitions = _recompute_totals(
        totals, with_month(trips.select(*_FARE_COLUMNS))
    )
    annotation_columns = ["is_new", "previous_total"]
    updated = updated.select(
        *_FARE_COLUMNS, _RUNNING_TOTAL_COLUMN, *annotation_columns, "month"
    )
    return totals.marking(delivery_id).commit(
        updated, replacing=stale_partitions, annotations=annotation_columns
    )


def read_corrections(totals: Table) -> DataFrame:
    """Read all trips in a version written by ``add_trips``, with previous and updated totals."""
    is_unchanged = col("is_new").isNull()
    return totals.read_annotated().select(
        *_FARE_COLUMNS,
        coalesce("is_new", lit(False)).alias("is_new"),
        when(is_unchanged, col(_RUNNING_TOTAL_COLUMN))
        .otherwise(col("previous_total"))
        .alias("previous_total"),
        _RUNNING_TOTAL_COLUMN,
    )


def add_to_timeline(timeline: Table, trips: DataFrame) -> Table:
    """Add trips to running totals stored per zone and pickup time, with a ``trip_count``.

    Trips with the same zone and pickup time are aggregated before the window, so its size scales
    with the time range rather than the number of trips.
    """

    def aggregate_by_pickup(df: DataFrame) -> DataFrame:
        return df.groupBy(PICKUP, *_ZONE_MONTH_KEY).agg(
            F.sum("trip_count").alias("trip_count"),
            exact_sum("fare_amount").alias("fare_amount"),
        )

    new_trips = with_month(trips.select(*_FARE_COLUMNS, lit(1).alias("trip_count")))
    updated, stale_partitions = _recompute_totals(
        timeline, new_trips, aggregate_by_pickup
    )
    return timeline.commit(
        updated.select(*_FARE_COLUMNS, "trip_count", _RUNNING_TOTAL_COLUMN, "month"),
        replacing=stale_partitions,
    )


def read_timeline(timeline: Table) -> DataFrame:
    """Read the trip count and inclusive running fare total for each zone and pickup time."""
    return timeline.read().select(
        _ZONE_COLUMN, PICKUP, "trip_count", _RUNNING_TOTAL_COLUMN
    )


def _recompute_totals(
    totals: Table,
    new_trips: DataFrame,
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, frozenset[PartitionFolder]]:
    """Return the rows to write, with updated totals, and the partition folders they replace."""
    new_trips = with_label_columns(
        new_trips, is_new=True, previous_total=lit(None).cast("double")
    )
    zone_months = _summarize_zone_months(totals, new_trips)
    rows_to_sort = new_trips
    shifted_dfs = []
    stale_partitions = frozenset()
    if totals.folders:
        affected = zone_months.filter(col("receives") | isnotnull("shift_cents"))
        stale_partitions = frozenset(totals.folders_sharing_months(affected))
    if stale_partitions:
        existing = with_label_columns(totals.read(stale_partitions), is_new=False)
        existing = join_null_safe(
            existing.withColumnRenamed(_RUNNING_TOTAL_COLUMN, "previous_total"),
            zone_months,
            _ZONE_MONTH_KEY,
        )
        rows_to_sort = new_trips.unionByName(
            existing.filter("receives").select(new_trips.columns)
        )
        shifted_total = _add_cents_as_money(cents("previous_total"), col("shift_cents"))
        shifted_dfs = [
            existing.filter(~col("receives")).withColumn(
                _RUNNING_TOTAL_COLUMN, shifted_total
            )
        ]

    if pre_aggregate is None:
        window = SplitWindow.over(rows_to_sort, _ZONE_MONTH_KEY, col(PICKUP))
    else:
        window = SplitWindow.over(
            pre_aggregate(rows_to_sort),
            _ZONE_MONTH_KEY,
            col(PICKUP),
            source=rows_to_sort,
        )
    recomputed = join_null_safe(
        window.up_to(cell_cents=running_sum(cents("fare_amount"))),
        zone_months,
        _ZONE_MONTH_KEY,
    )
    recomputed = recomputed.withColumn(
        _RUNNING_TOTAL_COLUMN,
        _add_cents_as_money(col("opening_cents"), col("cell_cents")),
    )
    return union_all([recomputed, *shifted_dfs]), stale_partitions


def _summarize_zone_months(totals: Table, new_trips: DataFrame) -> DataFrame:
    """Flag zone-months that have new trips and sum the fares of each zone's earlier months.

    ``receives`` is the flag, ``opening_cents`` sums all earlier fares and ``shift_cents`` sums only
    the new ones. Trips with a null pickup time have a null month, which sorts first. The window
    has one row per month.
    """
    all_trips = new_trips
    if totals.folders:
        all_trips = union_all(
            [new_trips, with_label_columns(totals.read(), is_new=False)]
        )
    prior_months = (
        Window.partitionBy(_ZONE_COLUMN)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fare_cents = cents("fare_amount")
    return broadcast_if_small(
        all_trips.groupBy(*_ZONE_MONTH_KEY).agg(
            bool_or("is_new").alias("receives"),
            F.sum(F.sum(fare_cents)).over(prior_months).alias("opening_cents"),
            F.sum(F.sum(when(col("is_new"), fare_cents)))
            .over(prior_months)
            .alias("shift_cents"),
        )
    )


def _add_cents_as_money(left_cents: Column, right_cents: Column) -> Column:
    """Add two amounts in cents and convert to dollars. The result is null only if both are null."""
    return coalesce(left_cents + right_cents, left_cents, right_cents) / 100
