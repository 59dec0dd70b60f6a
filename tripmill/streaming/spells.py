"""Sessionize pickups per zone using an inactivity gap."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, make_dt_interval, pmod, when

from tripmill.functions.amounts import cents
from tripmill.functions.times import MICROS_PER_SECOND, epoch_micros, format_month
from tripmill.schemas import PICKUP
from tripmill.session import checkpointed
from tripmill.sources.table import Table
from tripmill.streaming.runner import StreamJob

_ZONE_COLUMN = "pulocationid"


def busy_spells(
    trips: DataFrame, table_location: str, gap_minutes: int = 10
) -> StreamJob:
    """Maintain pickup sessions per zone. A gap longer than ``gap_minutes`` ends a session."""
    valid_trips = trips.filter(isnotnull(_ZONE_COLUMN) & isnotnull(PICKUP))
    update = partial(add_to_spells, gap_minutes=gap_minutes)
    return StreamJob(
        valid_trips.select(_ZONE_COLUMN, PICKUP, "fare_amount"),
        {table_location: update},
    )


def add_to_spells(spells: Table, trips: DataFrame, gap_minutes: int) -> Table:
    """Merge trips into the stored sessions, combining sessions that a late trip connects.

    Trips must have a non-null pickup time. They are pre-aggregated into time buckets of
    ``gap_minutes``, since a zone's trips in one bucket always share a session. The window
    function's input therefore scales with the number of buckets, regardless of zone skew. Sessions
    are partitioned by end month, and partitions too old to be affected are not rewritten.
    """
    gap = make_dt_interval(mins=lit(gap_minutes))
    pickup_micros = epoch_micros("first_pickup")
    partial_sessions = _merge_sessions(
        trips.select(
            _ZONE_COLUMN,
            col(PICKUP).alias("first_pickup"),
            col(PICKUP).alias("last_pickup"),
            lit(1).alias("trip_count"),
            cents("fare_amount").alias("fare_cents"),
        ),
        by=pickup_micros - pmod(pickup_micros, gap_minutes * 60 * MICROS_PER_SECOND),
    )

    affected_folders = frozenset()
    if spells.folders:
        partial_sessions = checkpointed(partial_sessions)
        cutoff_df = partial_sessions.agg((F.min("first_pickup") - gap).alias("reach"))
        cutoff_month = cutoff_df.select(format_month("reach")).first()[0]
        affected_folders = spells.folders_of(
            {month for month in spells.months if cutoff_month and month >= cutoff_month}
        )
        partial_sessions = partial_sessions.unionByName(
            spells.read(affected_folders).drop("month")
        )

    zone_window = Window.partitionBy(_ZONE_COLUMN).orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_end.isNull() | (
        col("first_pickup") > previous_end + gap
    )
    partial_sessions = partial_sessions.withColumn(
        "opening", when(is_session_start, col("first_pickup"))
    )
    merged = _merge_sessions(partial_sessions, by=F.max("opening").over(zone_window))
    return spells.commit(
        merged.withColumn("month", format_month("last_pickup")),
        replacing=affected_folders,
    )


def read_sessions(spells: Table) -> DataFrame:
    """Return each session's zone, first and last pickup times, trip count and total fare."""
    total_fare = (col("fare_cents") / 100).alias("total_fare")
    return spells.read().select(
        _ZONE_COLUMN, "first_pickup", "last_pickup", "trip_count", total_fare
    )


def _merge_sessions(partial_sessions: DataFrame, by: Column) -> DataFrame:
    return (
        partial_sessions.withColumn("group", by)
        .groupBy(_ZONE_COLUMN, "group")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("fare_cents").alias("fare_cents"),
        )
        .drop("group")
    )
