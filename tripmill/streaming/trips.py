"""Streaming jobs that ingest, enrich and deduplicate trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    lit,
    xxhash64,
)

from tripmill.functions.digests import row_digest
from tripmill.operators import combine
from tripmill.plans.daily.jobs import join_pickup_borough
from tripmill.plans.table.trip_table import append_trips, with_month
from tripmill.schemas import order_pickup_first
from tripmill.session import checkpointed
from tripmill.sources.table import Table
from tripmill.streaming.runner import StreamJob

# Deliberately low estimate of a stored trip's size (one 64-bit value), to overestimate row counts.
_MIN_BYTES_PER_TRIP = 8


def loading(trips: DataFrame, table_location: str) -> StreamJob:
    """Append every incoming trip to the month-partitioned trip table."""
    return StreamJob(trips, {table_location: append_trips})


def build_enrichment_job(
    trips: DataFrame,
    zone_lookup: DataFrame,
    enriched_location: str,
    unmatched_location: str,
) -> StreamJob:
    """Append trips enriched with ``pickupborough``, routing unmatched trips to a separate table."""

    def append_matched(table: Table, batch: DataFrame) -> Table:
        return table.commit(
            join_pickup_borough(batch, zone_lookup, "inner").drop("zone_id")
        )

    def append_unmatched(table: Table, batch: DataFrame) -> Table:
        return table.commit(join_pickup_borough(batch, zone_lookup, "left_anti"))

    updates = {enriched_location: append_matched, unmatched_location: append_unmatched}
    return StreamJob(trips, updates)


def dropping_repeats(trips: DataFrame, table_location: str) -> StreamJob:
    """Append each distinct trip once, deduplicating across files with no limit on lateness."""
    return StreamJob(trips, {table_location: append_first_sightings})


def append_first_sightings(table: Table, trips: DataFrame) -> Table:
    """Append trips not already in the table, deduplicating on all columns except ``file_month``.

    The table itself serves as the deduplication state. Only month partitions present in the batch
    are read, and only digests of their rows are shuffled, regardless of batch size. ``trips`` is
    scanned once.
    """
    incoming = with_month(trips)
    dedup_columns = order_pickup_first(
        name for name in incoming.columns if name != "file_month"
    )
    deduplicated = incoming.groupBy(*dedup_columns).agg(
        F.min("file_month").alias("file_month")
    )
    if table.folders:
        deduplicated = _exclude_existing_trips(
            table, checkpointed(deduplicated), dedup_columns
        )
    return table.commit(deduplicated.select(*incoming.columns))


def _exclude_existing_trips(
    table: Table, trips: DataFrame, dedup_columns: Sequence[str]
) -> DataFrame:
    """Anti-join ``trips`` to the table on ``dedup_columns``. Duplicates always share a month."""
    # A digest is four times as wide as the hashes that the broadcast limit is sized for.
    max_broadcast_digests = combine.MAX_BROADCAST_ROWS // 4
    folders = table.folders_sharing_months(trips)
    incoming_counts = {folder.month: count for folder, count in folders.items()}

    # A large batch bulk-loads a mostly empty month and includes late trips for populated months.
    # The former is read in full, so only the late trips' hashes are needed to prefilter the latter.
    high_volume_months = [
        month
        for month, count in incoming_counts.items()
        if count > max_broadcast_digests
    ]
    stored_row_estimates = {
        month: table.bytes_of(month) // _MIN_BYTES_PER_TRIP
        for month in high_volume_months
    }
    bulk_month_estimates = {
        month: count
        for month, count in stored_row_estimates.items()
        if count < incoming_counts[month]
    }
    late_counts = {
        month: count
        for month, count in incoming_counts.items()
        if month not in bulk_month_estimates
    }
    is_late = coalesce("month", lit("")).isin([month or "" for month in late_counts])
    existing_trips = combine.prefilter_by_keys(
        table.read(folders),
        trips.filter(is_late),
        dedup_columns,
        sum(late_counts.values()),
        keep=~is_late,
    )

    quick_hash = xxhash64(*dedup_columns)
    digest = row_digest(trips, dedup_columns)
    existing_digests = existing_trips.select(
        quick_hash.alias("quick_hash"), digest.alias("digest")
    )
    if (
        sum(late_counts.values()) + sum(bulk_month_estimates.values())
        <= max_broadcast_digests
    ):
        existing_digests = broadcast(existing_digests)
    # Hashes can collide, so confirm each match by digest. Comparing digests with "==" would make
    # the expensive digest a join key, which Spark computes for every row.
    is_duplicate = (quick_hash == col("quick_hash")) & array_contains(
        array("digest"), digest
    )
    return trips.join(existing_digests, is_duplicate, "left_anti")
