"""Incrementally maintained revenue and tip summary of the trip table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripmill.operators.combine import with_label_columns, union_all
from tripmill.operators.summary import (
    partial_aggregates,
    merge_partial_aggregates,
    mean_from_partials,
    sum_from_partials,
)
from tripmill.sources.table import Table

_GROUP_KEY = ("pulocationid", "payment_type")
_SOURCE_VERSION_MARKER = "trip table version"


def refresh_summary(summary: Table, trips: Table) -> Table:
    """Incrementally refresh the summary to the given version of the trip table.

    Partition folders added since the last refresh are added to the aggregates, and removed folders
    are subtracted. This handles any type and number of changes in one pass. The source version is
    committed with the summary, so retries are idempotent.
    """
    last_version = summary.marks.get(_SOURCE_VERSION_MARKER, 0)
    if last_version >= trips.version:
        return summary
    previous = trips.at(last_version) if last_version else trips.cleared()
    change_dfs = [
        with_label_columns(trips.read(trips.folders - previous.folders), weight=1)
    ]
    if removed_folders := previous.folders - trips.folders:
        change_dfs.append(with_label_columns(previous.read(removed_folders), weight=-1))

    weight = col("weight")
    delta_df = (
        union_all(change_dfs)
        .groupBy(*_GROUP_KEY)
        .agg(
            F.sum(weight).alias("trip_count"),
            *partial_aggregates("total_amount", weight),
            *partial_aggregates("tip_amount", weight),
        )
    )
    return merge_partial_aggregates(
        summary.marking(_SOURCE_VERSION_MARKER, trips.version), delta_df, _GROUP_KEY
    )


def read_summary(summary: Table) -> DataFrame:
    """Return trip count, revenue and average tip per pickup zone and payment type."""
    return summary.read().select(
        *_GROUP_KEY,
        "trip_count",
        sum_from_partials("total_amount").alias("total_revenue"),
        mean_from_partials("tip_amount").alias("average_tip"),
    )
