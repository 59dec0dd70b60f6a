"""Check the zone lookup for rows that cause the borough join to drop or duplicate trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, trim, when

from tripmill.operators.combine import join_null_safe, with_label_columns
from tripmill.plans.table.zone_table import with_zone_id
from tripmill.sources.zone_csv import ZONE_ATTRIBUTE_COLUMNS


def validate_lookup_rows(lookup: DataFrame) -> DataFrame:
    """Return every lookup row with its ``zone_id`` and a validation ``verdict``.

    The verdict is ``missing_id``, ``bad_id``, ``conflicting`` (rows share an ID but have different
    attributes), ``repeated`` (rows share an ID and have identical attributes) or ``ok``.
    """
    zones = with_zone_id(lookup)
    attributes = struct(*ZONE_ATTRIBUTE_COLUMNS)
    duplicate_flags = zones.groupBy("zone_id").agg(
        (F.min(attributes) != F.max(attributes)).alias("conflicting"),
        (count("*") > 1).alias("repeated"),
    )
    verdict = (
        when(isnull("locationid") | (trim("locationid") == ""), "missing_id")
        .when(isnull("zone_id"), "bad_id")
        .when(col("conflicting"), "conflicting")
        .when(col("repeated"), "repeated")
        .otherwise("ok")
    )
    return join_null_safe(zones, duplicate_flags, ["zone_id"]).select(
        *zones.columns, verdict.alias("verdict")
    )


def compute_join_coverage(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return ``unused`` zones and zones whose trips are ``dropped`` or ``multiplied`` by the join.

    ``row_change`` is the zone's joined row count minus its trip count. It is derived from the
    counts on each side, without running the join.
    """
    lookup_keys = (
        with_zone_id(lookup).select(col("zone_id").alias("locationid")).dropna()
    )
    trip_keys = trips.select(col("pulocationid").alias("locationid"))
    trip_count = col("trip_count")
    lookup_rows = col("lookup_rows")
    finding = (
        when(trip_count == 0, "unused")
        .when(lookup_rows == 0, "dropped")
        .when(lookup_rows > 1, "multiplied")
    )
    return (
        with_label_columns(trip_keys, is_trip=True)
        .unionByName(with_label_columns(lookup_keys, is_trip=False))
        .groupBy("locationid")
        .agg(
            count_if("is_trip").alias("trip_count"),
            count_if(~col("is_trip")).alias("lookup_rows"),
        )
        .select(
            "locationid",
            finding.alias("finding"),
            trip_count,
            lookup_rows,
            (trip_count * (lookup_rows - 1)).alias("row_change"),
        )
        .filter(col("finding").isNotNull())
    )
