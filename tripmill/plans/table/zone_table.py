"""Maintain the zone table by upserting the zone lookup CSV."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, min_by, struct, when

from tripmill.functions.parsing import whole_number
from tripmill.schemas import ZONE_SCHEMA
from tripmill.sources.frames import create_literal_df
from tripmill.sources.table import Table
from tripmill.sources.zone_csv import ZONE_ATTRIBUTE_COLUMNS, read_zone_lookup


def with_zone_id(lookup_df: DataFrame) -> DataFrame:
    """Add ``zone_id`` by parsing ``locationid`` as an integer. Invalid values become null."""
    return lookup_df.withColumn("zone_id", whole_number(col("locationid")))


def upsert_zones(zones_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Upsert the lookup into the zones, returning one row per zone with a ``merge_action``.

    The action is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for a zone missing from the
    lookup. The lookup is deduplicated by id, keeping the row whose attributes sort first (nulls
    last), so the result does not depend on row order in the file.
    """
    attributes = struct(*ZONE_ATTRIBUTE_COLUMNS)
    nulls_last_key = struct(
        *[struct(isnull(name), name) for name in ZONE_ATTRIBUTE_COLUMNS]
    )
    deduplicated_df = (
        with_zone_id(lookup_df)
        .filter(col("zone_id").isNotNull())
        .groupBy(col("zone_id").alias("locationid"))
        .agg(min_by(attributes, nulls_last_key).alias("new"))
    )
    old, new = col("old"), col("new")
    merge_action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        zones_df.select("locationid", attributes.alias("old"))
        .join(deduplicated_df, "locationid", "full")
        .select(
            "locationid",
            *[coalesce(new, old)[name].alias(name) for name in ZONE_ATTRIBUTE_COLUMNS],
            merge_action.alias("merge_action"),
        )
    )


def merge_lookup(zones: Table, lookup_path: str, quarantine_location: str) -> Table:
    """Upsert the lookup CSV into the zone table, annotating each row with its ``merge_action``.

    The zone table is created if it does not exist. The quarantine table is overwritten with a new
    version containing this lookup's rows that have a missing or invalid id.
    """
    lookup_df = read_zone_lookup(zones.spark, lookup_path)
    invalid_df = with_zone_id(lookup_df).filter(col("zone_id").isNull()).drop("zone_id")
    Table.open(zones.spark, quarantine_location).cleared().commit(invalid_df)
    target_df = (
        zones.read()
        if zones.exists
        else create_literal_df(zones.spark, [], ZONE_SCHEMA)
    )
    return zones.commit(
        upsert_zones(target_df, lookup_df),
        replacing=zones.folders,
        annotations=["merge_action"],
    )
