"""Run the zone network jobs on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.network import flows
from tripmill.sources.frames import read_dataset


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's long-run share of cabs, assuming trips start at the previous dropoff.

    Comparing the share with a zone's pickups shows where cabs are oversupplied or undersupplied.
    """
    return flows.compute_flow_rank(read_dataset(spark, data_dir, "trips"))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time between zones, using the median times of observed routes.

    Multi-hop paths give a time even for zone pairs with no direct trips. Returns one row per origin
    and reachable destination.
    """
    return flows.compute_travel_times(read_dataset(spark, data_dir, "trips"))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchments by their highest-volume trip flows.

    Unlike boroughs, catchments reflect actual travel patterns. Returns one row per zone.
    """
    return flows.find_catchments(read_dataset(spark, data_dir, "trips"))
