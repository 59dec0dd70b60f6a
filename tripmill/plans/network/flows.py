"""Compute zone rankings, travel times and catchments.

Each job aggregates the trips to one row per route in a single scan. The iterative graph algorithms
run only on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
)

from tripmill.operators import graph
from tripmill.operators.combine import join_null_safe, union_all
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.summary import sum_by_key
from tripmill.schemas import DROPOFF, PICKUP
from tripmill.session import checkpointed

_ROUTE_KEY = ("source", "target")


def compute_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the stationary distribution of cabs, assuming trips start at the previous dropoff."""
    edges = checkpointed(
        _get_trip_edges(trips).groupBy(*_ROUTE_KEY).agg(count("*").alias("weight"))
    )
    endpoint_counts = union_all(
        edges.select(endpoint_col, "weight").toDF("node", count_col)
        for endpoint_col, count_col in (("source", "pickups"), ("target", "dropoffs"))
    )
    return (
        sum_by_key(endpoint_counts, ["node"])
        .fillna(0)
        .join(graph.stationary_distribution(edges, damping), "node")
        .withColumnsRenamed({"node": "locationid", "share": "flow_share"})
    )


def compute_travel_times(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting edges by median trip duration."""
    duration_seconds = (col(DROPOFF) - col(PICKUP)).cast("bigint")
    valid_trips = _get_inter_zone_edges(trips).filter(duration_seconds > 0)
    edges = exact_quantiles(
        valid_trips, _ROUTE_KEY, duration_seconds, {"cost": 0.5}, interpolate=False
    )
    return graph.shortest_paths(edges).toDF(
        "from_zone", "to_zone", "travel_seconds", "legs"
    )


def find_catchments(trips: DataFrame) -> DataFrame:
    """Find the connected components of the graph linking each zone to its top destination."""
    route_counts = _get_inter_zone_edges(trips).groupBy(*_ROUTE_KEY).count()
    # Also emit each target as a node, with a null destination that ranks below any real one.
    null_destination = (lit(None).alias("target"), lit(0).alias("count"))
    candidates = array(
        struct(col("source").alias("node"), "target", "count"),
        struct(col("target").alias("node"), *null_destination),
    )
    main_destinations = (
        route_counts.select(inline(candidates))
        .groupBy("node")
        .agg(min_by("target", struct(-col("count"), "target")).alias("successor"))
    )
    zone_components = graph.successor_components(main_destinations)
    catchments = zone_components.groupBy("component").agg(
        F.min("node").alias("catchment_id"), count("*").alias("catchment_size")
    )
    return (
        join_null_safe(zone_components, catchments, ["component"])
        .drop("component")
        .withColumnsRenamed({"node": "locationid", "successor": "main_destination"})
    )


def _get_trip_edges(trips: DataFrame) -> DataFrame:
    edges = trips.withColumnsRenamed(
        {"pulocationid": "source", "dolocationid": "target"}
    )
    return edges.filter(isnotnull("source") & isnotnull("target"))


def _get_inter_zone_edges(trips: DataFrame) -> DataFrame:
    return _get_trip_edges(trips).filter(col("source") != col("target"))
