"""Forecast daily demand per zone and cluster zones by hourly demand profile."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    datediff,
    dayofweek,
    isnotnull,
    lit,
    transform,
    when,
)

from tripmill.plans.features.zone_days import compute_daily_zone_metrics
from tripmill.schemas import PICKUP
from tripmill.session import checkpointed, run_concurrently

# Half-life of the exponentially weighted level, so the forecast tracks demand shifts within weeks.
_HALF_LIFE_DAYS = 7

# A zone's weekday factor is shrunk halfway towards 1 at this many expected trips on that weekday.
_WEEKDAY_PRIOR_TRIPS = 500

_MIN_PROFILE_TRIPS = 30
_CLUSTERING_SEEDS = range(4)


def forecast_demand(
    trips: DataFrame,
    zones: DataFrame,
    history_start: date,
    first_day: date,
    days: int = 7,
) -> DataFrame:
    """Return each zone's forecast and actual trips for ``days`` days from ``first_day``.

    The forecast is the zone's exponentially weighted level times its weekday factor, both estimated
    only from days before ``first_day``. Window partitions hold one row per day.
    """
    daily_metrics = compute_daily_zone_metrics(
        trips, zones, history_start, first_day + timedelta(days=days - 1)
    )
    age_days = datediff(lit(first_day.isoformat()), "pickup_date")
    zone_window = Window.partitionBy("locationid")
    weekday_window = Window.partitionBy("locationid", dayofweek("pickup_date"))

    def history_only(value: Column) -> Column:
        return when(age_days > 0, value)

    trip_count = col("trip_count")
    weight = F.pow(0.5, age_days / _HALF_LIFE_DAYS)
    observed = coalesce(F.sum(history_only(trip_count)).over(weekday_window), lit(0))
    expected = avg(history_only(trip_count)).over(zone_window) * F.count(
        history_only(trip_count)
    ).over(weekday_window)
    weekday_factor = (observed + _WEEKDAY_PRIOR_TRIPS) / (
        expected + _WEEKDAY_PRIOR_TRIPS
    )
    weighted_trips = F.sum(history_only(weight * trip_count)).over(zone_window)
    level = weighted_trips / F.sum(history_only(weight * col("factor"))).over(
        zone_window
    )
    return (
        daily_metrics.withColumn("factor", weekday_factor)
        .withColumn("forecast_trips", coalesce(level * col("factor"), lit(0.0)))
        .filter(age_days <= 0)
        .select(
            "locationid",
            "pickup_date",
            trip_count.alias("actual_trips"),
            "forecast_trips",
        )
    )


def build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return the trip count, hourly shares and peak hour per zone with enough timestamped trips."""
    hour = col("hour")
    hourly_counts = array(
        *[F.sum(when(hour == h, col("count")).otherwise(0)) for h in range(24)]
    )
    return (
        trips.filter(isnotnull("pulocationid") & isnotnull(PICKUP))
        .groupBy("pulocationid", F.hour(PICKUP).alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("trip_count"), hourly_counts.alias("counts"))
        .filter(col("trip_count") >= _MIN_PROFILE_TRIPS)
        .select(
            "pulocationid",
            "trip_count",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("trip_count")).alias(
                "profile"
            ),
        )
    )


def cluster_zones(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster zones by hourly profile, using the best of several k-means fits."""
    profiles = checkpointed(build_hourly_profiles(trips))
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0)).drop("profile")
    profiles = profiles.withColumn("profile", array_to_vector(col("profile")))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            featuresCol="profile", predictionCol="cluster_id", k=num_clusters, seed=seed
        )
        return kmeans.setInitSteps(num_clusters).fit(profiles)

    def model_sort_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    best_model = min(
        run_concurrently(trips.sparkSession, fit_kmeans, _CLUSTERING_SEEDS),
        key=model_sort_key,
    )
    return best_model.transform(profiles).drop("profile")
