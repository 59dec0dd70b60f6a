"""End-to-end entry points for the feature jobs on a dataset folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.features.trailing import build_past_hour_features
from tripmill.plans.features.zone_days import build_daily_features
from tripmill.plans.workspace import Workspace
from tripmill.sources.frames import read_dataset


def zone_day_features(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 3, 31),
) -> DataFrame:
    """Write the feature table with one row per zone and day, including rolling 7-day metrics.

    Models need days without trips as zeros rather than missing rows. No feature uses data from
    after its own day.
    """
    workspace = Workspace(spark, data_dir)
    features = build_daily_features(
        workspace.trips, workspace.read("zones"), first_day, last_day
    )
    return workspace.outputs.write("zone_day_features", f"{last_day:%Y%m%d}", features)


def trip_trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-hour features for each trip's pickup zone.

    The features measure zone activity at pickup time, using only strictly earlier trips.
    """
    return build_past_hour_features(read_dataset(spark, data_dir, "trips"))
