"""Predict card tips.

Riders tip a percentage of the fare, chosen from a few preset rates. The prediction that minimizes
absolute error is therefore the fare times the median rate, which is estimated per pickup zone
where there are enough trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    grouping_id,
    isnotnull,
    isnull,
    least,
    lit,
    percentile,
    rint,
)

from tripmill.sources.table import Table

_MAX_PLAUSIBLE_FARE = 500
_MIN_TRIPS_FOR_ZONE_RATE = 200
_RATE_STEPS = 2000


def filter_card_trips(trips: DataFrame) -> DataFrame:
    """Return card trips with a plausible fare and a non-negative tip (excluding refunds)."""
    fare = col("fare_amount")
    is_plausible = (fare > 0) & (fare <= _MAX_PLAUSIBLE_FARE) & (col("tip_amount") >= 0)
    return trips.filter((col("payment_type") == 1) & is_plausible)


def train_tip_model(model: Table, trips: DataFrame) -> Table:
    """Save a new model version: a rate per high-volume zone and a default under a null zone."""
    # Cap rates at 100% and bucket them, so the median is computed over few values at any scale.
    rate_bucket = rint(
        least(col("tip_amount") / col("fare_amount"), lit(1.0)) * _RATE_STEPS
    )
    median_rate = percentile("step", 0.5, col("count")) / _RATE_STEPS
    rates = (
        filter_card_trips(trips)
        .groupBy("pulocationid", rate_bucket.alias("step"))
        .count()
        .rollup("pulocationid")
        .agg(
            median_rate.alias("rate"),
            F.sum("count").alias("trips"),
            grouping_id().alias("level"),
        )
    )
    is_high_volume_zone = isnotnull("pulocationid") & (
        col("trips") >= _MIN_TRIPS_FOR_ZONE_RATE
    )
    return model.cleared().commit(
        rates.filter(is_high_volume_zone | (col("level") == 1)).drop("level")
    )


def with_predicted_tip(trips: DataFrame, model: Table) -> DataFrame:
    """Add ``predicted_tip`` from a saved model. A model trained on no trips predicts 0."""
    rates = model.read().select("pulocationid", "rate")
    default_row = rates.filter(isnull("pulocationid")).first()
    rate = coalesce("rate", lit(default_row.rate if default_row else 0.0))
    return trips.join(rates, "pulocationid", "left").select(
        *trips.columns, (col("fare_amount") * rate).alias("predicted_tip")
    )
