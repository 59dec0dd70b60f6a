"""Trailing-window features for each trip's pickup zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, when

from tripmill.functions.amounts import cents
from tripmill.functions.times import MICROS_PER_SECOND, epoch_micros
from tripmill.operators.split_window import SplitWindow, highest, running_sum
from tripmill.schemas import PICKUP

_ZONE_COLUMN = "pulocationid"
_HOUR_MICROS = 3600 * MICROS_PER_SECOND
_ENTERS, _LEAVES = 1, -1


def build_past_hour_features(trips: DataFrame) -> DataFrame:
    """Compute each trip's past-hour zone trip count, fare total and time since the previous pickup.

    Trips with the same pickup time are not counted. A null zone or pickup time gives null features.

    A sliding window frame would re-aggregate a busy zone's whole hour for every row. Instead, each
    trip emits an enter event at pickup and a leave event an hour later. Running sums over these
    events take linear time and allow a skewed zone to be split across partitions.
    """
    pickup_micros = col("at")
    event_type = col("move")
    has_zone_and_time = isnotnull(_ZONE_COLUMN) & isnotnull(PICKUP)
    events = (
        trips.select(
            _ZONE_COLUMN, PICKUP, "fare_amount", epoch_micros(PICKUP).alias("at")
        )
        .withColumn("move", explode(lit([_ENTERS, _LEAVES])))
        .filter((event_type == _ENTERS) | has_zone_and_time)
    )
    event_time = when(
        has_zone_and_time,
        when(event_type == _LEAVES, pickup_micros + _HOUR_MICROS).otherwise(
            pickup_micros
        ),
    )
    sign = when(has_zone_and_time, event_type)
    running_totals = SplitWindow.over(events, [_ZONE_COLUMN], event_time).before(
        previous_pickup=highest(pickup_micros),
        open_trips=running_sum(sign),
        open_fares=running_sum(when(isnotnull("fare_amount"), sign)),
        open_cents=running_sum(sign * cents("fare_amount")),
    )
    return running_totals.filter(event_type == _ENTERS).select(
        _ZONE_COLUMN,
        PICKUP,
        "fare_amount",
        when(has_zone_and_time, coalesce("open_trips", lit(0))).alias(
            "trips_past_hour"
        ),
        when(col("open_fares") > 0, col("open_cents") / 100).alias("fare_past_hour"),
        ((pickup_micros - col("previous_pickup")) / MICROS_PER_SECOND).alias(
            "seconds_since_previous"
        ),
    )
