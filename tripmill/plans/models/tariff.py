"""Estimate the standard tariff from metered fares and detect outlier fares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    get,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from tripmill.functions.times import seconds_between
from tripmill.operators.combine import broadcast_if_small, join_null_safe
from tripmill.schemas import DROPOFF, PICKUP

_METER_KEY = ("file_month", "vendorid")
_FARE = "fare_amount"
_MILES = "trip_distance"
_MINUTES = "minutes"

_STANDARD_RATE_CODE = 1
_MAX_PLAUSIBLE_VALUES = {_FARE: 500, _MILES: 100, _MINUTES: 180}
_MIN_FIT_TRIPS = 30

# Below this, 1 - r^2 between miles and minutes is floating-point noise: they are collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit fare = base + per_mile + per_minute terms by least squares, per file month and vendor.

    Requires at least 30 plausible trips. The fit is null if miles and minutes are collinear.
    """
    fits = (
        _filter_plausible_trips(trips)
        .groupBy(*_METER_KEY)
        .agg(*_least_squares_aggregates())
    )
    return fits.filter(col("trip_count") >= _MIN_FIT_TRIPS)


def find_off_tariff_trips(
    trips: DataFrame, rmse_multiplier: float = 5.0, min_deviation: float = 5.0
) -> DataFrame:
    """Return standard-rate trips whose fare is an outlier for their distance and duration.

    A fare is flagged if it differs from ``tariff_fare`` by more than both ``rmse_multiplier`` times
    the fit's RMSE and the absolute amount ``min_deviation``. Implausible trips are excluded from
    the fit but still checked against it.

    ``pool`` identifies the fit used: ``vendor`` for the trip's vendor and file month, falling back
    to ``file`` and then to ``all`` files if a fit has too few trips or no unique solution.
    """
    pool = get(lit(["vendor", "file", "all"]), bit_count(grouping_id()))
    fits = (
        _filter_plausible_trips(trips)
        .rollup(*_METER_KEY)
        .agg(struct(pool.alias("pool"), *_least_squares_aggregates()).alias("fit"))
    )
    fits = broadcast_if_small(fits.filter(isnotnull("fit.rmse")))
    trips_with_fits = standard_trips = _get_standard_rate_trips(trips)
    for pool_name, join_keys in {"vendor": _METER_KEY, "file": _METER_KEY[:1]}.items():
        valid_fits = fits.filter(
            (col("fit.pool") == pool_name) & (col("fit.trip_count") >= _MIN_FIT_TRIPS)
        )
        tariffs = valid_fits.select(*join_keys, col("fit").alias(pool_name))
        trips_with_fits = join_null_safe(trips_with_fits, tariffs, join_keys, "left")
    global_fit = fits.filter(col("fit.pool") == "all").select("fit").scalar()

    tariff_fare = expr(f"base_fare + per_mile * {_MILES} + per_minute * {_MINUTES}")
    threshold = greatest(rmse_multiplier * col("rmse"), lit(min_deviation))
    return (
        trips_with_fits.withColumn("tariff", coalesce("vendor", "file", global_fit))
        .select(*standard_trips.columns, "tariff.*")
        .filter(F.abs(col(_FARE) - tariff_fare) > threshold)
        .select(*standard_trips.columns, tariff_fare.alias("tariff_fare"), "pool")
    )


def _least_squares_aggregates() -> list[Column]:
    """Return aggregates that solve the two normal equations from group means and covariances."""
    covariance = covar_pop(_MILES, _MINUTES)
    variance_product = var_pop(_MILES) * var_pop(_MINUTES)
    determinant = when(
        variance_product - covariance * covariance
        > _COLLINEARITY_TOLERANCE * variance_product,
        variance_product - covariance * covariance,
    )

    def solve_coefficient(feature: str, other_feature: str) -> Column:
        cov_fare_feature = covar_pop(_FARE, feature)
        cov_fare_other = covar_pop(_FARE, other_feature)
        return (
            cov_fare_feature * var_pop(other_feature) - cov_fare_other * covariance
        ) / determinant

    per_mile = solve_coefficient(_MILES, _MINUTES)
    per_minute = solve_coefficient(_MINUTES, _MILES)
    base_fare = avg(_FARE) - per_mile * avg(_MILES) - per_minute * avg(_MINUTES)
    explained_variance = per_mile * covar_pop(_FARE, _MILES) + per_minute * covar_pop(
        _FARE, _MINUTES
    )
    return [
        count("*").alias("trip_count"),
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        # Floating-point error can make the residual variance of a perfect fit slightly negative.
        sqrt(F.abs(var_pop(_FARE) - explained_variance)).alias("rmse"),
    ]


def _filter_plausible_trips(trips: DataFrame) -> DataFrame:
    plausible_trips = _get_standard_rate_trips(trips)
    for col_name, max_value in _MAX_PLAUSIBLE_VALUES.items():
        plausible_trips = plausible_trips.filter(
            (col(col_name) > 0) & (col(col_name) <= max_value)
        )
    return plausible_trips


def _get_standard_rate_trips(trips: DataFrame) -> DataFrame:
    """Return standard-rate trips with a positive fare, and their duration in minutes."""
    minutes = (seconds_between(PICKUP, DROPOFF) / 60).alias(_MINUTES)
    standard_trips = trips.filter(
        (col("ratecodeid") == _STANDARD_RATE_CODE) & (col(_FARE) > 0)
    )
    return standard_trips.select(
        *_METER_KEY, "pulocationid", PICKUP, _MILES, minutes, _FARE
    )
