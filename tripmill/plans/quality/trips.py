"""Check raw trip files for invalid rows, duplicate deliveries and incorrect totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    rank,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, TimestampNTZType

from tripmill.functions.amounts import cents, exact_sum
from tripmill.functions.times import month_index, format_month
from tripmill.operators.groups import repartition_by_keys
from tripmill.schemas import PICKUP
from tripmill.sources.layout import require_columns

_AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount")
_TOTAL_COMPONENT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
_REQUIRED_COLUMNS = {
    "file_month": StringType,
    PICKUP: TimestampNTZType,
    "pulocationid": IntegralType,
    "payment_type": IntegralType,
    **dict.fromkeys(_AMOUNT_COLUMNS, NumericType),
}


def with_verdict(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``verdict``: the first reason the trip is invalid for the daily jobs, or ``ok``."""
    require_columns(trips, _REQUIRED_COLUMNS, "The trip file")
    known_zones = zones.select(col("locationid").alias("known_zone"))
    verdict = (
        when(isnull(PICKUP), "no_pickup_time")
        .when(isnull("known_zone"), "unknown_zone")
        .when(isnull("payment_type"), "no_payment_type")
        .when(greatest(*map(isnull, _AMOUNT_COLUMNS)), "no_amount")
        .when(least(*_AMOUNT_COLUMNS) < 0, "negative_amount")
        .otherwise("ok")
    )
    joined = trips.join(known_zones, col("pulocationid") == col("known_zone"), "left")
    return joined.select(*trips.columns, verdict.alias("verdict"))


@dataclass(frozen=True)
class ValidationResult:
    """The stored result of ``validate``."""

    stored: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Valid trips, unchanged."""
        return self.stored.filter(col("outcome") == "accepted").drop(
            "outcome", "verdict"
        )

    @property
    def quarantined(self) -> DataFrame:
        """Invalid trips, with their verdict."""
        return self.stored.filter(col("outcome") == "quarantined").drop("outcome")

    @property
    def summary(self) -> DataFrame:
        """Trip count and revenue per file and verdict."""
        return self.stored.groupBy("file_month", "verdict").agg(
            F.count("*").alias("trip_count"),
            exact_sum("total_amount").alias("total_revenue"),
        )


def validate(trips: DataFrame, zones: DataFrame, folder: str) -> ValidationResult:
    """Write accepted and quarantined trips to a new ``folder`` in a single pass.

    ``outcome=accepted/verdict=ok`` is a Parquet table of the valid rows with only their original
    columns. ``outcome=quarantined`` contains the invalid rows, partitioned by verdict.
    """
    outcome = when(col("verdict") == "ok", "accepted").otherwise("quarantined")
    validated = with_verdict(trips, zones).withColumn("outcome", outcome)
    validated.write.partitionBy("outcome", "verdict").parquet(folder)
    return ValidationResult(
        trips.sparkSession.read.schema(validated.schema).parquet(folder)
    )


def audit_deliveries(trips: DataFrame) -> DataFrame:
    """Report lateness and duplicate counts per file and pickup month.

    ``repeated_rows`` counts extra copies within a file; ``resent_rows`` counts rows that also
    appear in an earlier file. Full rows are shuffled once and compared across all files in a
    single window.
    """
    data_columns = [name for name in trips.columns if name != "file_month"]
    duplicate_window = Window.partitionBy("key_hash", *data_columns).orderBy(
        "file_month"
    )
    flagged = repartition_by_keys(trips, data_columns).withColumns(
        {
            "month": format_month(PICKUP),
            "is_first_in_file": row_number().over(duplicate_window)
            == rank().over(duplicate_window),
            "is_resent": col("file_month") > F.min("file_month").over(duplicate_window),
        }
    )
    totals = flagged.groupBy("file_month", "month").agg(
        F.sum("copies").alias("trip_count"),
        (F.sum("copies") - count_if("is_first_in_file")).alias("repeated_rows"),
        F.sum(when(col("is_resent"), col("copies")).otherwise(0)).alias("resent_rows"),
    )
    return totals.select(
        "file_month",
        "month",
        (month_index("file_month") - month_index("month")).alias("months_late"),
        "trip_count",
        "repeated_rows",
        "resent_rows",
    )


def audit_billing(trips: DataFrame) -> DataFrame:
    """Compare billed totals with the sum of their components, to the cent, per file and vendor.

    Null components count as 0, and trips with a null total are excluded. ``usual_gap`` is the most
    frequent non-zero discrepancy (the lowest on a tie), which often identifies the charge that a
    meter handles incorrectly.
    """
    expected_cents = sum(
        coalesce(cents(name), lit(0)) for name in _TOTAL_COMPONENT_COLUMNS
    )
    gap, count = col("gap"), col("count")

    def sum_where(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        trips.filter(isnotnull("total_amount"))
        .groupBy(
            "file_month",
            "vendorid",
            (cents("total_amount") - expected_cents).alias("gap"),
        )
        .count()
        .groupBy("file_month", "vendorid")
        .agg(
            F.sum(count).alias("trip_count"),
            sum_where(gap != 0, count).alias("mismatched_trips"),
            (sum_where(gap > 0, gap * count) / 100).alias("overbilled"),
            (sum_where(gap < 0, -gap * count) / 100).alias("underbilled"),
            (min_by(gap, when(gap != 0, struct(-count, gap))) / 100).alias("usual_gap"),
        )
    )
