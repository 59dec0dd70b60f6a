"""Compute peak batch concurrency for quota planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tripmill.operators.split_window import SplitWindow, running_sum


def compute_daily_peak_concurrency(batch_usage: DataFrame) -> DataFrame:
    """Return peak concurrency and when it was first reached, for every day in the data's range.

    A batch is active over ``[create_time, end_time)``, or indefinitely if ``end_time`` is null.
    Batches with a zero or negative duration are excluded.

    Uses a sweep line to avoid a self-join on overlapping batches: each batch emits +1 at its start
    and -1 at its end. Running sums are computed per day in parallel, and one row per day carries
    the active count over to the next day.
    """
    start = col("create_time")
    end = col("end_time")
    boundary_events = array(
        struct(start.alias("at"), lit(1).alias("change")),
        struct(end.alias("at"), lit(-1).alias("change")),
    )
    events = (
        batch_usage.filter(end.isNull() | (end > start))
        .select(inline(boundary_events))
        .filter(isnotnull("at"))
        .withColumn("usage_date", col("at").cast("date"))
    )
    daily_stats = (
        SplitWindow.over(events, ["usage_date"], col("at"))
        .up_to(rise=running_sum(col("change")))
        .groupBy("usage_date")
        .agg(
            count_if(col("change") > 0).alias("started"),
            count_if(col("change") < 0).alias("ended"),
            F.min("at").alias("first_event"),
            F.max("rise").alias("rise"),
            min_by("at", struct(-col("rise"), "at")).alias("risen_at"),
        )
    )

    usage_date = col("usage_date")
    date_window = Window.orderBy("usage_date")
    net_change = col("started") - col("ended")
    max_increase = col("rise")
    opening_count = F.sum(net_change).over(date_window) - net_change
    midnight = usage_date.cast("timestamp_ntz")
    peaks_at_midnight = (max_increase <= 0) & (col("first_event") > midnight)
    event_days = daily_stats.select(
        usage_date.alias("busy_date"),
        coalesce(
            datediff(lead(usage_date).over(date_window), usage_date), lit(1)
        ).alias("days_to_next"),
        "started",
        "ended",
        (opening_count + when(peaks_at_midnight, 0).otherwise(max_increase)).alias(
            "peak_batches"
        ),
        when(peaks_at_midnight, midnight).otherwise(col("risen_at")).alias("peak_time"),
        (opening_count + net_change).alias("closing"),
    )

    # Forward-fill days without events from the closing count of the last day that had any.
    fill_values = {
        "started": 0,
        "ended": 0,
        "peak_batches": col("closing"),
        "peak_time": midnight,
    }
    is_gap_day = col("days_on") > 0
    metrics = {
        name: when(is_gap_day, fill_values[name]).otherwise(col(name))
        for name in fill_values
    }
    return (
        event_days.withColumn(
            "days_on", explode(sequence(lit(0), col("days_to_next") - 1))
        )
        .withColumn("usage_date", date_add("busy_date", "days_on"))
        .withColumns(metrics)
        .select("usage_date", *metrics)
    )
