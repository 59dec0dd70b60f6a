"""Reconcile the outputs of a single daily run."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, max_by

from tripmill.functions.amounts import exact_sum
from tripmill.operators.combine import union_all
from tripmill.operators.summary import sum_by_key
from tripmill.plans.daily.jobs import JOINS_JOB, MEMORY_JOB, SCALING_JOB
from tripmill.schemas import PICKUP
from tripmill.sources.outputs import OutputStore

_COUNT_COLUMNS = ["joined_rows", "counted_trips", "running_rows"]


def reconcile_trip_counts(outputs: OutputStore, run_date: str) -> DataFrame:
    """Compare trip counts per pickup zone across the join, revenue and running-total outputs.

    ``counts_agree`` is false if one of the outputs has dropped or duplicated rows.
    """

    def group_by_zone(output_name: str) -> GroupedData:
        return outputs.read(output_name, run_date).groupBy("pulocationid")

    # If all of a zone's pickup times are null, there is no latest row, but all rows share a total.
    closing_fare = coalesce(
        max_by("running_total_fare", PICKUP), F.max("running_total_fare")
    )
    output_metrics = [
        group_by_zone(JOINS_JOB.output_name).agg(count("*").alias("joined_rows")),
        group_by_zone(SCALING_JOB.output_name).agg(
            F.sum("trip_count").alias("counted_trips"),
            exact_sum("total_revenue").alias("total_revenue"),
        ),
        group_by_zone(MEMORY_JOB.output_name).agg(
            count("*").alias("running_rows"), closing_fare.alias("closing_fare")
        ),
    ]
    return (
        sum_by_key(union_all(output_metrics), ["pulocationid"])
        .fillna(0, _COUNT_COLUMNS)
        .select("pulocationid", *_COUNT_COLUMNS, "total_revenue", "closing_fare")
        .withColumn("counts_agree", least(*_COUNT_COLUMNS) == greatest(*_COUNT_COLUMNS))
    )
