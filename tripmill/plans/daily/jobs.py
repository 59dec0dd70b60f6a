"""The four daily jobs, each representing one workload type: joins, volume, skew and memory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripmill.errors import MissingInputError
from tripmill.functions.amounts import cents, exact_mean, exact_sum
from tripmill.operators.split_window import SplitWindow, running_sum
from tripmill.plans.table.zone_table import with_zone_id
from tripmill.schemas import PICKUP
from tripmill.session import checkpointed
from tripmill.sources.outputs import OutputStore
from tripmill.sources.table import Table
from tripmill.sources.zone_csv import read_zone_lookup


def join_pickup_borough(trips: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join trips to the zone lookup on pickup zone, adding ``zone_id`` and ``pickupborough``.

    There is no broadcast hint: Spark checks the lookup's size itself, and above the broadcast
    threshold uses a shuffle join in which adaptive query execution splits skewed zones.
    """
    boroughs = with_zone_id(lookup).select(
        "zone_id", col("borough").alias("pickupborough")
    )
    return trips.join(boroughs, col("pulocationid") == col("zone_id"), how)


def with_pickup_borough(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``pickupborough``. Unmatched trips are dropped; duplicate lookup keys duplicate trips."""
    return join_pickup_borough(trips, lookup, "inner").drop("zone_id")


def compute_shared_aggregates(trips: DataFrame) -> DataFrame:
    """Aggregate and checkpoint trip counts, revenue and tips per pickup zone and payment type.

    Pass the result to a job as ``sums`` to save it a scan of ``trips``.
    """
    aggregates_df = checkpointed(
        trips.groupBy("pulocationid", "payment_type").agg(
            count("*").alias("trip_count"),
            exact_sum("total_amount").alias("total_revenue"),
            exact_sum("tip_amount").alias("total_tips"),
            count("tip_amount").alias("tip_count"),
        )
    )
    # coalesce(1) tells Spark the checkpoint is a single partition, so grouping it needs no shuffle.
    return (
        aggregates_df.coalesce(1)
        if aggregates_df.rdd.getNumPartitions() == 1
        else aggregates_df
    )


def revenue_per_zone_and_payment(
    trips: DataFrame, sums: DataFrame | None = None
) -> DataFrame:
    """Compute total revenue and trip count per pickup zone and payment type."""
    if sums is not None:
        return sums.select(
            "pulocationid", "payment_type", "total_revenue", "trip_count"
        )
    return trips.groupBy("pulocationid", "payment_type").agg(
        exact_sum("total_amount").alias("total_revenue"), count("*").alias("trip_count")
    )


def tip_per_payment(trips: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Compute the average tip and trip count per payment type.

    The data is skewed toward card payments, but partial aggregation reduces them to one row per
    task before the shuffle.
    """
    if sums is not None:
        return sums.groupBy("payment_type").agg(
            exact_mean("total_tips", count="tip_count").alias("average_tip"),
            F.sum("trip_count").alias("trip_count"),
        )
    return trips.groupBy("payment_type").agg(
        exact_mean("tip_amount").alias("average_tip"), count("*").alias("trip_count")
    )


def running_fare(
    trips: DataFrame, key: str = "pulocationid", sums: DataFrame | None = None
) -> DataFrame:
    """Compute each trip's running fare total within ``key``, ordered by pickup time including ties.

    Trips with a null pickup time sort first. Hot keys are split across multiple tasks.
    """
    fares = trips.select(key, PICKUP, "fare_amount")
    key_counts = (
        None
        if sums is None
        else sums.groupBy(key).agg(F.sum("trip_count").alias("count"))
    )
    window = SplitWindow.over(fares, [key], col(PICKUP), sizes=key_counts)
    totals = window.up_to(running_cents=running_sum(cents("fare_amount")))
    return totals.select(
        *fares.columns, (col("running_cents") / 100).alias("running_total_fare")
    )


@dataclass(frozen=True)
class Job:
    """A daily job definition: its name in the run ledger, output name and transformation."""

    job_type: str
    output_name: str
    compute: Callable[..., DataFrame]
    needs_lookup: bool = False
    takes_sums: bool = False

    def result(
        self,
        table: Table,
        lookup_path: str | None = None,
        sums: DataFrame | None = None,
    ) -> DataFrame:
        """Compute the job's output for one version of the trip table.

        ``sums`` is the optional result of ``compute_shared_aggregates`` for that version.
        """
        if self.takes_sums and sums is not None:
            return self.compute(table.read(), sums=sums)
        if not self.needs_lookup:
            return self.compute(table.read())
        if lookup_path is None:
            raise MissingInputError(
                f"The {self.output_name} job needs the zone lookup."
            )
        return self.compute(table.read(), read_zone_lookup(table.spark, lookup_path))


JOINS_JOB = Job("job_a_joins", "joins", with_pickup_borough, needs_lookup=True)
SCALING_JOB = Job(
    "job_b_scaling", "scaling", revenue_per_zone_and_payment, takes_sums=True
)
SKEW_JOB = Job("job_c_skew", "skew", tip_per_payment, takes_sums=True)
MEMORY_JOB = Job("job_d_memory", "memory", running_fare, takes_sums=True)
DAILY_JOBS = (JOINS_JOB, SCALING_JOB, SKEW_JOB, MEMORY_JOB)


def run_job(
    spark: SparkSession,
    job: Job,
    table_location: str,
    output_dir: str,
    run_date: str,
    lookup_path: str | None = None,
) -> DataFrame:
    """Run a job on the current table, overwrite its output for ``run_date`` and return it."""
    result_df = job.result(Table.open(spark, table_location), lookup_path)
    return OutputStore(spark, output_dir).write(job.output_name, run_date, result_df)
