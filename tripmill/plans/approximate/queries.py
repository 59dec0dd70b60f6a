"""Entry points that run the approximate jobs end to end on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.approximate import sketches
from tripmill.plans.approximate.tip_sample import estimate_tips, write_tip_sample
from tripmill.plans.table.schedule import DEFAULT_SCHEDULE, parse_run_number
from tripmill.plans.workspace import CHANGE_DATES, Workspace
from tripmill.sources.frames import read_dataset


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail fares for each pickup zone.

    Uses a single pass with a small sketch per zone, avoiding the sort that exact quantiles need.
    """
    return sketches.estimate_fare_quantiles(read_dataset(spark, data_dir, "trips"))


def approx_distinct_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes and zone-time keys after each table change, from stored sketches.

    These cardinalities predict the size of aggregations and joins on those keys. Each file is read
    once, regardless of how many runs are queried.
    """
    workspace = Workspace(spark, data_dir)
    file_months = DEFAULT_SCHEDULE.files
    sketch_table = sketches.store_sketches(
        workspace.table("sketches"), workspace.read_file, *file_months
    )
    return sketches.estimate_distinct_per_run(
        sketch_table, [parse_run_number(date) for date in CHANGE_DATES]
    )


def approx_hot_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes in each monthly file, with approximate counts.

    A newly appearing route is an early sign of skew. Returns one row per file and frequent route.
    """
    return sketches.find_hot_routes(read_dataset(spark, data_dir, "trips"))


def approx_tip_from_sample(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = 0
) -> DataFrame:
    """Write a stratified sample and use it to estimate the average tip per payment type.

    A uniform sample would contain almost only card trips. About ``size`` trips are sampled per
    payment type, deterministically for a given ``seed``.
    """
    workspace = Workspace(spark, data_dir)
    return estimate_tips(
        write_tip_sample(workspace.trips, workspace.path("sample"), size, seed)
    )
