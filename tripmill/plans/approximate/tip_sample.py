"""Average tip estimates from a sample stratified by payment type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, struct

from tripmill.functions.amounts import exact_mean
from tripmill.operators.sampling import stratified_sample


def write_tip_sample(
    trips: DataFrame, path: str, rows_per_stratum: int, seed: int
) -> DataFrame:
    """Write a sample of trips with a non-null tip to a new ``path`` and return it.

    About ``rows_per_stratum`` trips are sampled per payment type. ``trips`` must be read from
    Parquet files, because the row index within each file is used to distinguish duplicate rows.
    """
    # Directories written by the same task contain identically named files, so include file size.
    row_id = struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    trips_with_tip = trips.filter(isnotnull("tip_amount"))
    sample_df = stratified_sample(
        trips_with_tip, "payment_type", rows_per_stratum, seed, identity=row_id
    )
    sample_df.write.parquet(path)
    return trips.sparkSession.read.schema(sample_df.schema).parquet(path)


def estimate_tips(sample_df: DataFrame) -> DataFrame:
    """Return the population trip count, sample size and sample mean tip per payment type."""
    return sample_df.groupBy(
        "payment_type", col("stratum_rows").alias("trip_count")
    ).agg(
        count("*").alias("sample_rows"), exact_mean("tip_amount").alias("estimated_tip")
    )
