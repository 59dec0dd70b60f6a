"""Stratified sampling that preserves rare groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, shiftrightunsigned, xxhash64

from tripmill.operators.combine import broadcast_if_small, join_null_safe


def stratified_sample(
    df: DataFrame, stratum_col: str, rows_per_stratum: int, seed: int, identity: Column
) -> DataFrame:
    """Sample about ``rows_per_stratum`` rows from each stratum, keeping smaller strata in full.

    Adds ``stratum_rows``, the stratum's size before sampling. Each row is sampled independently
    using a hash of the seed and ``identity``, which must be unique per row, even for duplicates.
    Unlike a random number generator, this is deterministic across partitionings and task retries.
    """
    stratum_sizes = broadcast_if_small(
        df.groupBy(stratum_col).agg(count("*").alias("stratum_rows"))
    )
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), identity), 11) / 2**53
    return (
        join_null_safe(
            df.withColumn("_draw", uniform_draw), stratum_sizes, [stratum_col]
        )
        .filter(col("_draw") < rows_per_stratum / col("stratum_rows"))
        .drop("_draw")
    )
