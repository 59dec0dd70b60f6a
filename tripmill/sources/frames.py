"""Create DataFrames from a dataset folder or from small collections of in-memory records."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def dataset_path(data_dir: str, name: str) -> str:
    """Return a table's path in a dataset folder, which holds one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a dataset folder."""
    return spark.read.parquet(dataset_path(data_dir, name))


def create_literal_df(
    spark: SparkSession, records: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples, avoiding ``createDataFrame``'s Python worker startup."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_json = json.dumps(
        [dict(zip(row_type.names, record, strict=True)) for record in records]
    )
    rows_expr = inline(from_json(lit(records_json), ArrayType(row_type)))
    # The limit gives the optimizer the row count, so it can prune an empty input.
    return spark.range(1, numPartitions=1).select(rows_expr).limit(len(records))
