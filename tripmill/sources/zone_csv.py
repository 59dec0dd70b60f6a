"""Read and write the zone lookup, a CSV file with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tripmill.errors import MissingInputError
from tripmill.sources import csv_format, storage
from tripmill.sources.layout import require_columns

ZONE_ATTRIBUTE_COLUMNS = ("borough", "zone", "service_zone")
ZONE_COLUMNS = ("locationid", *ZONE_ATTRIBUTE_COLUMNS)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the four lookup columns as unmodified strings, with empty fields as null.

    Header names are matched case-insensitively, in any order. A missing column raises an error.
    """
    if not storage.exists(spark, path):
        raise MissingInputError(f"There is no zone lookup at {path}.")
    lookup_df = spark.read.options(**csv_format.READ_OPTIONS).csv(path, header=True)
    require_columns(
        lookup_df, dict.fromkeys(ZONE_COLUMNS, StringType), f"The zone lookup {path}"
    )
    return lookup_df.select([col(name).alias(name) for name in ZONE_COLUMNS])


def write_zone_lookup(lookup_df: DataFrame, path: str) -> str:
    """Write a lookup as CSV to a new ``path``, and return that path."""
    lookup_df.write.options(**csv_format.WRITE_OPTIONS).csv(path, header=True)
    return path
