"""Compare a loaded monthly file with its reissued version before replacing it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
)

from tripmill.operators.combine import with_label_columns
from tripmill.schemas import TRIP_KEY, order_pickup_first
from tripmill.sources.layout import conform_to_schema
from tripmill.sources.raw_files import list_file_months


def diff_file_versions(trips: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return distinct rows whose occurrence count differs between the old and new file versions."""
    return (
        _union_file_versions(trips, reissued)
        .groupBy(*order_pickup_first(trips.columns))
        .agg(*_copy_count_aggregates())
        .filter(col("old_copies") != col("new_copies"))
        .select(*trips.columns, "old_copies", "new_copies")
    )


def count_changes_by_column(trips: DataFrame, reissued: DataFrame) -> DataFrame:
    """Count the trips whose value changed, per reissued file and column.

    Trips are matched on the natural key, which must occur exactly once in each version. Among
    ``changed_trips``, ``filled_trips`` changed from null and ``cleared_trips`` changed to null.
    """
    value_columns = [name for name in trips.columns if name.lower() not in TRIP_KEY]
    values = struct(*value_columns)
    matched = (
        _union_file_versions(trips, reissued)
        .groupBy(*TRIP_KEY)
        .agg(
            min_by(values, "is_new").alias("old"),
            max_by(values, "is_new").alias("new"),
            *_copy_count_aggregates(),
        )
        .filter("old_copies = 1 AND new_copies = 1")
    )

    def count_changes(name: str) -> Column:
        old, new = f"old.{name}", f"new.{name}"
        return struct(
            lit(name.lower()).alias("column_name"),
            count("*").alias("matched_trips"),
            count_if(~equal_null(old, new)).alias("changed_trips"),
            count_if(isnull(old) & isnotnull(new)).alias("filled_trips"),
            count_if(isnotnull(old) & isnull(new)).alias("cleared_trips"),
        )

    per_file = matched.groupBy("file_month").agg(
        array(*map(count_changes, value_columns)).alias("columns")
    )
    return per_file.select("file_month", inline("columns"))


def _union_file_versions(trips: DataFrame, reissued: DataFrame) -> DataFrame:
    """Union both versions of the reissued files using the old schema, with an ``is_new`` flag."""
    new = conform_to_schema(reissued, trips.schema, new_columns="ignore")
    old = trips.filter(col("file_month").isin(list_file_months(new)))
    return with_label_columns(old, is_new=False).unionByName(
        with_label_columns(new, is_new=True)
    )


def _copy_count_aggregates() -> list[Column]:
    is_new = col("is_new")
    return [count_if(~is_new).alias("old_copies"), count_if(is_new).alias("new_copies")]
