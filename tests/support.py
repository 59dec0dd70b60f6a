"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.schemas import DROPOFF, PICKUP, TRIP_SCHEMA


def dataset(name: str) -> str:
    """Return the directory of a test dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def at(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, passing None through."""
    return None if text is None else datetime.fromisoformat(text)


def trip(
    pickup: str | None, dropoff: str | None = None, **values: object
) -> dict[str, object]:
    """Build a card-paid trip from zone 1 to 2 in January's file; ``values`` override defaults."""
    defaults = {
        "file_month": "2023-01",
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
    }
    payment = {
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
    }
    return {**defaults, **payment, PICKUP: at(pickup), DROPOFF: at(dropoff), **values}


def create_trips_df(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the full trip schema."""
    return create_df(spark, TRIP_SCHEMA, trips)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    columns = _as_arrow(result).columns
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = row == expected_row or (
            len(row) == len(expected_row) and all(map(_is_close, row, expected_row))
        )
        assert is_match, f"{row} instead of {expected_row}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a dataset directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the SQL query."""
    actual_table = _as_arrow(actual)
    expected_table = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert_rows_equal(actual_table, collect_sorted_rows(expected_table))


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is filled on exit with event log metrics for each task run in the block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
        metrics += [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | None)
    ]
    float_keys = [float(f"{value:.9g}") for value in row if isinstance(value, float)]
    return [value is None for value in row], exact_keys, float_keys


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-10, abs_tol=1e-12)
    return value == other
