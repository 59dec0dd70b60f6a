"""CLI commands for the streaming jobs that update tables as files arrive."""

from pyspark.sql import SparkSession

from tripmill.errors import ArgumentError
from tripmill.schemas import BATCH_USAGE_SCHEMA, TASK_RESULT_SCHEMA, TRIP_SCHEMA
from tripmill.sources.zone_csv import read_zone_lookup
from tripmill.streaming import spells, totals, trips
from tripmill.streaming.runner import read_parquet_stream
from tripmill.streaming.usage import build_usage_ledger_job

_SINGLE_TABLE_STREAMS = {
    "load": trips.loading,
    "drop-repeats": trips.dropping_repeats,
    "revenue": totals.revenue_totals,
    "sliding-tips": totals.sliding_tips,
    "running-fares": totals.running_fares,
    "busy-spells": spells.busy_spells,
}
STREAMS = (*_SINGLE_TABLE_STREAMS, "hourly-demand", "enrich")


def stream_trips(
    spark: SparkSession,
    *,
    stream: str,
    inbox: str,
    checkpoint: str,
    table: str,
    side_table: str | None = None,
    lookup: str | None = None,
    interval: str | None = None,
) -> None:
    """Run a streaming job that updates a table from the trip files in a landing directory."""
    trips_df = read_parquet_stream(spark, inbox, TRIP_SCHEMA)
    if stream in _SINGLE_TABLE_STREAMS:
        job = _SINGLE_TABLE_STREAMS[stream](trips_df, table)
    elif side_table is None:
        raise ArgumentError(f"The {stream} stream needs a --side-table.")
    elif stream == "hourly-demand":
        job = totals.hourly_demand(trips_df, table, side_table)
    elif lookup is None:
        raise ArgumentError(f"The {stream} stream needs a --lookup.")
    else:
        job = trips.build_enrichment_job(
            trips_df, read_zone_lookup(spark, lookup), table, side_table
        )
    job.start(checkpoint, interval).awaitTermination()


def stream_usage(
    spark: SparkSession,
    *,
    task_results: str,
    batch_usage: str,
    checkpoint: str,
    table: str,
    interval: str | None = None,
) -> None:
    """Log every job attempt by streaming task results and usage records from two directories."""
    tasks_df = read_parquet_stream(spark, task_results, TASK_RESULT_SCHEMA)
    usage_df = read_parquet_stream(spark, batch_usage, BATCH_USAGE_SCHEMA)
    build_usage_ledger_job(tasks_df, usage_df, table).start(
        checkpoint, interval
    ).awaitTermination()
