"""Read file streams and apply each micro-batch to the target tables exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmill.session import session_settings
from tripmill.sources import storage
from tripmill.sources.compaction import compact
from tripmill.sources.table import Table

# Applies one micro-batch to a table in a single commit.
TableUpdate = Callable[[Table, DataFrame], Table]

# By default, Spark silently skips files more than a week older than the newest it has seen.
_UNBOUNDED_MAX_FILE_AGE = "36500d"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# For unbounded state, use RocksDB with a fixed memory limit per executor.
ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    # With fallocate, each partition's state store preallocates megabytes of disk even when empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in ``input_dir`` or its subfolders as a stream."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_UNBOUNDED_MAX_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies ``updates``, keyed by table location, in order per micro-batch.

    Shared transformations go in ``prepare``, whose result is passed to each update. Spark reads
    all columns of a micro-batch each time it is used, so prune columns on the stream beforehand.
    Tables are compacted every ``compact_every`` micro-batches. Stateful streams may provide
    ``state_settings``, which act as defaults for settings that the session does not define.
    """

    stream: DataFrame
    updates: Mapping[str, TableUpdate]
    output_mode: str = "append"
    prepare: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = 50
    state_settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an ``interval`` such as "1 minute".

        On restart, Spark replays the interrupted micro-batch. Each table commits its last batch ID
        atomically with the data, so tables that have already applied the batch skip it.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(partial(self._apply, checkpoint))
        )
        spark = self.stream.sparkSession
        state_conf = {
            name: spark.conf.get(name, value)
            for name, value in self.state_settings.items()
        }
        with session_settings(spark, state_conf):
            return writer.start()

    def catch_up(self, checkpoint: str) -> None:
        """Process all data that has arrived since the checkpoint, blocking until done."""
        self.start(checkpoint).awaitTermination()

    def _apply(self, checkpoint: str, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Batch IDs reset with a new checkpoint, so track them per query ID.
        marker_key = (
            "stream "
            + json.loads(storage.read_text(spark, f"{checkpoint}/metadata"))["id"]
        )
        if self.prepare is not None:
            batch_df = self.prepare(batch_df)
        for location, update in self.updates.items():
            table = Table.open(spark, location)
            if table.marks.get(marker_key, -1) < batch_id:
                table = update(table.marking(marker_key, batch_id), batch_df)
            elif self.state_settings or self.output_mode != "append":
                # Streaming state only advances when the micro-batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            if (batch_id + 1) % self.compact_every == 0:
                compact(table)
