"""Exact deduplication as a stateful streaming job, using only built-in Spark functions.

Parquet files of documents are read as they arrive. For each digest, RocksDB state with no TTL
stores the id of the first document seen and that document's *locator*: a hash of its file path
plus its row index. The state holds no text. When a digest repeats, both texts are fetched by
locator and compared byte by byte, so a hash collision never merges distinct documents.

Texts are compared after lowercasing A-Z. A null text is treated as an empty string.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripmill.operators.combine import broadcast_if_small, union_all
from tripmill.operators.groups import with_group_aggregates
from tripmill.session import checkpointed, new_scratch_path
from tripmill.sources.frames import create_literal_df
from tripmill.sources.table import Table
from tripmill.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    StreamJob,
    read_parquet_stream,
)

# Duplicates of a text are salted into buckets of about this size to spread comparisons over tasks.
_BUCKET_SIZE = 32
_LOCATOR_TYPE = "struct<file: long, row: long>"
_OCCURRENCE_SCHEMA = (
    f"doc_id long, digest string, locator {_LOCATOR_TYPE},"
    f" first_id long, first_locator {_LOCATOR_TYPE}, differing_text string"
)


def sha256_hex(text: Column) -> Column:
    """Return the SHA-256 hash of ``text`` as a hex string. This is the default digest."""
    return sha2(text, 256)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally deduplicates the Parquet files under ``source``, which must be immutable.

    The streaming state and a table with one row per processed document are stored in ``folder``.
    Later ``catch_up`` calls, in any session, read only new files and the old files they duplicate.
    """

    spark: SparkSession
    source: str
    folder: str
    schema: StructType | str = "doc_id long, text string"
    digest: Callable[[Column], Column] = sha256_hex

    def catch_up(self, files_per_batch: int | None = None) -> ExactDeduplicator:
        """Process all available files exactly once, even across restarts."""
        source_stream = read_parquet_stream(
            self.spark, self.source, self.schema, files_per_batch
        )
        digest_col = self.digest(_normalised_text()).alias("digest")
        digests_df = source_stream.select(
            col("doc_id").cast("long"), digest_col, _locator(source_stream)
        )
        # The stateful query scans its input twice, so hash the texts in a separate query first.
        digest_path = f"{self.folder}/digests"
        writer = digests_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        writer.trigger(availableNow=True).start(
            digest_path, "parquet"
        ).awaitTermination()

        digest_stream = read_parquet_stream(
            self.spark, digest_path, digests_df.schema, files_per_batch
        )
        # Later micro-batches have later timestamps, so the first document is never replaced.
        timestamped_df = digest_stream.withColumn("time", current_timestamp())
        first_seen = F.min(struct("time", "doc_id", "locator")).alias("first")
        stream = union_all(
            [digest_stream, timestamped_df.groupBy("digest").agg(first_seen)]
        )
        batch_handlers = {self._table: self._record}
        job = StreamJob(
            stream,
            batch_handlers,
            "update",
            checkpointed,
            state_settings=ROCKSDB_STATE_STORE_CONF,
        )
        job.catch_up(f"{self.folder}/state")
        return self

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per processed row.

        Each duplicate group keeps exactly one row: the one with the largest id, with nulls ordered
        first and ties going to the later row. ``first_id`` identifies the group and, unlike
        ``keep_id``, is stable as more files arrive. ``locator`` is the row's own file and position.
        """
        table = Table.open(self.spark, self._table)
        occurrences_df = (
            table.read()
            if table.exists
            else create_literal_df(self.spark, [], _OCCURRENCE_SCHEMA)
        )
        grouped_df = with_group_aggregates(
            occurrences_df,
            ["first_locator", "differing_text"],
            keeper=F.max(struct("doc_id", "locator")),
            group_size=count("*"),
        )
        return grouped_df.select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "first_id",
            "locator",
        )

    def kept_rows(self) -> DataFrame:
        """Return the source rows with all their columns, excluding detected duplicates."""
        source_df = self._read_source()
        source_df = source_df.select(struct("*").alias("content"), _locator(source_df))
        duplicates_df = broadcast_if_small(
            self.groups().filter(~col("kept")).select("locator")
        )
        return source_df.join(duplicates_df, "locator", "left_anti").select("content.*")

    @property
    def _table(self) -> str:
        return f"{self.folder}/sightings"

    def _read_source(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.source, recursiveFileLookup=True
        )

    def _record(self, table: Table, batch_df: DataFrame) -> Table:
        """Append a micro-batch's new rows, each with the first document seen for its digest."""
        incoming_df = with_group_aggregates(
            batch_df, ["digest"], known=F.max("first"), copies=count("locator")
        )
        incoming_df = incoming_df.filter(col("locator").isNotNull()).select(
            "doc_id",
            "digest",
            "locator",
            col("known.doc_id").alias("first_id"),
            col("known.locator").alias("first_locator"),
            pmod(xxhash64("locator"), ceil(col("copies") / _BUCKET_SIZE)).alias("lot"),
        )
        incoming_df = checkpointed(incoming_df)
        candidates_df = incoming_df.filter(col("locator") != col("first_locator"))
        verified_df = incoming_df.join(
            self._collisions(candidates_df), "locator", "left"
        )
        return table.commit(verified_df.drop("lot"))

    def _collisions(self, candidates_df: DataFrame) -> DataFrame:
        """Return ``locator`` and ``differing_text`` for candidates that are hash collisions."""
        bucket_keys = ["first_locator", "lot"]
        exploded_locators = explode(array("locator", "first_locator")).alias("locator")
        lookup_df = broadcast_if_small(
            candidates_df.select(*bucket_keys, exploded_locators).distinct()
        )
        file_hashes = [
            row.file for row in lookup_df.select("locator.file").distinct().collect()
        ]
        source_df = self._read_source()
        source_df = source_df.filter(_file_hash(source_df).isin(file_hashes))
        texts_df = lookup_df.join(
            source_df.select(_locator(source_df), "text"), "locator"
        )
        texts_df = texts_df.withColumn("text", _normalised_text())
        original_text = when(col("locator") == col("first_locator"), col("text"))
        compared_df = texts_df.withColumn(
            "original", F.max(original_text).over(Window.partitionBy(*bucket_keys))
        )
        collisions_df = compared_df.filter(col("text") != col("original"))
        return collisions_df.select("locator", col("text").alias("differing_text"))


def deduplicate_files(spark: SparkSession, source_path: str) -> ExactDeduplicator:
    """Deduplicate a Parquet file or directory without copying it, with state in scratch storage."""
    return ExactDeduplicator(spark, source_path, new_scratch_path(spark)).catch_up()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per distinct text, the one with the largest id, even among identical rows.

    Locators refer to files, so the rows are first staged in shared scratch storage.
    """
    spark = documents.sparkSession
    scratch_path = new_scratch_path(spark)
    source_path = f"{scratch_path}/documents"
    documents.write.parquet(source_path, compression="zstd")
    return (
        ExactDeduplicator(spark, source_path, scratch_path, documents.schema)
        .catch_up()
        .kept_rows()
    )


def _locator(df: DataFrame) -> Column:
    row_index = df.metadataColumn("_metadata").row_index
    return struct(_file_hash(df).alias("file"), row_index.alias("row")).alias("locator")


def _file_hash(df: DataFrame) -> Column:
    return xxhash64(df.metadataColumn("_metadata").file_path)


def _normalised_text() -> Column:
    # For pure ASCII, lower() is equivalent to translate() and many times faster.
    is_ascii = octet_length("text") == length("text")
    translated = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return coalesce(when(is_ascii, lower("text")).otherwise(translated), lit(""))
