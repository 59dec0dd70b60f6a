"""Sharded token storage with an index that locates any document in a constant number of reads.

::

    <folder>/shards/part-0000000.bin   flat token files, sorted by ascending document id
    <folder>/index/part-0000000.mph    the key count, the pilots, and one entry per slot
    <folder>/keys/                     document ids as Parquet, since a hash index cannot list them
    <folder>/store.json                token dtype and index partition metadata; written last

A document's *fingerprint* is the xxHash64 of its id. It selects the index partition, and that
partition's minimal perfect hash selects the entry. Each entry stores its fingerprint so that
lookups can reject unknown ids. Distinct 64-bit ids never share a fingerprint, so this check has
no false positives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, pmod, struct, xxhash64

from tripmill.errors import MissingInputError
from tripmill.llm import task_io
from tripmill.llm.arrays import list_array, sizes_to_offsets, run_offsets
from tripmill.llm.binary_files import part_file_name, write_partition_files
from tripmill.llm.runtime import ship_library
from tripmill.llm.tokens import flat_files
from tripmill.llm.tokens.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from tripmill.llm.words import to_binary_array
from tripmill.session import get_shuffle_partitions
from tripmill.sources import storage

KEYS_PER_PART = 1_000_000

_INDEX_SUFFIX = ".mph"
_HEADER_DTYPE = np.dtype("<u8")
_LOCATION_FIELDS = {"shard": "<u4", "offset": "<u8", "n_tokens": "<u4", "start": "<u8"}
_ENTRY_DTYPE = np.dtype([("fingerprint", "<i8"), *_LOCATION_FIELDS.items()])
_SPARK_HASH_SEED = 42
# One task fetches all documents starting in a token range of this size; adjacent reads are merged.
_TOKENS_PER_READ = 1 << 18


@dataclass(frozen=True)
class TokenStore:
    """Handle to a completed store. It holds no Spark session, so any Python process can use it."""

    uri: str
    id_type: str
    n_parts: int
    empty_parts: frozenset[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open the store in ``folder``."""
        if not storage.exists(spark, f"{folder}/store.json"):
            raise MissingInputError(f"There is no finished token store at {folder}.")
        metadata = json.loads(storage.read_text(spark, f"{folder}/store.json"))
        uri = task_io.qualify_path(spark, folder)
        return cls(
            uri,
            metadata["id_type"],
            metadata["n_parts"],
            frozenset(metadata["empty_parts"]),
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None, in four small reads regardless of store size."""
        digest = xxhash.xxh64_intdigest(
            np.array(doc_id, "<i8").tobytes(), _SPARK_HASH_SEED
        )
        key = np.array([digest], np.uint64)
        fingerprint = key.view(np.int64)[0]
        if (part := fingerprint % self.n_parts) in self.empty_parts:
            return None
        with task_io.open_file(self._index_uri(part)) as file:

            def read(dtype: np.dtype, start: int, index: int) -> np.ndarray:
                position = int(start + index * dtype.itemsize)
                return np.frombuffer(file.read_at(dtype.itemsize, position), dtype)

            n_keys = int(read(_HEADER_DTYPE, 0, 0)[0])
            pilot = read(
                PILOT_DTYPE, _HEADER_DTYPE.itemsize, compute_buckets(key, n_keys)[0]
            )
            entry = read(
                _ENTRY_DTYPE,
                _entries_offset(n_keys),
                compute_slots(key, pilot, n_keys)[0],
            )[0]
        if entry["fingerprint"] != fingerprint:
            return None
        return self._read_ids(entry["shard"], entry["offset"], entry["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the distinct ``doc_id`` values in the store."""
        return spark.read.schema("doc_id long").parquet(
            task_io.to_spark_path(f"{self.uri}/keys")
        )

    def fetch(self, doc_ids: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for each distinct requested id in the store.

        ``start`` is the document's global token offset across all shards. ``ids`` is an array or,
        with ``packed``, a binary value of little-endian unsigned 32-bit integers.
        """
        ship_library(doc_ids.sparkSession)
        keys = doc_ids.select(col("doc_id").cast("long")).dropna().distinct()
        keys = (
            _with_index_partition(keys, self.n_parts)
            .repartition("part")
            .sortWithinPartitions("part")
        )
        location_schema = ", ".join(
            f"{name} long" for name in ["doc_id", *_LOCATION_FIELDS]
        )
        read_bucket = floor(col("start") / _TOKENS_PER_READ)
        schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
        return (
            keys.mapInArrow(self._look_up, location_schema)
            .repartition(get_shuffle_partitions(doc_ids.sparkSession), read_bucket)
            .sortWithinPartitions("start")
            .mapInArrow(partial(self._read_documents, packed=packed), schema)
        )

    def _look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_part = lru_cache(maxsize=1)(self._load_part)
        for batch in batches:
            parts = batch["part"].to_numpy()
            for start, end in pairwise(run_offsets(parts).tolist()):
                if parts[start] in self.empty_parts:
                    continue
                pilots, entries = load_part(parts[start])
                fingerprints = batch["fingerprint"][start:end].to_numpy()
                keys = fingerprints.view(np.uint64)
                n_keys = len(entries)
                candidates = entries[
                    compute_slots(keys, pilots[compute_buckets(keys, n_keys)], n_keys)
                ]
                locations = {
                    name: candidates[name].astype(np.int64) for name in _LOCATION_FIELDS
                }
                rows = pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], **locations}
                )
                yield rows.filter(candidates["fingerprint"] == fingerprints)

    def _read_documents(
        self, batches: Iterator[pa.RecordBatch], packed: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, offsets, sizes, starts = (
                batch[name].to_numpy() for name in _LOCATION_FIELDS
            )
            gaps = starts - sizes_to_offsets(sizes)[:-1]
            for first, end in pairwise(
                run_offsets(shards, gaps, starts // _TOKENS_PER_READ).tolist()
            ):
                ids = self._read_ids(
                    shards[first], offsets[first], sizes[first:end].sum()
                )
                ids = ids.astype("<i4")
                doc_offsets = sizes_to_offsets(sizes[first:end])
                if packed:
                    ids = to_binary_array(ids, doc_offsets * ids.itemsize).cast(
                        pa.binary()
                    )
                else:
                    ids = list_array(ids, doc_offsets)
                yield batch[first:end].select(["doc_id", "start"]).append_column(
                    "ids", ids
                )

    def _load_part(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        with task_io.open_file(self._index_uri(part)) as file:
            content = file.read()
        n_keys = int(np.frombuffer(content, _HEADER_DTYPE, 1)[0])
        pilots = np.frombuffer(
            content, PILOT_DTYPE, bucket_count(n_keys), _HEADER_DTYPE.itemsize
        )
        return pilots, np.frombuffer(
            content, _ENTRY_DTYPE, n_keys, _entries_offset(n_keys)
        )

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        uri = f"{self.uri}/shards/{part_file_name(shard, flat_files.SUFFIX)}"
        content = task_io.read_range(uri, int(offset) * itemsize, int(count) * itemsize)
        return np.frombuffer(content, self.id_type, int(count))

    def _index_uri(self, part: int) -> str:
        return f"{self.uri}/index/{part_file_name(part, _INDEX_SUFFIX)}"


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize all documents, appending ``end_id`` to each, into a store in a new ``folder``.

    Null or empty text is stored as just the end id. Rows with a duplicate ``doc_id`` are all
    written, ordered by text hash, and the index points to the first. Rows with a null ``doc_id``
    sort first and are not indexed.
    """
    spark = documents.sparkSession
    sorted_df = documents.select("doc_id", "text").repartitionByRange(
        "doc_id", xxhash64("text")
    )
    sorted_df = sorted_df.sortWithinPartitions("doc_id", xxhash64("text"))
    written_df = flat_files.write_token_files(
        sorted_df, f"{folder}/shards", tokenizer_file, end_id
    )
    written_df = written_df.select(
        "doc_id", col("part").alias("shard"), "offset", "n_tokens"
    )

    # The unpartitioned window is safe here because its input has only one row per shard.
    shard_sizes = written_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    locations = written_df.join(
        shard_sizes.select("shard", shard_start.alias("before")), "shard"
    )
    locations = locations.dropna().withColumn("start", col("before") + col("offset"))
    entries = locations.groupBy("doc_id").agg(
        F.min(struct(*_LOCATION_FIELDS)).alias("place")
    )

    n_parts = max(
        written_df.count() // keys_per_part + 1, get_shuffle_partitions(spark)
    )
    entries = _with_index_partition(entries.select("doc_id", "place.*"), n_parts)
    entries = entries.repartitionById(n_parts, "part")
    indexed_df = write_partition_files(
        entries, f"{folder}/index", _INDEX_SUFFIX, _write_index, "doc_id long"
    )
    indexed_df.select("doc_id").write.parquet(f"{folder}/keys")

    non_empty_parts = {
        row.part for row in indexed_df.select("part").distinct().collect()
    }
    metadata = {
        "id_type": flat_files.id_type(tokenizer_file, end_id),
        "n_parts": n_parts,
        "empty_parts": sorted(set(range(n_parts)) - non_empty_parts),
    }
    storage.write_text_atomically(spark, f"{folder}/store.json", json.dumps(metadata))
    return TokenStore.open(spark, folder)


def _with_index_partition(df: DataFrame, n_parts: int) -> DataFrame:
    df = df.withColumn("fingerprint", xxhash64("doc_id"))
    return df.withColumn("part", pmod("fingerprint", n_parts).cast("int"))


def _entries_offset(n_keys: int) -> int:
    return _HEADER_DTYPE.itemsize + bucket_count(n_keys) * PILOT_DTYPE.itemsize


def _write_index(
    batches: Iterator[pa.RecordBatch], file: pa.NativeFile
) -> Iterator[pa.RecordBatch]:
    rows = pa.concat_batches(list(batches))
    keys = rows["fingerprint"].to_numpy().view(np.uint64)
    n_keys = len(rows)
    pilots = find_pilots(keys)
    slots = compute_slots(keys, pilots[compute_buckets(keys, n_keys)], n_keys)
    entries = np.zeros(n_keys, _ENTRY_DTYPE)
    for name in _ENTRY_DTYPE.names:
        entries[name][slots] = rows[name].to_numpy()
    for section in (np.array(n_keys, _HEADER_DTYPE), pilots, entries):
        file.write(section.tobytes())
    yield rows.select(["doc_id"])
