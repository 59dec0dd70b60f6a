"""Read WARC archives in parallel blocks by verifying the chain of record boundaries.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a
payload. Each task therefore treats every magic byte sequence in its block as a candidate record
and computes the offset of its successor. The real records are those reachable from the start of
the file. Pointer jumping finds them in a logarithmic number of steps: first within each block,
then across blocks using Spark joins. Each block is then read from its first real record.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tripmill.llm import task_io
from tripmill.llm.arrays import search_sorted_keys
from tripmill.llm.binary_files import list_file_blocks
from tripmill.llm.runtime import materialize_and_count
from tripmill.llm.warc.records import (
    GZIP_MAGIC,
    PAGE_ID_FIELD,
    PLAIN_MAGIC,
    parse_record,
)
from tripmill.operators.groups import with_group_aggregates
from tripmill.session import checkpointed, get_shuffle_partitions

BLOCK_BYTES = 4 << 20
UNREADABLE = "unreadable"

_RECORD_SCHEMA = (
    "file string, offset long, length long, fields map<string, string>, payload binary"
)
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())


def read_warc(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the archives at ``path``, uncompressed or gzipped per record, into one row per record.

    The columns are ``file``, ``offset``, ``length``, ``record_type``, ``record_id``, ``url``,
    ``page_id``, ``refers_to``, ``fields`` (keyed by lower-case name) and ``payload``. If the record
    chain breaks, as in a truncated file, the rest of that file becomes one row of type
    ``unreadable``. Empty files and directories produce no rows.
    """
    blocks = list_file_blocks(spark, path, block_bytes)
    find_candidates = partial(_find_candidate_offsets, block_bytes=block_bytes)
    edges = checkpointed(
        blocks.mapInArrow(find_candidates, "file string, offset long, successor long")
    )
    file_starts, _ = materialize_and_count(blocks.filter(col("block_start") == 0))
    max_file_bytes = file_starts.agg(F.max("file_bytes")).first()[0] or 1
    file_starts = file_starts.select("file", col("block_start").alias("offset"))
    splits = (
        _find_reachable_offsets(
            file_starts, edges, most_hops=(max_file_bytes - 1) // block_bytes
        )
        .groupBy("file", expr(f"offset div {block_bytes}").alias("block"))
        .agg(F.min("offset").alias("offset"))
        .repartition(get_shuffle_partitions(spark), "file", "offset")
    )
    fields = col("fields")
    return splits.mapInArrow(
        partial(_read_block_records, block_bytes=block_bytes), _RECORD_SCHEMA
    ).select(
        "file",
        "offset",
        "length",
        when(fields.isNull(), UNREADABLE)
        .otherwise(fields["warc-type"])
        .alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-target-uri"].alias("url"),
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        fields["warc-refers-to"].alias("refers_to"),
        "fields",
        "payload",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that stores each row's payload.

    For non-revisits this is the record itself. It is null if a revisit refers to a record that is
    not in ``records``. The input is checkpointed, so drop the payloads first if they are not needed.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    original_id = when(is_revisit, col("refers_to")).otherwise(col("record_id"))
    original = F.max(when(~is_revisit & original_id.isNotNull(), struct(*columns)))
    records = checkpointed(records.withColumn("_holder", original_id))
    return with_group_aggregates(records, ["_holder"], original=original).drop(
        "_holder"
    )


def _find_reachable_offsets(
    starts: DataFrame, edges: DataFrame, most_hops: int
) -> DataFrame:
    """Return the offsets reachable within ``most_hops``. Each iteration doubles the hop length."""
    join_keys = ["file", "offset"]
    entry_points = (
        edges.select("file", col("successor").alias("offset")).union(starts).distinct()
    )
    edges = edges.join(entry_points, join_keys)
    reachable = starts
    for _ in range(most_hops.bit_length()):
        edges, _ = materialize_and_count(edges)
        reachable, _ = materialize_and_count(
            reachable.union(
                reachable.join(edges, join_keys).select("file", "successor")
            )
        )
        next_edges = edges.toDF("file", "successor", "farther")
        edges = edges.join(next_edges, ["file", "successor"]).select(
            *join_keys, col("farther").alias("successor")
        )
    return reachable


def _find_candidate_offsets(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record offset and where its chain exits the block or breaks."""
    for block in _iter_rows(batches):
        start, file_size = block["block_start"], block["file_bytes"]
        with _open_buffered(block["file"]) as file:
            magic = (
                GZIP_MAGIC if file.read(len(GZIP_MAGIC)) == GZIP_MAGIC else PLAIN_MAGIC
            )
            file.seek(start)
            content = file.read(min(block_bytes + len(magic) - 1, file_size - start))
            offsets = (
                start + match.start()
                for match in re.finditer(re.escape(magic), content)
            )
            parsed = (
                (offset, parse_record(file, offset, file_size, with_block=False))
                for offset in offsets
            )
            edges = [(offset, record.end) for offset, record in parsed if record]
        offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T.copy()
        while True:
            indices, has_next = search_sorted_keys(offsets, successors)
            if not has_next.any():
                break
            successors[has_next] = successors[indices[has_next]]
        files = pa.repeat(block["file"], len(offsets))
        yield pa.record_batch(
            {"file": files, "offset": offsets, "successor": successors}
        )


def _read_block_records(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the records that start in each block, reading from its first verified offset."""
    for split in _iter_rows(batches):
        position, offsets, records = split["offset"], [], []
        with _open_buffered(split["file"]) as file:
            file_size = file.seek(0, io.SEEK_END)
            while position < min((split["block"] + 1) * block_bytes, file_size):
                offsets.append(position)
                records.append(parse_record(file, position, file_size))
                position = records[-1].end if records[-1] else file_size
        if records:
            yield pa.record_batch(
                {
                    "file": [split["file"]] * len(records),
                    "offset": offsets,
                    "length": np.diff([*offsets, position]),
                    "fields": pa.array(
                        [record and record.fields for record in records], _FIELDS_TYPE
                    ),
                    "payload": pa.array(
                        [record and record.payload for record in records], pa.binary()
                    ),
                }
            )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _open_buffered(uri: str) -> io.BufferedReader:
    return io.BufferedReader(task_io.open_file(uri), 1 << 20)
