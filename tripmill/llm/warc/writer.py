"""Write pages as WARC archives, deduplicating large payloads with revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8, sha2

from tripmill.llm.binary_files import write_partition_files
from tripmill.llm.warc.records import PAGE_ID_FIELD, format_record
from tripmill.operators.combine import broadcast_if_small, join_null_safe
from tripmill.operators.groups import with_group_aggregates
from tripmill.session import checkpointed

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to an empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and its duplicates as revisits. Rows that tie for the largest id are all
    responses, and null ids sort lowest. Null html becomes an empty payload, a missing URL becomes
    ``about:blank``, and control characters and spaces in a URL are percent-encoded.

    Returns the ``page_id``, ``file``, ``offset`` and ``length`` of each record.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    large_pages = pages.filter(length("payload") >= min_revisit_bytes).select(
        "page_id", "content"
    )
    large_pages = with_group_aggregates(
        checkpointed(large_pages), ["content"], original=F.max("page_id")
    )
    revisits = large_pages.filter(
        ~col("page_id").eqNullSafe(col("original"))
    ).distinct()
    records = join_null_safe(
        pages, broadcast_if_small(revisits), ["page_id", "content"], "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(
        batches: Iterator[pa.RecordBatch], file: pa.NativeFile
    ) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in batches:
            offsets, lengths = [], []
            for page in batch.to_pylist():
                offsets.append(position)
                lengths.append(file.write(_record(page, date, compress)))
                position += lengths[-1]
            byte_ranges = {"offset": offsets, "length": lengths}
            yield pa.record_batch({"page_id": batch["page_id"], **byte_ranges})

    suffix = ".warc.gz" if compress else ".warc"
    manifest = write_partition_files(
        records,
        folder,
        suffix,
        write_partition,
        "page_id long, offset long, length long",
    )
    return manifest.select("page_id", "file", "offset", "length")


def _record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] is not None
    url = re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["content"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    return format_record(fields, block, compress)


def _record_id(page_id: int | None, content_hash: str) -> str:
    """Return a deterministic id, so a revisit can reference an original written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content_hash}').urn}>"
