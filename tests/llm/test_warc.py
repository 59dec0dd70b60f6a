"""Tests for WARC I/O. All pages and archives are synthetic, and some are deliberately corrupt."""

import gzip
import re
import zlib
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, with_conflicting_columns
from tests.support import assert_rows_equal, create_df
from tripmill.llm.warc import read_warc, resolve_revisits, write_warc

PAGE_SCHEMA = "page_id long, url string, html string"
URL = "https://example.org/"


def make_record(payload: bytes, extra_headers: bytes = b"") -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\n%sContent-Length: %d" % (
        extra_headers,
        len(payload),
    )
    return b"\r\n\r\n".join([header, payload, b""])


def member(content: bytes) -> bytes:
    """Wrap content in an uncompressed gzip member, so embedded magic bytes stay visible."""
    return zlib.compress(content, 0, 31)


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_with_revisits(spark, tmp_path, compress):
    large_html, small_html = "é" * 500, "x" * 999
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        make_record(b"quoted").decode() * 3,
        *EDGE_CASE_TEXTS,
    ]
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(page_id, URL, html) for page_id, html in enumerate(htmls)]
    )
    index_df = write_warc(
        with_conflicting_columns(pages_df).coalesce(2), str(tmp_path), compress=compress
    )
    records_df = read_warc(spark, str(tmp_path), block_bytes=3000)
    assert_rows_equal(
        records_df.select("page_id", "offset", "length"),
        index_df.drop("file").collect(),
    )
    records_by_id = index_by_id(
        resolve_revisits(records_df, "page_id", "payload"), "page_id"
    )
    for page_id, html in enumerate(htmls):
        assert records_by_id[page_id]["record_type"] == (
            "revisit" if page_id < 2 else "response"
        )
        expected = {"page_id": max(page_id, 2), "payload": (html or "").encode()}
        assert records_by_id[page_id]["original"] == expected
    assert records_by_id[0]["payload"] == b""


def test_compressed_archive_is_valid_gzip_with_standard_records(spark, tmp_path):
    pages_df = create_df(spark, PAGE_SCHEMA, [(7, "http://a/b c\r\nX: y", "hi")])
    write_warc(pages_df, str(tmp_path), captured_at=datetime(2024, 5, 6, tzinfo=UTC))
    (archive,) = tmp_path.glob("*.warc.gz")
    header, block = gzip.decompress(archive.read_bytes()).decode().split("\r\n\r\n", 1)
    assert re.sub("urn:uuid:[0-9a-f-]{36}", "id", header).split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <id>",
        "WARC-Date: 2024-05-06T00:00:00Z",
        "WARC-Target-URI: http://a/b%20c%0D%0AX:%20y",
        "WARC-Page-ID: 7",
        "WARC-Payload-Digest: sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block) - 4}",
    ]
    assert block.startswith("HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\nhi\r\n\r\n"
    )


@pytest.mark.parametrize("block_bytes", [37, 1 << 20])
@pytest.mark.parametrize("pack", [bytes, member])
def test_records_embedded_in_payload_are_not_parsed(spark, tmp_path, pack, block_bytes):
    embedded_record = pack(make_record(b"false"))
    # The second payload is truncated so that its embedded record ends where a real record starts.
    payloads = [
        embedded_record * 6,
        embedded_record[:-4],
        b"WARC/1.0\r\n" * 9,
        b"",
        b"\x1f\x8b\x08 noise",
        embedded_record,
    ]
    records = [pack(make_record(payload)) for payload in payloads]
    (tmp_path / "crawl 1.warc").write_bytes(b"".join(records))
    records_df = read_warc(spark, str(tmp_path), block_bytes).select(
        "offset", "payload"
    )
    assert_rows_equal(
        records_df, zip(accumulate(map(len, records), initial=0), payloads)
    )


@pytest.mark.parametrize("pack", [bytes, member])
def test_remainder_of_corrupt_file_is_reported_as_unreadable(spark, tmp_path, pack):
    valid_record = pack(make_record(b"fine", b"Note: folded\r\n  line\r\n"))
    (tmp_path / "cut").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "other").write_bytes(b"no archive " + valid_record)
    (tmp_path / "empty").write_bytes(b"")
    records_df = read_warc(spark, str(tmp_path), 64).select(
        "record_type", "length", "fields.note"
    )
    corrupt_rows = [
        ("unreadable", len(valid_record) - 9, None),
        ("unreadable", len(valid_record) + 11, None),
    ]
    assert_rows_equal(
        records_df, [("resource", len(valid_record), "folded line"), *corrupt_rows]
    )


def test_writes_one_record_per_row_including_duplicates_and_nulls(spark, tmp_path):
    large_html = "x" * 1000
    pages = [
        (3, URL, large_html),
        (3, URL, large_html),
        (1, URL, large_html),
        (1, URL, large_html),
        (None, URL, large_html),
    ]
    write_warc(
        create_df(spark, PAGE_SCHEMA, [*pages, (None, None, None)]), str(tmp_path)
    )
    revisits = [(page_id, URL, "revisit") for page_id in (1, 1, None)]
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select("page_id", "url", "record_type"),
        [*[(3, URL, "response")] * 2, *revisits, (None, "about:blank", "response")],
    )


def test_handles_empty_input(spark, tmp_path):
    assert_rows_equal(write_warc(create_df(spark, PAGE_SCHEMA, []), str(tmp_path)), [])
    assert_rows_equal(resolve_revisits(read_warc(spark, str(tmp_path)), "page_id"), [])
