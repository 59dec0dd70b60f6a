"""Serialize and parse individual WARC records, uncompressed or as one gzip member each."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
# Extension header field that preserves the page id in the archive.
PAGE_ID_FIELD = "WARC-Page-ID"

_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_PATTERN = re.compile(rb"([!-9;-~]++):(.*)\r\n")
_RECORD_SEPARATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A record's header fields (by lower-case name), content block and exclusive end offset."""

    fields: dict[str, str]
    block: bytes
    end: int

    @property
    def payload(self) -> bytes:
        """The block with any HTTP header removed. Transfer and content encodings are left as is."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_RECORD_SEPARATOR)[2] if is_http else self.block


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting fields set to None and adding ``Content-Length``."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _RECORD_SEPARATOR
        + block
        + _RECORD_SEPARATOR
    )
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def parse_record(
    file: BinaryIO, start: int, file_size: int, with_block: bool = True
) -> Record | None:
    """Parse the record at offset ``start``. Return None if it is truncated or malformed."""
    file.seek(start)
    if file.read(len(GZIP_MAGIC)) != GZIP_MAGIC:
        return _parse_uncompressed_record(file, start, file_size, with_block)
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        try:
            content += decompressor.decompress(chunk := file.read(1 << 13))
        except zlib.error:
            return None
        if not chunk or not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
            return None
    record = _parse_uncompressed_record(
        io.BytesIO(content), 0, len(content), with_block
    )
    if record is None or record.end != len(content):
        return None
    return record._replace(end=file.tell() - len(decompressor.unused_data))


def _parse_uncompressed_record(
    file: BinaryIO, start: int, file_size: int, with_block: bool
) -> Record | None:
    file.seek(start)
    if not _VERSION_PATTERN.fullmatch(file.readline(10)):
        return None
    fields, name = {}, None
    while (line := file.readline()) != b"\r\n":
        if match := _FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        return None
    block_start = file.tell()
    end = block_start + int(length) + len(_RECORD_SEPARATOR)
    if end > file_size:
        return None
    block = file.read(int(length)) if with_block else b""
    file.seek(end - len(_RECORD_SEPARATOR))
    return (
        Record(fields, block, end)
        if file.read(len(_RECORD_SEPARATOR)) == _RECORD_SEPARATOR
        else None
    )
