"""Serialize and parse WARC 1.1 records, each a separate gzip member to allow random access."""

import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, timedelta
from typing import BinaryIO, NamedTuple

# WARC's recommended default of 6 takes twice as long and saves only 5% on web pages.
GZIP_LEVEL = 3

_GZIP_WINDOW = 31
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class StoredRecord(NamedTuple):
    """A WARC record with its file offset and compressed length."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress one record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, GZIP_LEVEL, _GZIP_WINDOW
    )


def parse_records(stream: BinaryIO) -> Iterator[StoredRecord]:
    """Yield the records in a stream, with field names lowercased.

    Raises an error if the file is corrupt or truncated.
    """
    offset, pending = 0, stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise ValueError(f"The archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or stream.read(_READ_BYTES)
        yield StoredRecord(offset, length, *_split_record(b"".join(chunks), offset))
        offset += length


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP body from a record's content block."""
    return block.partition(_BLANK_LINE)[2]


def format_date(epoch_seconds: int) -> str:
    """Format a Unix timestamp as a WARC date."""
    return (
        (_EPOCH + timedelta(seconds=epoch_seconds)).isoformat().replace("+00:00", "Z")
    )


def _split_record(record: bytes, offset: int) -> tuple[dict[str, str], bytes]:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    field_parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"The gzip member at byte {offset} is not one WARC record")
    return fields, body[:length]
