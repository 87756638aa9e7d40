"""Read and write WARC archives of web pages with payload deduplication.

An archive is a directory of ``.warc.gz`` files and a ``manifest`` table that lists them. Tasks
write uniquely named files and Spark commits the manifest, so files from failed or duplicate task
attempts are never read. The directory must be accessible to Arrow on every executor.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.llm import warc_format
from txnrisk.llm.joins import aggregate_for_skew_join
from txnrisk.llm.tasks import BLOCK_BYTES, Batches, split_batch, map_batches
from txnrisk.llm.warc_format import StoredRecord, format_date, format_record
from txnrisk.sources import filesystem
from txnrisk.sources.scratch import broadcast_if_small

MIN_REVISIT_BYTES = 100
FILE_BYTES = 128 << 20
UNKNOWN_URL = "about:blank"

RECORD_SCHEMA = """
    page_id long, url string, captured_at timestamp, record_type string, record_id string,
    refers_to_record string, payload_digest string, payload_bytes long, payload binary,
    filename string, offset long, length long
"""

_MANIFEST_SCHEMA = "filename string, records long, bytes long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 1 << 20


def write_archive(
    pages_df: DataFrame,
    archive_dir: str,
    captured_at: Column | str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID (nulls
    last) becomes a response record and the rest become revisit records. Null HTML is treated as
    empty, null URLs become ``UNKNOWN_URL``, and spaces and control characters in URLs are
    percent-encoded. Duplicate rows are each written with the same record ID. The capture time
    defaults to 1970-01-01.
    """
    archive_uri = filesystem.qualify_path(pages_df.sparkSession, archive_dir)
    epoch_seconds = (
        F.lit(0) if captured_at is None else F.zeroifnull(F.unix_seconds(captured_at))
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    record_key = F.to_json(F.struct("page_id", "url", "seconds", "digest"))
    captures_df = (
        pages_df.select(
            "page_id", "url", epoch_seconds.alias("seconds"), payload.alias("payload")
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record", F.md5(record_key))
    )
    first_capture = F.min(
        F.struct(F.isnull("page_id"), "page_id", "record", "url", "seconds")
    )
    originals_df = (
        captures_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), first_capture.alias("original"))
        .where(F.col("copies") > 1)
    )
    row_bytes = 192 + F.zeroifnull(F.octet_length("original.url"))
    joined_df = captures_df.join(
        broadcast_if_small(originals_df, row_bytes), "digest", "left"
    )
    manifest_df = map_batches(
        joined_df,
        lambda batches: _write_files(batches, archive_uri, file_bytes),
        _MANIFEST_SCHEMA,
    )
    manifest_df.write.parquet(f"{archive_dir}/manifest")


def read_archive(
    spark: SparkSession, archive_dir: str, payloads: bool = True
) -> DataFrame:
    """Read an archive's response and revisit records into a DataFrame with ``RECORD_SCHEMA``.

    Every stored payload is verified against its digest, and returned unless ``payloads`` is false.
    Revisit records have null ``payload`` and ``payload_bytes``; see ``resolve_revisits``.
    """
    archive_uri = filesystem.qualify_path(spark, archive_dir)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Batches) -> Batches:
        for filename in chain.from_iterable(
            batch["filename"].to_pylist() for batch in batches
        ):
            for rows in _read_file(archive_uri, filename, payloads):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")
    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "filename"
    )
    return map_batches(partitioned_df, read_files, schema)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join revisits to their responses to fill in ``payload_bytes`` and ``refers_to`` (page ID)."""
    responses_df = records_df.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to_record"), "page_id", "payload_bytes"
    )
    agg_exprs = F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias(
        "_original_bytes"
    )
    originals_df = aggregate_for_skew_join(
        responses_df, ["refers_to_record"], *agg_exprs
    )
    revisits_df = records_df.where(F.col("record_type") == "revisit").drop("refers_to")
    resolved_df = revisits_df.join(originals_df, "refers_to_record", "left")
    return records_df.where(F.col("record_type") != "revisit").unionByName(
        resolved_df.withColumn("payload_bytes", F.col("_original_bytes")).drop(
            "_original_bytes"
        ),
        allowMissingColumns=True,
    )


def _write_files(batches: Batches, archive_uri: str, file_bytes: int) -> Batches:
    fs, archive_dir = _resolve_filesystem(archive_uri)
    blocks = chain.from_iterable(split_batch(batch, BLOCK_BYTES) for batch in batches)
    captures = chain.from_iterable(block.to_pylist() for block in blocks)
    for first_capture in captures:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        num_records = 0
        fs.create_dir(archive_dir)
        with fs.open_output_stream(
            f"{archive_dir}/{filename}", None, _BUFFER_BYTES
        ) as stream:
            size = stream.write(
                _format_warcinfo_record(filename, first_capture["seconds"])
            )
            for capture in chain([first_capture], captures):
                size += stream.write(_format_capture_record(capture))
                num_records += 1
                if size >= file_bytes:
                    break
        yield pa.record_batch(
            {"filename": [filename], "records": [num_records], "bytes": [size]}
        )


def _format_warcinfo_record(filename: str, epoch_seconds: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _format_record_id(uuid.uuid4().hex),
        "WARC-Date": format_date(epoch_seconds),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: txnrisk\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_capture_record(capture: dict) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _format_record_id(capture["record"]),
        "WARC-Date": format_date(capture["seconds"]),
        "WARC-Target-URI": _format_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "X-Page-ID": capture["page_id"],
    }
    http_header = _HTTP_HEADER % len(capture["payload"])
    original = capture["original"]
    if original is None or original["record"] == capture["record"]:
        return format_record(fields, http_header + capture["payload"])
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _format_record_id(original["record"]),
        "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
        "WARC-Refers-To-Date": format_date(original["seconds"]),
    }
    return format_record(fields, http_header)


def _read_file(archive_uri: str, filename: str, payloads: bool) -> Iterator[list[dict]]:
    fs, archive_dir = _resolve_filesystem(archive_uri)
    rows, size = [], 0
    with fs.open_input_stream(
        f"{archive_dir}/{filename}", None, _BUFFER_BYTES
    ) as stream:
        for record in warc_format.parse_records(stream):
            if record.fields["warc-type"] in ("response", "revisit"):
                rows.append(_record_to_row(record, filename, payloads))
                size += record.length + len(record.block)
            if size >= BLOCK_BYTES:
                yield rows
                rows, size = [], 0
    yield rows


def _record_to_row(record: StoredRecord, filename: str, payloads: bool) -> dict:
    fields = record.fields
    row = {
        "page_id": int(fields["x-page-id"]) if "x-page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
        "filename": filename,
        "offset": record.offset,
        "length": record.length,
    }
    if row["record_type"] == "revisit":
        return row
    payload = warc_format.extract_http_payload(record.block)
    if hashlib.sha256(payload).hexdigest() != row["payload_digest"]:
        raise ValueError(
            f"The payload at byte {record.offset} of {filename} has another digest"
        )
    return row | {
        "payload_bytes": len(payload),
        "payload": payload if payloads else None,
    }


def _format_record_id(hex_id: str) -> str:
    return f"<{uuid.UUID(hex_id, version=3).urn}>"


def _format_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url or UNKNOWN_URL)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
