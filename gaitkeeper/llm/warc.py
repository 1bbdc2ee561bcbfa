"""Web archives: WARC 1.1 records in seekable Zstandard bundles, with deduplicated payloads.

A fully decompressed bundle is a standard WARC file. The folder's index maps every record id and
page id to a frame and an offset within it, so reading a page decompresses only one frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from gaitkeeper.llm.bundles import (
    FRAME_BYTES,
    IndexEntry,
    read_index,
    read_records,
    write_bundles,
)
from gaitkeeper.llm.seekable import CorruptFileError
from gaitkeeper.operators.joins import join_many_to_one
from gaitkeeper.sources import files
from gaitkeeper.sources.scratch import materialize
from gaitkeeper.tasks import Batches

# The profile that WARC 1.1 defines for a revisit whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:invalid"

_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
) -> None:
    """Write one WARC record per (page_id, url, html) row to a new folder.

    The payload is the UTF-8 encoded `html`, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record and
    the others become revisits of it. Rows tied for that id are all responses; null ids sort lowest.
    Duplicate rows each produce an identical record, including its id. Spaces and control characters
    in URLs are percent-encoded. Other columns are ignored.
    """
    files.require_path_absent(pages.sparkSession, folder)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    url = coalesce(make_valid_utf8(col("url").cast("string")), lit(NO_URL))
    df = pages.select(
        struct(col("page_id").cast("long").alias("id"), url.alias("url")).alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    eligible = df.filter(length("payload") >= min_revisit_bytes)
    groups = eligible.groupBy("content").agg(
        F.max("page").alias("stored"), count("*").alias("n")
    )
    duplicates = materialize(groups.filter(col("n") > 1).drop("n"))
    df = join_many_to_one(df, duplicates, "content", "left").select(
        "page", "stored", "payload"
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    key_schema = "record_id string, page_id long"
    write_bundles(
        df,
        partial(_encode_records, date=date),
        key_schema,
        folder,
        ".warc.zst",
        frame_bytes,
    )


def read_warc(
    spark: SparkSession, folder: str, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read records, optionally filtered to the `page_id` or `record_id` values in `lookup_keys`.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload. Responses include
    the `payload`, verified against its digest. Revisits have a null payload, and `refers_to`
    identifies the page that stores it. A corrupt frame or record raises an error.
    """
    return read_records(
        read_index(spark, folder, lookup_keys), folder, _decode_record, _RECORD_SCHEMA
    )


def _encode_records(
    batches: Batches, date: str
) -> Iterator[tuple[tuple[str, int | None], bytes]]:
    for batch in batches:
        pages = batch["page"].to_pylist()
        originals = batch["stored"].to_pylist()
        for page, original, value in zip(pages, originals, batch["payload"]):
            payload = value.as_py()
            digest = _compute_payload_digest(payload)
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": _make_record_id(page, digest),
                "WARC-Date": date,
                "WARC-Target-URI": _escape_header_url(page["url"]),
                "WARC-Page-ID": page["id"],
                "WARC-Payload-Digest": f"sha1:{digest}",
                "Content-Type": "application/http; msgtype=response",
            }
            http_headers = {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": len(payload),
            }
            block = _format_headers("HTTP/1.1 200 OK", http_headers)
            if original is None or original["id"] == page["id"]:
                block += payload
            else:
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": _make_record_id(original, digest),
                    "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
                    "WARC-Refers-To-Date": date,
                    "WARC-Refers-To-Page-ID": original["id"],
                }
            header = _format_headers(
                "WARC/1.1", fields | {"Content-Length": len(block)}
            )
            yield (fields["WARC-Record-ID"], page["id"]), header + block + _BLANK_LINE


def _decode_record(entry: IndexEntry, record: bytes) -> tuple:
    fields, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    url = fields["WARC-Target-URI"]
    is_response = fields["WARC-Type"] == "response"
    if fields["WARC-Record-ID"] != entry["record_id"]:
        raise CorruptFileError(
            f"record {entry['record_id']} is not where the index says"
        )
    if is_response and _compute_payload_digest(payload) != digest:
        raise CorruptFileError(
            f"the payload of {entry['record_id']} does not match its digest"
        )

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return (
        get_int_field("WARC-Page-ID"),
        None if url == NO_URL else url,
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        get_int_field("WARC-Refers-To-Page-ID"),
        int(http_headers["Content-Length"]),
        digest,
        payload if is_response else None,
    )


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _make_record_id(page: Mapping[str, object], digest: str) -> str:
    """Build a deterministic id, so a revisit can reference its response without reading it."""
    name = f"{page['url']} {page['id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_header_url(url: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
