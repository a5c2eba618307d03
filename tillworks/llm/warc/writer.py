"""Write pages to WARC files, deduplicating large payloads."""

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2

from tillworks.llm.batches import Batches, split_batches_by_size
from tillworks.llm.columns import text_or_empty
from tillworks.llm.warc.framing import encode_chunked, serialize_record
from tillworks.operators.joins import lookup_join
from tillworks.storage.folders import refusing_existing
from tillworks.storage.paths import change_suffixes
from tillworks.storage.workspace import scratch_tables

PAGE_ID_FIELD = "X-Page-ID"
PLACEHOLDER_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
MAX_SEGMENT_BYTES = 2**23


@dataclass(frozen=True)
class ArchiveLayout:
    """Size and compression settings for WARC records and files.

    Responses longer than `segment_bytes` are split using continuation records. This bounds each
    content block, so a file holds at most `file_bytes` of block data regardless of page size.
    """

    min_revisit_bytes: int = 1000
    chunk_bytes: int = 2**12
    segment_bytes: int = 2**14
    file_bytes: int = 2**26
    gzip_level: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.segment_bytes <= min(self.file_bytes, MAX_SEGMENT_BYTES):
            raise ValueError(
                f"a segment must fit both a file and {MAX_SEGMENT_BYTES} bytes"
            )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write rows of `page_id`, `url` and `html` as `.warc.gz` files to a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id is written as the response and the rest as revisits that refer to it. All records are
    timestamped with `captured_at`, which defaults to the current time.

    Null HTML is written as empty and a null URL as `about:blank`. Spaces and control characters in
    URLs are percent-encoded. A null id is omitted from its record and sorts below all other ids.
    Duplicate rows produce duplicate records.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    html = text_or_empty("html").cast("binary")
    # Records carry SHA-1 payload digests, but SHA-1 is too weak to use as the deduplication key.
    payloads = pages.select(
        "page_id", "url", html.alias("text"), sha2(html, 256).alias("content")
    )
    duplicates = (
        payloads.filter(octet_length("text") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("pages"))
        .filter("pages > 1")
    )
    with scratch_tables(spark) as store, refusing_existing(output_dir):
        joined = lookup_join(
            payloads, store(duplicates.drop("pages"), "repeated-payloads"), "content"
        )
        members = joined.mapInArrow(
            partial(_encode_gzip_members, layout, date), "value binary"
        )
        # Spark's text writer passes bytes through and commits files safely on any storage backend.
        # Its line separator supplies the trailing zero byte of every gzip member under 16 MiB.
        writer = members.select(col("value").cast("string")).write
        writer = writer.option(
            "maxRecordsPerFile", layout.file_bytes // layout.segment_bytes
        )
        writer.text(output_dir, compression="none", lineSep="\0")
    change_suffixes(spark, output_dir, ".txt", ".warc.gz")


def _encode_gzip_members(layout: ArchiveLayout, date: str, batches: Batches) -> Batches:
    """Compress each record into a gzip member, omitting the member's last byte.

    A record with an oversized header is split across several members.
    """
    max_member_bytes = MAX_SEGMENT_BYTES * 3 // 2
    for batch in split_batches_by_size(batches):
        members = [
            gzip.compress(
                record[offset : offset + max_member_bytes], layout.gzip_level, mtime=0
            )[:-1]
            for page in batch.to_pylist()
            for record in _build_page_records(page, layout, date)
            for offset in range(0, len(record), max_member_bytes)
        ]
        yield pa.record_batch({"value": pa.array(members, pa.binary())})


def _build_page_records(
    page: dict[str, Any], layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    payload = page["text"]
    record_id = _record_id(page["page_id"], page["content"])
    url = re.sub(
        r"[\x00-\x20\x7f<>]",
        lambda match: f"%{ord(match[0]):02X}",
        page["url"] or PLACEHOLDER_URL,
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if page["response_id"] not in (None, page["page_id"]):
        fields["WARC-Type"], fields["WARC-Profile"] = "revisit", REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["response_id"], page["content"])
        yield serialize_record(fields, HTTP_RESPONSE_HEADER)
        return
    block = HTTP_RESPONSE_HEADER + encode_chunked(payload, layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(record_id, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield serialize_record(fields, block[offset : offset + layout.segment_bytes])


def _record_id(*parts: object) -> str:
    """Build a deterministic record id.

    It is stable across task retries, and a revisit can derive it without reading the response.
    """
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"
