"""Read WARC files, reassemble segmented records and decode their payloads."""

import hashlib
from base64 import b32encode
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from tillworks.llm.batches import Batches
from tillworks.llm.warc.framing import extract_http_payload, parse_int64, read_records
from tillworks.llm.warc.writer import PAGE_ID_FIELD
from tillworks.operators.joins import lookup_join
from tillworks.schemas import INTEGER, TEXT, build_schema
from tillworks.storage.workspace import frugally, materialize

# Column name -> source WARC header field.
TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_record": "warc-refers-to",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
}
NUMBER_FIELDS = {
    "page_id": PAGE_ID_FIELD.lower(),
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
STORED_RECORD_SCHEMA = build_schema(
    **dict.fromkeys(TEXT_FIELDS, TEXT),
    **dict.fromkeys(NUMBER_FIELDS, INTEGER),
    block=BinaryType(),
)
RECORD_SCHEMA = build_schema(
    page_id=INTEGER,
    **dict.fromkeys(
        ("record_id", "record_type", "url", "date", "refers_to_record"), TEXT
    ),
    segments=INTEGER,
    status=TEXT,
    payload=BinaryType(),
)
BATCH_BYTES = 2**22
BATCH_RECORDS = 2**12


def read_archives(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Recursively read WARC files under `paths` into one RECORD_SCHEMA row per logical record.

    A record's segments may be spread across files in any order; identical continuations are
    deduplicated. HTTP headers and chunked encoding are stripped from `payload`, which is null for
    revisits. Corrupt records do not fail the job: they get a null payload and, instead of `ok`, a
    `status` of `unreadable`, `missing_segment`, `length_mismatch`, `orphan_segment`, `bad_framing`
    or `digest_mismatch`.

    Each file and each reassembled record must fit in a task's memory.
    """
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
        "content"
    )
    with frugally(spark):
        raw_records = materialize(
            files.mapInArrow(_parse_warc_files, STORED_RECORD_SCHEMA), "warc-records"
        )
    unsegmented = raw_records.where(
        "segment IS NULL AND origin_id IS NULL"
    ).withColumns(
        {
            "blocks": array("block"),
            "status": expr("if(block IS NULL, 'unreadable', 'ok')"),
        }
    )
    records = unsegmented.unionByName(
        _reassemble_segments(raw_records), allowMissingColumns=True
    )
    return records.drop("block").mapInArrow(_decode_payloads, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, and add the response's page id as `refers_to`.

    These values are null if the response is missing or corrupt. `records` is scanned twice.
    """
    responses = (
        records.where("record_type = 'response' AND status = 'ok'")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.max(struct("page_id", *columns)).alias("response"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = (
        lookup_join(records.where(is_revisit), responses, "refers_to_record")
        .withColumns({column: col("response")[column] for column in columns})
        .withColumn("refers_to", col("response.page_id"))
        .drop("response")
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _parse_warc_files(batches: Batches) -> Batches:
    schema = to_arrow_schema(STORED_RECORD_SCHEMA)
    rows = []
    buffered_bytes = 0
    for archive in (content for batch in batches for content in batch["content"]):
        for fields, block in read_records(archive.as_py()):
            text_values = {
                column: fields.get(name) for column, name in TEXT_FIELDS.items()
            }
            int_values = {
                column: parse_int64(fields.get(name))
                for column, name in NUMBER_FIELDS.items()
            }
            rows.append({**text_values, **int_values, "block": block})
            buffered_bytes += len(block or b"")
            if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _reassemble_segments(raw_records: DataFrame) -> DataFrame:
    """Attach each record's ordered `blocks` to its first segment. Only segments are shuffled."""
    first_segments = raw_records.where("segment IS NOT NULL AND origin_id IS NULL")
    continuations = (
        raw_records.where("origin_id IS NOT NULL")
        .groupBy(col("origin_id").alias("record_id"))
        .agg(
            expr(
                "sort_array(collect_set(struct(segment, total_length, block))) AS rest"
            )
        )
    )
    blocks_sql = "concat(array(block), nvl(rest.block, array()))"
    is_contiguous_sql = (
        "concat(array(segment), rest.segment) <=> sequence(1L, size(rest) + 1)"
    )
    length_sql = f"aggregate({blocks_sql}, 0L, (total, part) -> total + length(part))"
    status_sql = f"""
        CASE WHEN segment IS NULL THEN 'orphan_segment'
             WHEN rest IS NULL OR NOT {is_contiguous_sql} OR element_at(rest, -1).total_length IS NULL
                 THEN 'missing_segment'
             WHEN NOT {length_sql} <=> element_at(rest, -1).total_length THEN 'length_mismatch'
             ELSE 'ok' END"""
    joined = first_segments.join(continuations, "record_id", "full")
    return joined.withColumns(
        {"blocks": expr(blocks_sql), "status": expr(status_sql)}
    ).drop("rest")


def _decode_payloads(batches: Batches) -> Batches:
    schema = to_arrow_schema(RECORD_SCHEMA)
    for batch in batches:
        rows_per_slice = max(len(batch) * BATCH_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), rows_per_slice):
            rows = batch.slice(start, rows_per_slice).to_pylist()
            for row in rows:
                row["segments"] = len(row["blocks"])
                row["status"], row["payload"] = _decode_record(row)
            yield pa.RecordBatch.from_pylist(rows, schema)


def _decode_record(row: dict[str, Any]) -> tuple[str, bytes | None]:
    if row["status"] != "ok" or row["record_type"] == "revisit":
        return row["status"], None
    block = b"".join(row["blocks"])
    is_http = (row["content_type"] or "").lower().startswith("application/http")
    payload = extract_http_payload(block) if is_http else block
    if payload is None:
        return "bad_framing", None
    # Some crawlers compute the digest over the raw body, including its transfer encoding.
    candidates = (payload, block.partition(b"\r\n\r\n")[2])
    if not any(
        _matches_digest(candidate, row["stated_digest"]) for candidate in candidates
    ):
        return "digest_mismatch", None
    return "ok", payload


def _matches_digest(payload: bytes, expected_digest: str | None) -> bool:
    """Verify a base32 or hex SHA-1 digest. Other algorithms are accepted without verification."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    digest = hashlib.sha1(payload).digest()
    return algorithm != "sha1" or value in (
        b32encode(digest).decode().lower(),
        digest.hex(),
    )
