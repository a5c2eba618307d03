"""Tests for WARC round trips and corrupt record reporting. All pages are synthetic."""

import gzip
import random
from datetime import datetime, timezone
from hashlib import sha1

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import read_sample_rows, table, write_corpus
from tests.support import to_multiset, list_data_files, sample_archive
from tillworks.errors import TargetExistsError
from tillworks.llm.jobs import archive_pages
from tillworks.llm.warc.framing import (
    encode_chunked,
    extract_http_payload,
    read_records,
    serialize_record,
)
from tillworks.llm.warc.reader import read_archives
from tillworks.llm.warc.writer import (
    HTTP_RESPONSE_HEADER,
    ArchiveLayout,
    write_archives,
)

HTTP_FIELDS = {"Content-Type": "application/http; msgtype=response"}
CHUNKED_MESSAGE = (
    HTTP_RESPONSE_HEADER
    + b"3;note=x\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: t\r\n\r\n"
)


def expected_index_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return page_id, len(payload), sha1(payload).hexdigest(), record_type, refers_to


def make_response_record(record_id, block, **fields):
    headers = {
        f"WARC-{field.replace('_', '-')}": value for field, value in fields.items()
    }
    return serialize_record(
        {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            **HTTP_FIELDS,
            **headers,
        },
        block,
    )


def segments(record_id, total=len(CHUNKED_MESSAGE)):
    """Yield CHUNKED_MESSAGE as 12 segment records, enough for numeric and lexicographic order to differ."""
    parts = [
        CHUNKED_MESSAGE[
            len(CHUNKED_MESSAGE) * n // 12 : len(CHUNKED_MESSAGE) * (n + 1) // 12
        ]
        for n in range(12)
    ]
    headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": record_id}
    yield make_response_record(record_id, parts[0], Segment_Number=1)
    for segment_number, part in enumerate(parts[1:], 2):
        length_header = {
            "WARC-Segment-Total-Length": total if segment_number == 12 else None
        }
        yield serialize_record(
            {**headers, "WARC-Segment-Number": segment_number, **length_header}, part
        )


@settings(database=None)
@given(st.binary(max_size=40) | st.just(b"0\r\n\r\n"), st.integers(1, 20))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_size):
    message = HTTP_RESPONSE_HEADER + encode_chunked(payload, chunk_size)
    assert extract_http_payload(message) == payload
    assert extract_http_payload(message[:-5]) is None


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 100_000), min_size=1, max_size=4), st.integers(500, 500_000)
)
def test_reads_records_across_gzip_member_boundaries(sizes, member_bytes):
    blocks = [random.Random(size).randbytes(size) + bytes(size) for size in sizes]
    uncompressed = b"".join(make_response_record("any", block) for block in blocks)
    parts = (
        uncompressed[offset : offset + member_bytes]
        for offset in range(0, len(uncompressed), member_bytes)
    )
    padded = b"".join(
        gzip.compress(part) + bytes(n % 3) for n, part in enumerate(parts)
    )
    assert [block for _, block in read_records(padded + gzip.compress(b""))] == blocks


def test_corrupt_gzip_member_does_not_affect_other_records():
    before, member, after = (
        gzip.compress(make_response_record(record_id, CHUNKED_MESSAGE))
        for record_id in "abc"
    )
    header_bytes = 10
    for offset in range(header_bytes, len(member)):
        flipped = (
            member[:offset] + bytes([member[offset] ^ 0xFF]) + member[offset + 1 :]
        )
        for corrupted in (flipped, member[:offset]):
            records = list(read_records(before + corrupted + after))
            assert records[:1] + records[-1:] == list(read_records(before + after))
            assert ({}, None) in records


def test_sample_pages_round_trip(spark):
    actual = archive_pages(spark, sample_archive("sf0.01")).collect()
    pages = read_sample_rows("sf0.01", "pages")
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        expected_index_row(n, html) for n, _, html in pages
    )
    assert max(row.segments for row in actual) > 1


def test_large_duplicate_payloads_become_revisit_records_of_max_page_id(
    spark, tmp_path, as_if_large
):
    small = "x" * 999
    large = "é" * 500
    huge = "y" * 100_000
    pages = [
        (1, small, None),
        (2, small, None),
        (3, large, 5),
        (None, large, 5),
        (3, large, 5),
    ]
    pages += [
        (5, large, None),
        (5, large, None),
        (6, huge, 7),
        (7, huge, None),
        (8, None, None),
    ]
    archive = write_corpus(
        tmp_path, pages=[(page_id, None, html) for page_id, html, _ in pages]
    )
    actual = archive_pages(spark, archive).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        expected_index_row(*page) for page in pages
    )


def test_edge_case_pages_round_trip_in_small_segments_across_files(spark, tmp_path):
    injected_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\0😀"
    pages = [
        (1, "http://a.example/\r\nX: é", injected_record * 20),
        (None, None, None),
        (-2, "", ""),
    ]
    pages += [(2**63 - 1, "http://b.example/", "twice " * 100)] * 2
    output_dir = str(tmp_path / "warc")
    layout = ArchiveLayout(10**6, 7, 50, 500)
    captured_at = datetime(2024, 1, 2, tzinfo=timezone.utc)
    write_archives(table(spark, pages, "pages"), output_dir, layout, captured_at)
    actual = read_archives(spark, output_dir).collect()
    payloads = to_multiset((row.page_id, row.payload.decode()) for row in actual)
    assert payloads == to_multiset((page_id, html or "") for page_id, _, html in pages)
    assert {row.date for row in actual} == {"2024-01-02T00:00:00Z"}
    assert {"http://a.example/%0D%0AX:%20é", "about:blank"} < {
        row.url for row in actual
    }
    files = list_data_files(output_dir)
    assert len(files) > 5 and all(file.name.endswith(".warc.gz") for file in files)
    for content in (
        gzip.decompress(file.read_bytes()) for file in files if file.stat().st_size
    ):
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
    with pytest.raises(TargetExistsError):
        write_archives(table(spark, pages, "pages"), output_dir)


def test_invalid_utf8_html_is_archived_byte_for_byte(spark, tmp_path):
    page_df = spark.sql("SELECT 1L AS page_id, '' AS url, string(X'61FF62') AS html")
    write_archives(page_df, str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).first().payload == b"a\xffb"


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_segments = list(segments("whole"))
    records = [
        *valid_segments[:0:-2],
        valid_segments[3],
        *(record for n, record in enumerate(segments("gap")) if n != 4),
        *list(segments("open"))[:-1],
        *list(segments("orphan"))[1:],
        *segments("length", total=5),
        make_response_record("framing", CHUNKED_MESSAGE.replace(b"A\r\n", b"B\r\n")),
        make_response_record("digest", CHUNKED_MESSAGE, Payload_Digest="sha1:AAAA"),
        make_response_record("no length", b"lost").replace(b"Content-Length", b"Other"),
        make_response_record("plain", b"HTTP/1.0 200 OK\n\nbody").replace(
            b"ID: plain", b"id:\r\n\tplain"
        ),
        make_response_record("cut", CHUNKED_MESSAGE)[:-20],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid_segments[::2])) + b"\x1f\x8bnot"
    )
    actual_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "status", "payload"
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            ("whole", "ok", b"abc0123456789"),
            ("plain", "ok", b"body"),
            ("gap", "missing_segment", None),
            ("open", "missing_segment", None),
            ("orphan", "orphan_segment", None),
            ("length", "length_mismatch", None),
            ("framing", "bad_framing", None),
            ("digest", "digest_mismatch", None),
            *(
                (record_id, "unreadable", None)
                for record_id in ("no length", "cut", None)
            ),
        ]
    )
