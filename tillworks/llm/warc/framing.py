"""Parse and serialize WARC records and the HTTP messages they contain (RFC 9112)."""

import re
import zlib
from collections.abc import Iterator, Mapping
from io import BufferedReader, BytesIO, RawIOBase
from typing import BinaryIO

VERSION = b"WARC/1.1"
CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
PADDING = re.compile(rb"\0*")
INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")
HEADER_END = re.compile(rb"\r?\n\r?\n")
IS_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
READ_BYTES = 2**24
INFLATE_BYTES = 2**15


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    )
    return CRLF.join([VERSION, *lines, b"", block, b"", b""])


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the header fields and content block of each record in a plain or gzipped file.

    Field names are lowercased. If a record is truncated or has no valid length, its block is None
    and parsing resumes at the next version line. A corrupt gzip member yields `({}, None)` and
    parsing resumes at the next member.
    """
    if not archive.startswith(GZIP_MAGIC):
        yield from _iter_records(BytesIO(archive))
        return
    start = 0
    while start >= 0:
        members = _GzipMembers(archive, start)
        try:
            yield from _iter_records(BufferedReader(members, INFLATE_BYTES))
            return
        except (EOFError, zlib.error):
            yield {}, None
        start = archive.find(GZIP_MAGIC, members.start + 1)


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, or return None if it is invalid."""
    is_integer = value and INTEGER_PATTERN.fullmatch(value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or None if the framing is invalid."""
    header_end = HEADER_END.search(message)
    if not header_end:
        return None
    if not IS_CHUNKED.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_match := CHUNK_SIZE.match(message, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if message[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(message[size_match.end() : end])
        offset = end + len(CRLF)
    return None


class _GzipMembers(RawIOBase):
    """Decompressing stream over concatenated gzip members. `start` is the current member's offset."""

    def __init__(self, archive: bytes, start: int):
        self._archive = archive
        self._position = start
        self.start = start
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and (not self._inflater.eof or self._next_member()):
            data = self._inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def _next_member(self) -> bool:
        self._position = PADDING.match(self._archive, self._position).end()
        if self._position == len(self._archive):
            return False
        self.start, self._inflater = self._position, zlib.decompressobj(GZIP_WBITS)
        return True

    def _inflate(self, max_bytes: int) -> bytes:
        inflater = self._inflater
        compressed = self._archive[self._position : self._position + INFLATE_BYTES]
        data = inflater.decompress(compressed, max_bytes)
        if not (compressed or data or inflater.eof):
            raise EOFError("the file ends inside a gzip member")
        unconsumed = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        self._position += len(compressed) - len(unconsumed)
        return data


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = _read_fields(stream)
            yield fields, _read_block(stream, parse_int64(fields.get("content-length")))


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().rstrip(CRLF).decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t")
    return fields


def _read_block(stream: BinaryIO, length: int | None) -> bytes | None:
    """Read a content block in chunks, since a corrupt record may declare an arbitrary length."""
    if length is None or length < 0:
        return None
    chunks = []
    while length and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return None if length else b"".join(chunks)
