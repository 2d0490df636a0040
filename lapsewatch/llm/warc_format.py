"""Serialization and parsing of WARC 1.1 records and the HTTP messages they contain."""

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CRLF = b"\r\n"
VERSION = b"WARC/1.1"
COUNT_PATTERN = re.compile(r"[0-9]{1,18}")
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(;.*)?\r?\n")
READ_BYTES = 1 << 20


class Record(NamedTuple):
    """A raw WARC record with lowercase field names. ``problem`` is None for a valid record."""

    fields: dict[str, str]
    block: bytes
    problem: str | None = None

    def count(self, name: str) -> int | None:
        """Parse a header field as a non-negative integer; return None if missing or malformed."""
        value = self.fields.get(name, "")
        return int(value) if COUNT_PATTERN.fullmatch(value) else None


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    )
    return CRLF.join([VERSION, *lines, b"", block, b"", b""])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records. Invalid bytes between records are reported once and skipped."""
    in_sync = True
    while line := stream.readline(READ_BYTES):
        if line.startswith(b"WARC/"):
            record = _read_record(stream)
            in_sync = record.problem is None
            yield record
        elif line.strip() and in_sync:
            in_sync = False
            yield Record({}, b"", "not a record")


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP/1.1 chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def http_payload(message: bytes) -> bytes | None:
    """Return the de-chunked body of an HTTP message, or None if its chunk framing is malformed."""
    stream = io.BytesIO(message)
    stream.readline()
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while size_match := CHUNK_SIZE_PATTERN.fullmatch(stream.readline()):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if stream.readline() not in (CRLF, b"\n"):
            break
    return None


def is_digest_mismatch(declared: str | None, actual: str) -> bool:
    """Check if a declared base32 SHA-1 differs from ``actual``. Other formats are not validated."""
    algorithm, _, value = (declared or "").partition(":")
    return (
        algorithm.lower() == "sha1"
        and len(value) == len(actual)
        and value.upper() != actual
    )


def _read_record(stream: BinaryIO) -> Record:
    header = Record(_read_fields(stream), b"")
    if (remaining := header.count("content-length")) is None:
        return header._replace(problem="no content length")
    # Read in chunks so an invalid Content-Length cannot allocate more than the archive's size.
    chunks = []
    while remaining and (chunk := stream.read(min(remaining, READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return Record(header.fields, b"".join(chunks), "truncated" if remaining else None)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline(READ_BYTES).rstrip(CRLF).decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields
