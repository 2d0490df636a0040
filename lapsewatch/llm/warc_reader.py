"""Read WARC archives and reassemble segmented records, including those that span files.

Archives are streamed, so they need not fit in memory. Unsegmented records are decoded in the task
that reads them. Segments are grouped by origin record ID, sorted, and validated against the
declared total length. The archives are scanned twice, once for each kind of record, so that only
segments are shuffled.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lapsewatch.llm.tasks import map_rows
from lapsewatch.llm.warc_format import (
    Record,
    is_digest_mismatch,
    digest,
    http_payload,
    parse_records,
)
from lapsewatch.operators.skew import salted_left_join
from lapsewatch.sources.location import Location

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, url string, refers_to string, "
    "fields map<string, string>, n_segments int, payload binary, payload_digest string, "
    "problem string"
)
SEGMENT_SCHEMA = (
    "origin string, number bigint, archive string, fields map<string, string>, block binary, "
    "problem string"
)
# Line separator on which Spark's text reader splits an archive into pieces.
BLANK_LINE = b"\r\n\r\n"


def read_archives(spark: SparkSession, path: str | Location) -> DataFrame:
    """Recursively read the ``.warc.gz`` files under ``path`` into one row per logical record.

    ``fields`` holds all header fields, keyed by lowercase name. ``payload`` is the de-chunked body
    for HTTP messages and the whole block otherwise, and ``payload_digest`` is its base32 SHA-1.
    Both are null for revisit records; see :func:`with_originals`. Segments are deduplicated.

    Corrupt records are kept with a null payload and the reason in ``problem``: truncation, missing
    or conflicting segments, or an invalid length, digest or chunk framing. Only a corrupt gzip
    stream fails the job, unless ``spark.sql.files.ignoreCorruptFiles`` is set.
    """
    text = spark.read.text(
        str(path),
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    non_empty = text.where("_metadata.file_size > 0")
    pieces = non_empty.selectExpr("_metadata.file_path", "binary(value)")
    segments = map_rows(pieces, _read_segments, SEGMENT_SCHEMA)
    ordered = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "archive"
    )
    unsegmented = map_rows(pieces, _read_unsegmented_records, RECORD_SCHEMA)
    return unsegmented.union(map_rows(ordered, _reassemble_records, RECORD_SCHEMA))


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit refers to.

    The struct is null for other record types and when the original is missing or corrupt.
    ``records`` is evaluated several times, so materialize it first.
    """
    valid_records = records.where("problem IS NULL AND record_type != 'revisit'")
    originals = valid_records.groupBy(col("record_id").alias("refers_to")).agg(
        F.max(struct(*columns)).alias("original")
    )
    revisits = salted_left_join(
        records.dropna(subset="refers_to"), originals, ["refers_to"], "record_id"
    )
    return records.where("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


class _ArchiveStream(io.RawIOBase):
    """A byte stream over one archive's pieces that restores the separators Spark removed."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self._pieces = pieces
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._unread and (piece := next(self._pieces, None)) is not None:
            self._unread = memoryview(piece + BLANK_LINE)
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size


def _read_raw_records(
    pieces: Iterator[tuple], segmented: bool
) -> Iterator[tuple[str, Record]]:
    """Parse records per archive. Gzip files are not splittable, so their pieces are contiguous."""
    for archive, rows in groupby(pieces, itemgetter(0)):
        for record in parse_records(
            io.BufferedReader(_ArchiveStream(map(itemgetter(1), rows)))
        ):
            if (_segment_origin_id(record) is not None) == segmented:
                yield archive, record._replace(
                    problem=record.problem or _check_block(record)
                )


def _segment_origin_id(record: Record) -> str | None:
    """Return the first segment's record ID, or None if this record is not a segment."""
    if record.fields.get("warc-type") == "continuation":
        return record.fields.get("warc-segment-origin-id")
    return (
        record.fields.get("warc-record-id")
        if "warc-segment-number" in record.fields
        else None
    )


def _check_block(record: Record) -> str | None:
    if "warc-segment-number" in record.fields and _segment_origin_id(record) is None:
        return "no origin"
    if is_digest_mismatch(record.fields.get("warc-block-digest"), digest(record.block)):
        return "wrong block digest"
    return None


def _read_unsegmented_records(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for archive, record in _read_raw_records(pieces, segmented=False):
        yield _decode_record(archive, record, n_segments=1)


def _read_segments(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for archive, record in _read_raw_records(pieces, segmented=True):
        yield _segment_origin_id(record), record.count(
            "warc-segment-number"
        ), archive, *record


def _reassemble_records(segments: Iterator[tuple]) -> Iterator[tuple]:
    for origin_id, rows in groupby(segments, itemgetter(0)):
        yield _decode_record(*_merge_segments(origin_id, rows))


def _merge_segments(
    origin_id: str, segments: Iterable[tuple]
) -> tuple[str, Record, int]:
    """Merge sorted segments and return the first archive, merged record and segment count."""
    first_archive = None
    header = {"warc-record-id": origin_id}
    blocks = []
    total_length = problem = None
    for _, segment_number, archive, fields, block, segment_problem in segments:
        first_archive = first_archive or archive
        problem = problem or segment_problem
        if segment_number == len(blocks) + 1:
            segment = Record(dict(fields), block)
            header = segment.fields if segment_number == 1 else header
            total_length = segment.count("warc-segment-total-length")
            blocks.append(block)
        elif not blocks or segment_number != len(blocks):
            problem = problem or "missing segment"
        elif block != blocks[-1]:
            problem = problem or "conflicting segments"

    if total_length is None:
        problem = problem or "missing segment"
    elif total_length != sum(map(len, blocks)):
        problem = problem or "wrong total length"
    return first_archive, Record(header, b"".join(blocks), problem), len(blocks)


def _decode_record(archive: str, record: Record, n_segments: int) -> tuple:
    fields, payload, problem = record
    metadata = map(
        fields.get, ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")
    )
    row = (archive, *metadata, fields, n_segments)
    if problem or fields.get("warc-type") == "revisit":
        return *row, None, None, problem
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = http_payload(payload)
    if payload is None:
        return *row, None, None, "broken chunked framing"
    if is_digest_mismatch(
        fields.get("warc-payload-digest"), actual_digest := digest(payload)
    ):
        return *row, None, None, "wrong payload digest"
    return *row, payload, actual_digest, None
