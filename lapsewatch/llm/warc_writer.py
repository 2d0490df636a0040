"""Write pages to WARC archives, storing duplicates as revisits and segmenting large pages."""

import gzip
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    md5,
    nullif,
    nvl,
    regexp_replace,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from lapsewatch.llm.tasks import map_rows, to_utf8_bytes
from lapsewatch.llm.warc_format import chunked, digest, format_record
from lapsewatch.operators.skew import with_group_aggregates
from lapsewatch.sources.location import Location, ManagedFolder
from lapsewatch.sources.scratch import materialize

HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE_IN_HEADERS = re.compile(r"[\x00-\x20\x7f]")
MAX_SEGMENT_BYTES = 8 << 20
# Duplicates of a single row are distributed across tasks in blocks of this size.
REPEATS_PER_BLOCK = 256


@dataclass(frozen=True)
class ArchiveLayout:
    # HTTP messages above this size are split into an initial record and continuation records.
    segment_bytes: int = 16 << 10
    # Chunk size for HTTP chunked transfer encoding.
    chunk_bytes: int = 4 << 10
    # A task rolls over to a new archive after this many records, even between a page's segments.
    records_per_file: int = 65_536
    # Payloads below this size are always stored in full rather than deduplicated as revisits.
    min_revisit_bytes: int = 0
    compression_level: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.segment_bytes <= MAX_SEGMENT_BYTES or self.chunk_bytes < 1:
            raise ValueError(
                f"segments hold 1 to {MAX_SEGMENT_BYTES} bytes, and chunks at least 1"
            )


def write_archives(
    pages: DataFrame,
    path: str | Location,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
    id_column: str = "page_id",
    url_column: str = "url",
    content_column: str = "html",
) -> None:
    """Write every row to a new directory of ``.warc.gz`` files, one gzip member per record.

    Among pages with identical payloads, the one with the largest ID becomes the ``response`` and
    the rest become ``revisit`` records; ties are broken by record ID. Non-null page IDs are stored
    in the ``Page-ID`` field. Null content becomes an empty payload, and a null or empty URL becomes
    ``about:blank``. Spaces and control characters in URLs are percent-encoded. Each exact duplicate
    row gets its own record, which refers to the response like any other duplicate payload.

    The directory is published atomically. Raises ``FileExistsError`` if it already exists.
    """
    target = Location(pages.sparkSession, path)
    if target.exists():
        raise FileExistsError(str(target))
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        nvl(nullif(url_column, lit("")), lit("about:blank")).alias("url"),
        to_utf8_bytes(content_column).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    captures = captures.withColumn(
        "record_id", _uuid("page_id", "url", "content", lit(date))
    )
    revisitable = (length("payload") >= layout.min_revisit_bytes).alias("revisitable")
    record_counts = captures.groupBy(
        "record_id", "page_id", "url", "content", revisitable
    ).count()
    record_counts = materialize(record_counts, "tally")

    deduplicated = (
        captures.select("record_id", "page_id", "url", "payload")
        .dropDuplicates(["record_id"])
        .join(_find_revisits(record_counts), "record_id", "left")
    )
    output = deduplicated.unionByName(_expand_duplicates(deduplicated, record_counts))

    def serialize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            for record in _format_page_records(*row, date, layout):
                yield (_truncated_gzip_member(record, layout.compression_level),)

    _publish_archives(
        map_rows(output, serialize, "member binary"), target, layout.records_per_file
    )


def _uuid(*columns: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records.

    The column is non-nullable, so joins on it add no null filter and can reuse the same shuffle.
    """
    name_hash = md5(coalesce(to_json(struct(*columns)), lit("")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _original_struct() -> Column:
    return struct("page_id", "record_id", "url")


def _find_revisits(counts: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to its ``original`` without shuffling payloads."""
    aggs = {"original": F.max(_original_struct())}
    grouped = with_group_aggregates(
        counts.where("revisitable"), ["content"], "record_id", aggs
    )
    return grouped.where("original.record_id != record_id").select(
        "record_id", "original"
    )


def _expand_duplicates(deduplicated: DataFrame, counts: DataFrame) -> DataFrame:
    """Regenerate the duplicate rows dropped from ``deduplicated``, each with a unique record ID."""
    duplicate_counts = counts.where("count > 1").select(
        "record_id", "revisitable", "count"
    )
    block_starts = sequence(lit(2), "count", lit(REPEATS_PER_BLOCK))
    occurrences = sequence(
        "start", least("count", col("start") + REPEATS_PER_BLOCK - 1)
    )
    return (
        deduplicated.join(duplicate_counts, "record_id")
        .withColumn(
            "original", nvl("original", when(col("revisitable"), _original_struct()))
        )
        .withColumn("start", explode(block_starts))
        .repartition("record_id", "start")
        .withColumn("occurrence", explode(occurrences))
        .withColumn("record_id", _uuid("record_id", "occurrence"))
        .select(deduplicated.columns)
    )


def _format_page_records(
    record_id: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: dict | None,
    date: str,
    layout: ArchiveLayout,
) -> Iterator[bytes]:
    common_fields = {
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(url),
    }
    initial_fields = {
        "WARC-Type": "revisit" if original else "response",
        **common_fields,
        "Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield format_record(initial_fields | revisit_fields, HTTP_HEAD)
        return

    message = HTTP_HEAD + chunked(payload, layout.chunk_bytes)
    offsets = range(0, len(message), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        continuation_fields = {
            "WARC-Type": "continuation",
            **common_fields,
            "WARC-Record-ID": f"{record_id[:-1]}#{segment_number}>",
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Total-Length": (
                len(message) if segment_number == len(offsets) else None
            ),
        }
        segment_fields = {
            "WARC-Segment-Number": segment_number if len(offsets) > 1 else None
        }
        fields = (
            initial_fields if segment_number == 1 else continuation_fields
        ) | segment_fields
        yield format_record(fields, message[offset : offset + layout.segment_bytes])


def _escape_header_url(url: str) -> str:
    return UNSAFE_IN_HEADERS.sub(lambda match: quote(match[0]), url)


def _truncated_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the last byte, which Spark's text writer restores as a line separator.

    That byte is the most significant byte of the uncompressed size, so it is zero. Spark's writer
    supports any file system, and its commit protocol discards the output of failed tasks.
    """
    member = gzip.compress(record, level, mtime=0)
    if member[-1]:
        raise ValueError("a record's header is longer than 8 MiB")
    return member[:-1]


def _publish_archives(
    members: DataFrame, target: Location, records_per_file: int
) -> None:
    staging_dir = ManagedFolder(target.parent, ".staged")
    try:
        writer = members.select(col("member").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_file).text(
            str(staging_dir), "none", "\0"
        )
        for index, name in enumerate(staging_dir.names("part-*")):
            (staging_dir / name).move_to(staging_dir / f"pages-{index:06d}.warc.gz")
        staging_dir.move_to(target)
    finally:
        staging_dir.discard()
