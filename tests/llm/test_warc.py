import gzip
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from lapsewatch.llm.queries import warc_round_trip
from lapsewatch.llm.warc_format import http_payload
from lapsewatch.llm.warc_reader import read_archives, with_originals
from lapsewatch.llm.warc_writer import ArchiveLayout, write_archives
from tests.llm.brute_force import TABLE_SCHEMAS, random_text, stored
from tests.support import frame, in_order, rows, write_parquet

NOON = datetime(2024, 1, 31, 12, tzinfo=UTC)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_warc_record(block, *fields, length=None):
    lines = ["WARC/1.0", *fields, f"Content-Length: {length or len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def whole(record_id, block, *fields, **options):
    return make_warc_record(
        block, "WARC-Type: resource", f"WARC-Record-ID: {record_id}", *fields, **options
    )


def segment(origin_id, segment_number, block, total=None):
    fields = [f"WARC-Segment-Number: {segment_number}"]
    if segment_number == 1:
        return whole(origin_id, block, *fields)
    fields += [f"WARC-Segment-Total-Length: {total}"] if total else []
    return make_warc_record(
        block,
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: {origin_id}",
        *fields,
    )


def iter_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(remaining)
        assert decompressor.eof
        remaining = decompressor.unused_data


def test_pages_round_trip_when_segments_span_multiple_archives(spark, tmp_path):
    # Synthetic payload that mimics WARC record and HTTP chunk boundaries.
    boundary_payload = (
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\r\r\n\0é世\r\n" * 9
    )
    pages = [
        (1, "http://a/ b\r\nWARC-Type: x", boundary_payload),
        (2, None, random_text(1, 400)),
        (2, None, random_text(1, 400)),
        (3, "http://c", "short"),
        (4, "http://d", "short"),
        (None, "http://e", boundary_payload),
        (5, "", None),
    ]
    pages_df = frame(spark, TABLE_SCHEMAS["pages"], pages).selectExpr(
        "*", "1 payload", "2 record_id"
    )
    layout = ArchiveLayout(
        segment_bytes=99, chunk_bytes=7, records_per_file=4, min_revisit_bytes=6
    )
    write_archives(pages_df, str(tmp_path / "warc"), NOON, layout)

    files = list((tmp_path / "warc").glob("*.warc.gz"))
    members = [member for file in files for member in iter_gzip_members(file)]
    assert len(files) > 10
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )

    records_df = with_originals(
        read_archives(spark, str(tmp_path)).checkpoint(), ["payload"]
    )
    content = coalesce("payload", "original.payload").cast("string")
    assert rows(
        records_df, col("fields")["page-id"], "url", "record_type", content, "problem"
    ) == [
        ("1", "http://a/%20b%0D%0AWARC-Type:%20x", "response", boundary_payload, None),
        ("2", "about:blank", "response", random_text(1, 400), None),
        ("2", "about:blank", "revisit", random_text(1, 400), None),
        ("3", "http://c", "response", "short", None),
        ("4", "http://d", "response", "short", None),
        ("5", "about:blank", "response", "", None),
        (None, "http://e", "revisit", boundary_payload, None),
    ]
    assert rows(records_df.agg(F.sum("n_segments"))) == [(len(members),)]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path / "warc"), NOON)


def test_duplicate_rows_are_written_as_distinct_records(shuffling, tmp_path):
    pages = [(1, "http://a", "shared")] * 600 + [
        (2, "http://b", "shared"),
        (3, None, "tiny"),
    ] * 2
    pages_df = frame(shuffling, TABLE_SCHEMAS["pages"], pages)
    write_archives(
        pages_df, str(tmp_path / "warc"), NOON, ArchiveLayout(min_revisit_bytes=5)
    )

    records_df = read_archives(shuffling, str(tmp_path)).selectExpr(
        "*", "fields['page-id'] AS page"
    )
    resolved_df = with_originals(records_df.checkpoint(), ["page"])
    grouped = resolved_df.groupBy(
        "page", "record_type", col("original.page").alias("original")
    )
    assert rows(grouped.agg(count("*"), count_distinct("record_id"))) == [
        ("1", "revisit", "2", 600, 600),
        ("2", "response", None, 1, 1),
        ("2", "revisit", "2", 1, 1),
        ("3", "response", None, 2, 2),
    ]


def test_reassembles_external_archives_and_reports_corrupt_records(spark, tmp_path):
    # Synthetic records, most of them deliberately corrupt.
    archives = {
        "a": [
            segment("sound", 11, b"k", total=11),
            *(segment("sound", n, bytes([96 + n])) for n in range(10, 1, -1)),
            segment("gap", 1, b"a"),
            segment("gap", 3, b"c", total=2),
            segment("headless", 2, b"b", total=2),
            segment("endless", 1, b"a"),
            b"stray bytes\r\nmore of them\r\n",
            whole("folded", b"text", "X-Note: one", "\ttwo"),
            whole("altered", b"text", f"WARC-Block-Digest: sha1:{'A' * 32}"),
            whole("swapped", b"text", f"WARC-Payload-Digest: sha1:{'A' * 32}"),
            whole(
                "unframed",
                CHUNKED_RESPONSE_HEADERS + b"9\r\nabc",
                "Content-Type: application/http",
            ),
            whole("unsized", b"text", length="many"),
            whole("cut", b"text", length=10**15),
        ],
        "b": [
            segment("sound", 1, b"a"),
            segment("sound", 2, b"b"),
            *(
                segment("twice", n, block, 2)
                for n, block in [(1, b"a"), (2, b"b"), (2, b"c")]
            ),
            *(segment("short", n, b"a", total=3) for n in (1, 2)),
        ],
        "empty": [],
    }
    for name, records in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )

    assert rows(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "problem"
    ) == [
        ("altered", None, "wrong block digest"),
        ("cut", None, "truncated"),
        ("endless", None, "missing segment"),
        ("folded", b"text", None),
        ("gap", None, "missing segment"),
        ("headless", None, "missing segment"),
        ("short", None, "wrong total length"),
        ("sound", b"abcdefghijk", None),
        ("swapped", None, "wrong payload digest"),
        ("twice", None, "conflicting segments"),
        ("unframed", None, "broken chunked framing"),
        ("unsized", None, "no content length"),
        (None, None, "not a record"),
    ]


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADERS
            + b"A;note=1\r\n0123\r\n6789\r\n1\r\n!\r\n0\r\nEnd: x\r\n\r\n",
            b"0123\r\n6789!",
        ),
        (CHUNKED_RESPONSE_HEADERS + b"0\r\n\r\n", b""),
        (CHUNKED_RESPONSE_HEADERS + b"1\r\na\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"1\r\nab\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"-1\r\n", None),
        (b"HTTP/1.0 200 OK\r\n\r\n1\r\na", b"1\r\na"),
    ],
)
def test_http_payload_decodes_chunked_transfer_encoding(message, payload):
    assert http_payload(message) == payload


def test_payload_deduplication_keeps_highest_page_id_as_response(
    shuffling, corpus, tmp_path
):
    sample_pages = stored(corpus, "pages", "page_id", "url", "html")
    long_text = random_text(1, 400_000)
    duplicate_payloads = [None, "", long_text, long_text, *[sample_pages[0][2]] * 150]
    pages = sample_pages + [
        (-n, "http://copy", html) for n, html in enumerate(duplicate_payloads, 1)
    ]
    write_parquet(tmp_path / "pages.parquet", TABLE_SCHEMAS["pages"], pages)

    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    response_id_by_payload = {
        payloads[page_id]: page_id for page_id in sorted(payloads)
    }
    expected = []
    for page_id, payload in payloads.items():
        original_id = response_id_by_payload[payload]
        type_and_original = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_original,
            )
        )
    result = rows(warc_round_trip(shuffling, str(tmp_path)))
    assert [row[:5] for row in result] == in_order(expected)
    assert max(row[5] for row in result) > 100
