"""Test byte-level WARC validity, lossless round trips and capture assembly from record links."""

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from meterspark.llm import warc
from meterspark.llm.queries import archived_pages
from meterspark.sources.storage import Location
from tests.llm.support import write_data_dir, pages, prose, stored_rows
from tests.support import collect_sorted_tuples

# Synthetic payloads that resemble WARC delimiters and headers.
EDGE_CASE_PAYLOADS = [
    "\r\n",
    "\r\n\r\n",
    "a\r",
    "\r\r\n\r\r\n\r\n\r",
    "\0é😀",
    "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
]


def record(record_type, record_id, *concurrent_ids, block=b"x", extra=""):
    link_headers = "".join(
        f"warc-concurrent-to: <{linked_id}>\r\n" for linked_id in concurrent_ids
    )
    headers = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{link_headers}{extra}"
    return (
        f"{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def assert_round_trip(spark, data_dir):
    rows = [
        (key, (html or "").encode())
        for key, html in stored_rows(data_dir, "pages", "page_id", "html")
    ]
    expected = []
    for page_id, payload in rows:
        original_id = max(
            (key for key, other in rows if other == payload and key is not None),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert Counter(map(tuple, archived_pages(spark, data_dir).collect())) == Counter(
        expected
    )


def test_sample_pages_round_trip(spark, sample_dir):
    assert_round_trip(spark, sample_dir)


def test_duplicates_become_revisits_of_largest_page_id(
    spark, tmp_path, without_broadcasts
):
    htmls = [None, "", *EDGE_CASE_PAYLOADS * 2, *["<p>same"] * 50, prose(0, 900_000)]
    rows = [
        (n, None if n % 2 else "http://a/b c\r\n", html) for n, html in enumerate(htmls)
    ]
    rows += [rows[1], rows[20], (None, "u", "<p>same"), (None, "u", "alone")]
    assert_round_trip(spark, write_data_dir(tmp_path, pages=pages(spark, rows)))


def test_read_pages_restores_deduplicated_payloads(spark, tmp_path):
    rows = [
        (n, f"http://a/{n}", html)
        for n, html in enumerate(["", *EDGE_CASE_PAYLOADS] * 3)
    ]
    archive_dir = Location(spark, tmp_path / "archives")
    warc.write_archives(pages(spark, rows), archive_dir)
    assert (
        collect_sorted_tuples(
            warc.read_pages(spark, archive_dir.path).select("page_id", "url", "html")
        )
        == rows
    )


def test_revisit_with_missing_original_has_null_payload(spark, tmp_path):
    # The first payload is intentionally invalid UTF-8.
    records = [record("resource", "a", block=b"a\xff"), record("request", "q", "lost")]
    for original_id in ("a", "lost"):
        refers_to_header = f"WARC-Refers-To: <{original_id}>\r\n"
        records.append(
            record("revisit", f"of-{original_id}", block=b"", extra=refers_to_header)
        )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    pages_df = warc.read_pages(spark, str(tmp_path)).select(
        "record_type", "payload_bytes", "html"
    )
    assert collect_sorted_tuples(pages_df) == [
        ("resource", 2, "a\ufffd"),
        ("revisit", 2, "a\ufffd"),
        ("revisit", None, None),
    ]


def test_revisit_is_decoded_using_original_headers(spark, tmp_path):
    content_type = "Content-Type: application/http\r\n"
    body = gzip.compress("<p>Köln".encode("latin-1"))
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Type: text/html; charset=latin1"
    revisit_headers = f"{content_type}WARC-Refers-To: <a>\r\n"
    (tmp_path / "a.warc").write_bytes(
        record(
            "response", "a", block=http_headers + b"\r\n\r\n" + body, extra=content_type
        )
        + record(
            "revisit",
            "b",
            block=b"HTTP/1.1 304 Not Modified\r\n\r\n",
            extra=revisit_headers,
        )
    )
    pages_df = warc.read_pages(spark, str(tmp_path)).select("payload_bytes", "html")
    assert collect_sorted_tuples(pages_df) == [(len(body), "<p>Köln")] * 2


def test_empty_table_round_trips(spark, tmp_path):
    assert_round_trip(spark, write_data_dir(tmp_path, pages=pages(spark, [])))


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    archive_dir = Location(spark, tmp_path / "archives")
    blocks = []
    warc.write_archives(
        pages(
            spark, [(n, "http://a/", html) for n, html in enumerate(EDGE_CASE_PAYLOADS)]
        ),
        archive_dir,
    )
    for path in (tmp_path / "archives").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            headers, _, block = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            length = int(re.search(rb"Content-Length: (\d+)", headers)[1])
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and headers.startswith(b"WARC/1.1\r\n")
                and block[length:] == b"\r\n\r\n"
            )
            blocks.append(block)
    assert len(blocks) == 3 * len(EDGE_CASE_PAYLOADS)
    responses = (
        warc.read_records(spark, archive_dir.path)
        .filter("record_type = 'response'")
        .collect()
    )
    assert sorted(row.payload.decode() for row in responses) == sorted(
        EDGE_CASE_PAYLOADS
    )


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    records_a = [
        record("response", "r1", "q1"),
        record("request", "q2", "r2"),
        record("resource", "r3"),
    ]
    records_a += [record("request", "q4", "lost"), record("metadata", "m2", "q2", "r2")]
    records_b = [
        record("request", "q1"),
        record("metadata", "m1", "q1"),
        record("response", "r2"),
    ]
    records_b += [
        record("metadata", "m4", "lost"),
        record("metadata", "m3", "q2"),
        records_a[1],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    id_columns = [f"{name}.record_id" for name in ("response", "requests", "metadata")]
    assert collect_sorted_tuples(captures_df.select("capture_id", *id_columns)) == [
        ("<lost>", None, ["<q4>"], ["<m4>"]),
        ("<r1>", "<r1>", ["<q1>"], ["<m1>"]),
        ("<r2>", "<r2>", ["<q2>"], ["<m2>", "<m3>"]),
        ("<r3>", "<r3>", [], []),
    ]


def test_capture_with_many_linked_records_is_split_into_parts(spark, tmp_path):
    metadata_records = [record("metadata", f"m{n}", "r") for n in range(200)]
    (tmp_path / "a.warc").write_bytes(
        b"".join([record("response", "r"), *metadata_records])
    )
    captures_df = warc.assemble_captures(
        warc.read_records(spark, str(tmp_path)), companions_per_row=50
    )
    parts = collect_sorted_tuples(
        captures_df.select("part", "response.record_id", F.size("metadata"))
    )
    assert [row[:2] for row in parts] == [(0, "<r>"), (1, None), (2, None), (3, None)]
    assert sum(size for *_, size in parts) == 200


def test_corrupt_records_are_flagged_without_aborting_read(spark, tmp_path):
    # These records are intentionally corrupt.
    bad_digest = record(
        "response", "a", extra=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"
    )
    missing_length = b"WARC/1.1\r\nWARC-Type: request\r\nWARC-Record-ID: <b>\r\n\r\n"
    truncated = record("response", "d", block=b"y" * 50)[:-30]
    (tmp_path / "a.warc").write_bytes(
        b"junk" + bad_digest + missing_length + record("response", "c") + truncated
    )
    assert collect_sorted_tuples(
        warc.read_records(spark, str(tmp_path)).select("record_id", "problem")
    ) == [
        *[
            ("<a>", "wrong digest"),
            ("<b>", "no length"),
            ("<c>", None),
            ("<d>", "wrong length"),
        ],
        (None, "not a record"),
    ]
