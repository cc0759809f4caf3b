"""Tests for HTTP body decoding. All responses are synthetic, and some are deliberately corrupted."""

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterspark.llm import http_bodies
from meterspark.llm.http_bodies import decode_body, decode_responses
from tests.llm.support import prose
from tests.support import frame, collect_sorted_tuples

TEXT = f"<p>“Köln”\r\n0\r\n\r\n{prose(0, 500)}"
COMPRESSORS = {
    "gzip": gzip.compress,
    "deflate": zlib.compress,
    "Deflate": lambda data: zlib.compress(data, wbits=-15),
    "deflate, gzip": lambda data: gzip.compress(zlib.compress(data)),
    "identity": bytes,
}


def chunked(data, chunk_size):
    chunks = [
        data[offset : offset + chunk_size] for offset in range(0, len(data), chunk_size)
    ]
    return (
        b"".join(b"%X;a=b\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\nA: b\r\n"
    )


@pytest.mark.parametrize("coding", COMPRESSORS)
@pytest.mark.parametrize("size", [1, 700])
def test_decodes_transfer_and_content_encodings_in_order(coding, size):
    head = (
        f"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\nContent-Encoding: {coding}"
    )
    assert decode_body(head, chunked(COMPRESSORS[coding](TEXT.encode()), size)) == TEXT


@pytest.mark.parametrize(
    ("head", "text", "charset"),
    [
        ('Content-Type: text/html; Charset="ISO-8859-1"', TEXT, "cp1252"),
        (
            "Content-Type: text/html; charset=utf-8",
            "<meta charset=koi8-r>привет",
            "utf-8",
        ),
        (
            "Content-Type: text/html; charset=unheard-of",
            "<META charset=koi8-r>привет",
            "koi8-r",
        ),
        ("Content-Type: text/html; charset=base64", TEXT, "utf-8"),
        ("", TEXT, "utf-16"),
    ],
)
def test_uses_declared_charset(head, text, charset):
    assert decode_body(head, text.encode(charset)) == text


@pytest.mark.parametrize("coding", ["gzip", "deflate", "chunked"])
def test_passes_through_body_already_decoded_by_crawler(coding):
    assert decode_body(f"Transfer-Encoding: {coding}", TEXT.encode()) == TEXT


def test_truncated_body_decodes_to_prefix():
    body = chunked(gzip.compress(TEXT.encode()), 700)[:-200]
    decoded = decode_body("Transfer-Encoding: gzip, chunked", body)
    assert len(decoded) > 100 and TEXT.startswith(decoded)


def test_returns_none_when_decompressed_size_exceeds_limit(monkeypatch):
    monkeypatch.setattr(http_bodies, "MAX_INFLATED_BYTES", 100)
    texts = [
        decode_body("Content-Encoding: gzip", gzip.compress(b"a" * n))
        for n in (100, 101)
    ]
    assert texts == ["a" * 100, None]


@given(st.sampled_from(["gzip", "deflate", "chunked"]), st.binary())
def test_arbitrary_bytes_decode_to_string(coding, body):
    assert isinstance(decode_body(f"Transfer-Encoding: {coding}", body), str)


def test_decode_responses_preserves_all_rows(spark):
    schema = "id long, http_head string, payload binary, html string"
    long_text = "a" * 5_000_000
    rows = [
        (0, None, None),
        (1, None, b""),
        (2, "Content-Encoding: gzip", gzip.compress(long_text.encode())),
        (3, "Content-Encoding: br", b"x"),
        (4, "Content-Type: text/html; charset=utf-7", b"a+2AA-"),
    ]
    decoded_df = decode_responses(frame(spark, rows, schema).coalesce(1))
    assert collect_sorted_tuples(decoded_df) == list(
        enumerate([None, "", long_text, None, "a?"])
    )
    assert decode_responses(frame(spark, [], schema)).count() == 0
