"""Decode archived HTTP bodies, which crawlers store in wire format, into text."""

import codecs
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterspark.llm.batches import CHUNK_BYTES, map_arrow_batches

# Protects executors from decompression bombs, where a small payload inflates a thousandfold.
MAX_INFLATED_BYTES = 128 * 2**20
# The wbits values for gzip or zlib framing and for raw deflate data, respectively.
ZLIB_WBITS_OPTIONS = zlib.MAX_WBITS + 32, -zlib.MAX_WBITS
CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*+(?:;[^\r\n]*+)?\r?\n"
)
CHARSET_PATTERN = r"""charset\s*+=\s*+["']?([\w.:-]+)"""
# Number of leading bytes to search for a charset declaration.
CHARSET_SNIFF_BYTES = 1024
# Charsets that browsers decode as a superset, since pages that declare them often use the superset.
CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
}


def decode_responses(responses: DataFrame) -> DataFrame:
    """Replace each row's ``http_head`` and ``payload`` with decoded ``html``, without a shuffle.

    Chunked, gzip and deflate encodings are decoded. A body that declares one but is not actually
    encoded is used as is, and a truncated body yields partial content. The charset comes from a
    UTF-16 byte order mark, the header or a meta tag, defaulting to UTF-8. Invalid bytes are
    replaced.

    ``html`` is null for a null payload, an unsupported encoding, or a body that inflates beyond
    ``MAX_INFLATED_BYTES``. A null ``http_head`` is treated as empty, and no rows are dropped.
    """
    passthrough_columns = responses.drop("http_head", "payload", "html").columns

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, buffered_size = [], 0
            for rows_read, (headers, payload) in enumerate(
                zip(batch["http_head"], batch["payload"]), 1
            ):
                text = decode_body(headers.as_py() or "", payload.as_py())
                texts.append(text and text.encode(errors="replace"))
                buffered_size += len(text or "")
                if buffered_size > CHUNK_BYTES or rows_read == batch.num_rows:
                    rows = batch.select(passthrough_columns).slice(
                        rows_read - len(texts), len(texts)
                    )
                    yield rows.append_column("html", pa.array(texts, pa.string()))
                    texts, buffered_size = [], 0

    schema = responses.select(
        *passthrough_columns, lit(None).cast("string").alias("html")
    ).schema
    return map_arrow_batches(
        responses.select(*passthrough_columns, "http_head", "payload"),
        decode_batches,
        schema,
    )


def decode_body(headers: str, body: bytes | None) -> str | None:
    """Decode a single response body to text, as described in ``decode_responses``."""
    codings = f"{_get_header(headers, 'content-encoding')},{_get_header(headers, 'transfer-encoding')}"
    for coding in reversed(re.findall(r"[\w-]+", codings.lower())):
        body = body and _decode_coding(coding, body)
    if body is None:
        return None
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charsets = re.findall(CHARSET_PATTERN, _get_header(headers, "content-type").lower())
    charsets += re.findall(
        f"<meta[^>]*?{CHARSET_PATTERN}",
        body[:CHARSET_SNIFF_BYTES].decode("latin-1").lower(),
    )
    for charset in charsets:
        with suppress(LookupError, UnicodeError):
            return body.decode(
                CHARSET_SUPERSETS.get(codecs.lookup(charset).name, charset), "replace"
            )
    return body.decode(errors="replace")


def _get_header(headers: str, name: str) -> str:
    return ",".join(re.findall(rf"(?im)^{name}:(.*)", headers))


def _decode_coding(coding: str, body: bytes) -> bytes | None:
    if coding == "chunked":
        return _decode_chunked(body)
    if coding not in ("gzip", "x-gzip", "deflate"):
        return body if coding in ("identity", "none") else None
    for wbits in ZLIB_WBITS_OPTIONS if coding == "deflate" else ZLIB_WBITS_OPTIONS[:1]:
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(wbits)
            inflated = decompressor.decompress(body, MAX_INFLATED_BYTES + 1)
            if len(inflated) > MAX_INFLATED_BYTES:
                return None
            # Plain text can parse as the start of raw deflate data, but rarely as a complete stream.
            if wbits > 0 or (decompressor.eof and not decompressor.unused_data):
                return inflated
    return body


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while chunk_header := CHUNK_HEADER_PATTERN.match(body, position):
        position = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(body[chunk_header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body
