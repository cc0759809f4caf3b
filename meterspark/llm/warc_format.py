"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

# A blank line terminates both the header and the content block of a record.
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"
UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f<>]")
HOST_AND_TARGET_PATTERN = re.compile(r"(?:[^/]*://([^/?#]*)/?([^#]*))?")
FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
GZIP_WBITS = zlib.MAX_WBITS + 16


def record_id(
    kind: str, page_id: int | None, url: str | None, sha1: bytes, date: str
) -> str:
    """Return a deterministic, name-based UUID, so tasks can reference each other's records."""
    digest = hashlib.sha1(repr((kind, page_id, url, date)).encode() + sha1).hexdigest()
    return f"<urn:uuid:{digest[:8]}-{digest[8:12]}-5{digest[13:16]}-8{digest[17:20]}-{digest[20:32]}>"


def serialize_capture(page: dict, date: str, compression_level: int) -> bytes:
    """Serialize a page as three gzip members: response or revisit, request, and metadata."""
    id_parts = page["page_id"], page["url"], page["sha1"], date
    uri = _escape_uri(page["url"])
    payload = page["payload"]
    original = page["original"]
    primary_id = record_id("main", *id_parts)
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()

    def serialize_record(
        record_type: str, warc_id: str, fields: str, block: bytes
    ) -> bytes:
        header = (
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {warc_id}\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {uri}\r\n{fields}Content-Length: {len(block)}"
        )
        return zlib.compress(
            BLANK_LINE.join([header.encode(), block, b""]),
            compression_level,
            GZIP_WBITS,
        )

    def serialize_companion(record_type: str, content_type: str, block: str) -> bytes:
        fields = f"WARC-Concurrent-To: {primary_id}\r\nContent-Type: {content_type}\r\n"
        return serialize_record(
            record_type, record_id(record_type, *id_parts), fields, block.encode()
        )

    fields = (
        "Content-Type: application/http; msgtype=response\r\n"
        f"WARC-Payload-Digest: sha1:{base64.b32encode(page['sha1']).decode()}\r\n"
    )
    if original:
        original_id = record_id(
            "main", original["page_id"], original["url"], page["sha1"], date
        )
        fields += (
            f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: {original_id}\r\n"
            f"WARC-Refers-To-Target-URI: {_escape_uri(original['url'])}\r\nWARC-Refers-To-Date: {date}\r\n"
        )
        primary_record = serialize_record("revisit", primary_id, fields, http_head)
    else:
        primary_record = serialize_record(
            "response", primary_id, fields, http_head + payload
        )
    host, target = HOST_AND_TARGET_PATTERN.match(uri).groups("")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    return (
        primary_record
        + serialize_companion("request", "application/http; msgtype=request", request)
        + serialize_companion("metadata", "application/warc-fields", metadata)
    )


def parse_records(segments: Iterator[bytes]) -> Iterator[dict]:
    """Yield the records of one file, given as segments split on blank lines.

    A content block is delimited by its Content-Length, regardless of what it contains. Malformed
    input is yielded with ``problem`` set, and parsing resumes at the next header.
    """
    for segment in segments:
        leading_bytes, version, header = segment.partition(b"WARC/1.")
        if leading_bytes.strip():
            yield {"problem": "not a record", "payload": leading_bytes}
        if not version:
            continue
        fields, concurrent_to = _parse_header_fields(header)
        record = {
            "record_id": fields.pop("warc-record-id", None),
            "record_type": fields.pop("warc-type", None),
            "target_uri": fields.pop("warc-target-uri", "").strip("<>") or None,
            "date": fields.pop("warc-date", None),
            "refers_to": fields.pop("warc-refers-to", None),
            "concurrent_to": concurrent_to,
            "fields": fields,
        }
        length = fields.pop("content-length", "")
        if length.isdecimal() and len(length) < 19:
            record |= _read_content(
                segments, int(length), fields, record["record_type"]
            )
        else:
            record["problem"] = "no length"
        if not (record["record_id"] and record["record_type"]):
            record["problem"] = "no id or type"
        yield record


def _read_content(
    segments: Iterator[bytes], length: int, fields: dict, record_type: str | None
) -> dict:
    buffer = bytearray()
    while len(buffer) < length and (segment := next(segments, None)) is not None:
        buffer += segment
        buffer += BLANK_LINE
    content, payload = {}, bytes(buffer[:length])
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(BLANK_LINE)
        content["http_head"] = http_head.decode(errors="replace")
    content |= {"payload": payload, "payload_bytes": len(payload)}
    if record_type in ("response", "resource"):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        algorithm, _, expected_digest = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        content["payload_digest"] = digest
        if (
            algorithm == "SHA1"
            and len(expected_digest) == len(digest)
            and expected_digest != digest
        ):
            content["problem"] = "wrong digest"
    if len(buffer) < length or buffer[length:].strip(b"\r\n"):
        content["problem"] = "wrong length"
    return content


def _parse_header_fields(header: bytes) -> tuple[dict[str, str], list[str]]:
    """Return fields by lower-case name, and all values of WARC-Concurrent-To, which may repeat."""
    fields, concurrent_to = {}, []
    for line in FOLDED_LINE_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        if (name := name.lower()) == "warc-concurrent-to":
            concurrent_to.append(value.strip(" \t"))
        else:
            fields[name] = value.strip(" \t")
    return fields, concurrent_to


def _escape_uri(url: str | None) -> str:
    return (
        UNSAFE_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
        if url
        else UNKNOWN_URI
    )
