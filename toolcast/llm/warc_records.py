"""Serialise and parse individual WARC records (ISO 28500)."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import string
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# `payload_digest` is the value declared in the record header. `http_head` holds the HTTP start line and
# headers, and `fields` holds the text of an `application/warc-fields` block.
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "fields": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*))?([^#]*)")
_BASE32_SHA1 = re.compile(r"sha1:[A-Z2-7]{32}")
_BLANK_LINE = re.compile(rb"\n\r?\n")


class OriginalResponse(NamedTuple):
    """The record ID, URL and payload SHA-1 of the response that stores a payload."""

    record_id: UUID
    url: str | None
    digest: bytes


def build_capture_records(
    page_id: int | None,
    url: str | None,
    payload: bytes | None,
    original: OriginalResponse,
    date: str,
) -> list[bytes]:
    """Build the request, response and metadata records for a page.

    If `payload` is None, the response is a revisit of `original`. Following crawler convention,
    `WARC-Concurrent-To` links the response to the request and the metadata to the response.
    """
    target_uri = _escape_uri(url)
    host, path = _HOST_AND_PATH.match(target_uri).groups("")

    def build_record(
        record_type: str,
        record_id: UUID,
        content_type: str,
        block: bytes,
        *extra_headers: str,
    ) -> bytes:
        headers = [
            f"WARC-Type: {record_type}",
            f"WARC-Record-ID: <{record_id.urn}>",
            f"WARC-Date: {date}",
        ]
        headers += [
            f"WARC-Target-URI: {target_uri}",
            *extra_headers,
            f"Content-Type: {content_type}",
            f"Content-Length: {len(block)}",
        ]
        return b"".join(
            ["\r\n".join(["WARC/1.1", *headers, "", ""]).encode(), block, b"\r\n\r\n"]
        )

    request_id = uuid4()
    capture_headers = [
        f"WARC-Concurrent-To: <{request_id.urn}>",
        f"WARC-Payload-Digest: {_format_sha1_digest(original.digest)}",
    ]
    http_response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if payload is None:
        capture_type = "revisit"
        capture_id = uuid4()
        http_response = http_response + b"\r\n"
        capture_headers += [
            f"WARC-Profile: {REVISIT_PROFILE}",
            f"WARC-Refers-To: <{original.record_id.urn}>",
        ]
        capture_headers += [
            f"WARC-Refers-To-Target-URI: {_escape_uri(original.url)}",
            f"WARC-Refers-To-Date: {date}",
        ]
    else:
        capture_type = "response"
        capture_id = original.record_id
        http_response += b"Content-Length: %d\r\n\r\n%b" % (len(payload), payload)
    http_request = (
        f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    metadata = b"" if page_id is None else b"page-id: %d\r\n" % page_id
    return [
        build_record(
            "request", request_id, "application/http; msgtype=request", http_request
        ),
        build_record(
            capture_type,
            capture_id,
            "application/http; msgtype=response",
            http_response,
            *capture_headers,
        ),
        build_record(
            "metadata",
            uuid4(),
            "application/warc-fields",
            metadata,
            f"WARC-Concurrent-To: <{capture_id.urn}>",
        ),
    ]


def gzip_member(record: bytes) -> bytes:
    """Compress a record as one gzip member, ensuring that the output ends with a zero byte.

    A member ends with the most significant byte of its uncompressed size, so only records of 16 MB or
    more need an empty member appended.
    """
    # Compressor setup time is proportional to window size, so use a small window for small records.
    window_bits = min(max(len(record).bit_length() + 1, 9), 15)
    compressor = zlib.compressobj(4, zlib.DEFLATED, 16 + window_bits, window_bits - 7)
    member = compressor.compress(record) + compressor.flush()
    return member + gzip_member(b"") if member[-1] else member


def parse_records(archive_name: str, content: bytes) -> Iterator[dict[str, Any]]:
    """Parse a plain or gzipped archive, yielding one dict matching `RECORD_SCHEMA` per record."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError(f"expected a record but found {line[:40]!r}")
    except (ValueError, KeyError, EOFError, OSError, zlib.error) as exc:
        raise ValueError(f"Damaged archive {archive_name}: {exc!r}") from exc


def _parse_record(stream: BinaryIO) -> dict[str, Any]:
    header_pairs: list[tuple[str, str]] = []
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and header_pairs:
            header_pairs[-1] = (
                header_pairs[-1][0],
                f"{header_pairs[-1][1]} {line.strip()}".strip(),
            )
        else:
            name, _, value = line.partition(":")
            header_pairs.append((name.lower(), value.strip()))
    headers = dict(header_pairs)
    length = int(headers["content-length"])
    content_type = headers.get("content-type", "")
    payload, http_head = stream.read(length), None
    if len(payload) != length:
        raise ValueError(f"{headers['warc-record-id']} is cut short")
    if content_type.startswith("application/http"):
        blank_line = _BLANK_LINE.search(payload)
        body_start = blank_line.end() if blank_line else length
        payload, http_head = payload[body_start:], payload[:body_start].rstrip().decode(
            "latin-1"
        )

    digest = headers.get("warc-payload-digest")
    is_complete_response = (
        headers["warc-type"] == "response"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    is_verifiable = "chunked" not in (
        http_head or ""
    ).lower() and _BASE32_SHA1.fullmatch(digest or "")
    if (
        is_complete_response
        and is_verifiable
        and digest != _format_sha1_digest(hashlib.sha1(payload).digest())
    ):
        raise ValueError(f"{headers['warc-record-id']} does not match its digest")
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_pairs if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "http_head": http_head,
        "fields": (
            payload.decode(errors="replace")
            if content_type.startswith("application/warc-fields")
            else None
        ),
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL is safe in a header line."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{b32encode(sha1).decode()}"
