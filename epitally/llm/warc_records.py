"""Serialise and parse individual WARC (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from epitally.llm.zip_ranges import CorruptDataError

MAX_RECORD_BYTES = 512 << 20

_BLANK_LINE = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\A|\r?\n)([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n"
)
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/\S+ +([0-9]{3})")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """A parsed WARC record.

    Revisit records have no payload; ``refers_to`` is the id of the record that contains it.
    """

    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    page_id: str | None = None
    url: str | None = None
    captured_at: str | None = None
    http_status: int | None = None
    content_type: str | None = None
    content_encoding: str | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


def format_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialise a record as a standalone gzip member, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_headers = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([raw_headers, _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP_FORMAT,
    )


def compute_payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def parse_record(data: bytes, max_bytes: int = MAX_RECORD_BYTES) -> WarcRecord:
    """Parse an uncompressed or gzipped record, validating its length and payload digest.

    For HTTP messages, the payload is the body with any chunked transfer encoding removed; its
    ``content_encoding`` is not decoded. Crawlers differ in whether their digests include the chunk
    framing, so both forms are accepted. Digests are returned in hexadecimal.
    """
    headers, block = _split_record(_decompress_record(data, max_bytes))
    content_headers = headers
    status = None
    body = block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_headers, *rest = _HTTP_HEADER_END_PATTERN.split(block, maxsplit=1)
        content_headers = _parse_headers(raw_headers)
        status = _HTTP_STATUS_PATTERN.match(raw_headers)
        body = b"".join(rest)
    is_chunked = (
        content_headers.get("transfer-encoding", "").lower().endswith("chunked")
    )
    payload = _decode_chunked_body(body) if is_chunked else body
    is_revisit = headers.get("warc-type") == "revisit"
    is_partial = (
        is_revisit or "warc-truncated" in headers or "warc-segment-number" in headers
    )
    return WarcRecord(
        headers.get("warc-type"),
        headers.get("warc-record-id"),
        headers.get("warc-refers-to"),
        headers.get("warc-page-id"),
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        int(status[1]) if status else None,
        content_headers.get("content-type"),
        content_headers.get("content-encoding"),
        _verify_digest(
            headers.get("warc-payload-digest"), [] if is_partial else [payload, body]
        ),
        None if is_revisit else payload,
    )


def _decompress_record(data: bytes, max_bytes: int) -> bytes:
    if not data.startswith(_GZIP_SIGNATURE):
        return data
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    try:
        data = decompressor.decompress(data, max_bytes + 1)
    except zlib.error as error:
        raise CorruptDataError("damaged_compression") from error
    if len(data) > max_bytes:
        raise CorruptDataError("record_too_large")
    if not decompressor.eof:
        raise CorruptDataError("damaged_compression")
    return data


def _split_record(data: bytes) -> tuple[dict[str, str], bytes]:
    header_size = data.find(_BLANK_LINE)
    if header_size < 0 or not data.startswith(b"WARC/"):
        raise CorruptDataError("not_a_record")
    headers = _parse_headers(data[:header_size])
    start = header_size + len(_BLANK_LINE)
    length = headers.get("content-length", "")
    if not _CONTENT_LENGTH_PATTERN.fullmatch(length) or start + int(length) > len(data):
        raise CorruptDataError("wrong_length")
    return headers, data[start : start + int(length)]


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC or HTTP headers into a dict keyed by lowercase name, skipping the start line."""
    _, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r") for name, _, value in fields}


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a body that uses chunked transfer encoding.

    Some crawlers store bodies already decoded, so one that fails to parse is returned unchanged.
    """
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : offset])
    return body


def _verify_digest(
    digest_header: str | None, candidates: Sequence[bytes]
) -> str | None:
    """Return the declared digest, checking that it matches a candidate payload if any are given."""
    name, _, encoded = (digest_header or "").partition(":")
    algorithm = name.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return digest_header
    encoded = encoded.rstrip("=")
    try:
        is_hex = len(encoded) == 2 * hashlib.new(algorithm).digest_size
        expected = (
            bytes.fromhex(encoded)
            if is_hex
            else base64.b32decode(encoded + "=" * (-len(encoded) % 8))
        )
    except ValueError:
        return digest_header
    if candidates and all(
        hashlib.new(algorithm, payload).digest() != expected for payload in candidates
    ):
        raise CorruptDataError("wrong_digest")
    return f"{algorithm}:{expected.hex()}"
