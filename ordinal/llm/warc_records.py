"""Encode and decode individual WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Mapping
from hashlib import sha256
from string import punctuation
from typing import Any, BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# Non-standard record type that marks byte ranges with no readable record.
DAMAGED = "damaged"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_HEADER = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 16


def encode_record(page: Mapping[str, Any], date: str) -> bytes:
    """Encode a page as a compressed response record, or as a revisit with no payload if it has an `original`."""
    original = page["original"]
    target_uri = _sanitize_target_uri(page["url"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page["page_id"],
        "Page-URL": None if target_uri == page["url"] else json.dumps(page["url"]),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _sanitize_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP_WBITS
    )


def decode_record(member: bytes | memoryview) -> dict[str, Any]:
    """Decompress and parse one record. Raises ValueError if the record is corrupt."""
    try:
        return parse_record(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(f"no whole gzip member: {error}") from error


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse one record and recompute its payload digest. A revisit has no payload and reports its original's digest."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError("not exactly one WARC record")

    if fields.get("warc-type") == REVISIT:
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    else:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = (
            body[:content_length].partition(_BLANK_LINE)[2]
            if is_http
            else body[:content_length]
        )
        digest = sha256(payload).hexdigest()
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": json.loads(fields.get("page-id", "null")),
        "url": (
            json.loads(fields["page-url"])
            if "page-url" in fields
            else fields.get("warc-target-uri")
        ),
        "payload_digest": digest,
        "original_id": fields.get("warc-refers-to"),
        "refers_to": json.loads(fields.get("refers-to-page-id", "null")),
        "date": fields.get("warc-date"),
        "payload": payload,
    }


def scan_records(file: BinaryIO, start: int, stop: int) -> Iterator[dict[str, Any]]:
    """Yield the fields, `offset` and `length` of each readable record that starts in the byte range [`start`, `stop`).

    `start` need not be a record boundary. From there, and after corrupt data, the scan resyncs at the next gzip header.
    """
    offset = _find_next_gzip_header(file, start, stop)
    while offset < stop:
        file.seek(offset)
        try:
            for length, record in _iter_gzip_members(file):
                yield parse_record(record) | {"offset": offset, "length": length}
                offset += length
                if offset >= stop:
                    break
            return
        except (ValueError, zlib.error):
            offset = _find_next_gzip_header(file, offset + 1, stop)


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member, starting at the current position."""
    pending = b""
    while pending := pending or file.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or file.read(_CHUNK_BYTES)):
                raise ValueError("the file ends inside a record")
            parts.append(decompressor.decompress(chunk))
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        yield length, b"".join(parts)


def _find_next_gzip_header(file: BinaryIO, offset: int, stop: int) -> int:
    for start in range(offset, stop, _CHUNK_BYTES):
        file.seek(start)
        if (
            header_offset := file.read(_CHUNK_BYTES + len(_GZIP_HEADER) - 1).find(
                _GZIP_HEADER
            )
        ) >= 0:
            return start + header_offset
    return stop


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode a URL so it is safe in a header line. Returns a placeholder for a null or empty URL."""
    return quote(url, safe=punctuation) if url else _PLACEHOLDER_URL
