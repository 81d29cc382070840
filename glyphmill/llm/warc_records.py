"""Read and write WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

GZIP_FORMAT = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 16
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Reserved URI characters (RFC 3986), plus the percent sign used for escaping.
URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def compute_digest(data: bytes) -> str:
    return format_digest(hashlib.sha1(data).digest())


def target_uri(url: str | None) -> str:
    """Percent-encode the URL to prevent header injection. A null or empty URL becomes "about:blank"."""
    return quote(url, safe=URI_PUNCTUATION) if url else "about:blank"


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so that a revisit can refer to a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def build_http_headers(content_length: int) -> bytes:
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {content_length}"
    return headers.encode() + BLANK_LINE


def build_compressed_record(headers: dict, block: bytes, level: int) -> bytes:
    """Build a gzipped record, adding the block's digest and length. Headers set to None are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    compressor = zlib.compressobj(level, wbits=GZIP_FORMAT)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
        )
        + compressor.flush()
    )


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into parsed headers and a body, skipping the start line."""
    raw_headers, _, body = message.partition(BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def read_records(file: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield ``(offset, headers, block)`` for each record. Raises if a record is corrupt or truncated."""
    offset, pending = 0, b""
    while pending := pending or file.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        chunks = []
        start = offset
        while not decompressor.eof:
            if not (data := pending or file.read(READ_BYTES)):
                raise ValueError(f"the record at byte {start} is cut short")
            chunks.append(decompressor.decompress(data))
            pending = decompressor.unused_data
            offset += len(data) - len(pending)
        headers, body = split_headers(b"".join(chunks))
        block = body[: int(headers["Content-Length"])]
        if compute_digest(block) != headers["WARC-Block-Digest"]:
            raise ValueError(f"the record at byte {start} does not match its digest")
        yield start, headers, block
