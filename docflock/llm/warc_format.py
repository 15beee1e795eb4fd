"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

_URI_SAFE = string.punctuation.translate(str.maketrans("", "", '<>"'))


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def digest_to_hex(digest: str) -> str:
    return base64.b32decode(digest.removeprefix("sha1:")).hex()


def build_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL as a header value, which prevents header injection via line breaks."""
    return quote(url, _URI_SAFE) if url else "about:blank"


def build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def pack_record(
    fields: dict[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and gzip a record, adding its block digest and length. Null fields are omitted."""
    fields = fields | {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = VERSION + header.encode() + BLANK_LINE + block + BLANK_LINE
    compressor = zlib.compressobj(compression_level, wbits=31)
    return compressor.compress(record) + compressor.flush()


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields and block from a decompressed stream; raise ValueError if corrupt."""
    while first_line := stream.readline():
        if first_line != VERSION:
            raise ValueError(
                f"expected the start of a record, found {first_line[:40]!r}"
            )
        fields = {}
        while line := stream.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        digest_matches = (
            format_digest(hashlib.sha1(block).digest()) == fields["WARC-Block-Digest"]
        )
        if not digest_matches or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is damaged")
        yield fields, block
