"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 16
# Spark rows are limited to 2 GB, and an oversized member is more likely a decompression bomb than a page.
_MAX_RECORD_BYTES = 1 << 30


class WarcRecord(NamedTuple):
    """A record from the gzip member at byte ``offset``. Header names are lowercase. ``fault`` is None if valid."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    fault: str | None


def format_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block's length and digest and omitting headers set to None."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def scan_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Read an archive sequentially, holding one record in memory at a time.

    A byte range that cannot be decompressed yields a single record with the fault ``bad_gzip``, and reading resumes
    at the next valid gzip member.
    """
    buffer, in_corrupt_range = b"", False
    while buffer := buffer or stream.read(_CHUNK_BYTES):
        offset = stream.tell() - len(buffer)
        try:
            member, buffer = _decompress_member(stream, buffer)
        except zlib.error:
            if not in_corrupt_range:
                yield WarcRecord(offset, {}, None, "bad_gzip")
            buffer, in_corrupt_range = _skip_to_member(stream, offset + 1), True
        else:
            in_corrupt_range = False
            yield WarcRecord(offset, *_parse_record(member))


def _decompress_member(stream: BinaryIO, chunk: bytes) -> tuple[bytes, bytes]:
    """Decompress the gzip member that starts with ``chunk``. Return its content and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    member = bytearray(decompressor.decompress(chunk))
    while not decompressor.eof:
        chunk = stream.read(_CHUNK_BYTES)
        if not chunk or len(member) > _MAX_RECORD_BYTES:
            raise zlib.error("the member does not end")
        member += decompressor.decompress(chunk)
    return bytes(member), decompressor.unused_data


def _skip_to_member(stream: BinaryIO, start: int) -> bytes:
    stream.seek(start)
    buffer = b""
    while chunk := stream.read(_CHUNK_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_offset := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_offset:]
    return b""


def _parse_record(member: bytes) -> tuple[dict[str, str], bytes | None, str | None]:
    header_bytes, _, body = member.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    headers = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdecimal()
        or len(content_length) > 20
    ):
        return {}, None, "bad_header"
    block = body[: int(content_length)]
    trailer = body[int(content_length) :]
    if trailer != _BLANK_LINE:
        return headers, None, "bad_length"
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _matches_digest(block, headers.get("warc-block-digest")):
        return headers, payload, "bad_block_digest"
    if headers.get("warc-type") == "revisit":
        return headers, None, None
    return (
        headers,
        payload,
        (
            None
            if _matches_digest(payload, headers.get("warc-payload-digest"))
            else "bad_payload_digest"
        ),
    )


def _matches_digest(content: bytes, digest_header: str | None) -> bool:
    """Check ``content`` against a base32 or hex digest. Digests are optional, so a missing header passes."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
