"""The WARC 1.1 record format (ISO 28500), compressed as one gzip member per record.

The reader streams an archive in a single pass, decompresses each member incrementally, frames the record by its
Content-Length, and verifies its digests. It holds one record in memory at a time, regardless of archive size.
"""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

CHUNK_BYTES = 16 << 10
MAX_HEADER_BYTES = 1 << 20
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A parsed record, or a corrupt region of an archive. Header names are lowercased.

    ``status`` is ``ok``, ``bad_block_digest``, ``bad_payload_digest``, or, with no content, ``bad_gzip``,
    ``bad_framing`` or ``truncated``.
    """

    offset: int
    status: str
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def encode_base32(digest: bytes) -> str:
    """Encode a digest as Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record containing ``block`` as one gzip member. Headers whose value is None are omitted."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{encode_base32(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    ]
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([head, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WINDOW
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield all records in order. A corrupt region yields one entry, and reading resumes at the next valid member."""
    offset, pending, in_corrupt_region = 0, b"", False
    while pending := pending or archive.read(CHUNK_BYTES):
        member = _GzipMemberReader(archive, pending)
        try:
            while member.fill(1):
                yield _parse_record(member, offset)
                in_corrupt_region = False
            pending = member.inflater.unused_data
        except _CorruptMemberError as error:
            if not in_corrupt_region:
                yield Record(offset, str(error))
            pending, in_corrupt_region = _seek_member(archive, offset + 1), True
        offset = archive.tell() - len(pending)


class _CorruptMemberError(Exception):
    """Raised when a gzip member cannot be read any further. The message is the record status."""


class _GzipMemberReader:
    """Buffered reader that decompresses one gzip member on demand."""

    def __init__(self, archive: BinaryIO, compressed: bytes) -> None:
        self.archive = archive
        self.compressed = compressed
        self.inflater = zlib.decompressobj(_GZIP_WINDOW)
        self.content = bytearray()

    def fill(self, size: int) -> bool:
        """Decompress until ``size`` bytes are buffered. Return False if the member ends first."""
        while len(self.content) < size and not self.inflater.eof:
            compressed = self.compressed or self.archive.read(CHUNK_BYTES)
            try:
                decompressed = self.inflater.decompress(compressed, 16 * CHUNK_BYTES)
            except zlib.error as error:
                raise _CorruptMemberError("bad_gzip") from error
            if not (compressed or decompressed or self.inflater.eof):
                raise _CorruptMemberError("truncated")
            self.content += decompressed
            self.compressed = self.inflater.unconsumed_tail
        return len(self.content) >= size

    def take(self, size: int) -> bytes:
        """Consume and return the next ``size`` bytes."""
        if not self.fill(size):
            raise _CorruptMemberError("bad_framing")
        data = bytes(self.content[:size])
        del self.content[:size]
        return data

    def take_header(self) -> bytes:
        """Consume and return the bytes up to and including the next blank line."""
        while (end := self.content.find(_BLANK_LINE)) < 0:
            if len(self.content) > MAX_HEADER_BYTES or not self.fill(
                len(self.content) + 1
            ):
                raise _CorruptMemberError("bad_framing")
        return self.take(end + len(_BLANK_LINE))


def _parse_record(member: _GzipMemberReader, offset: int) -> Record:
    head = member.take_header()
    headers = _parse_header_fields(head)
    length = content_length(headers)
    if not head.startswith(b"WARC/") or length is None:
        raise _CorruptMemberError("bad_framing")
    block = member.take(length)
    if member.take(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptMemberError("bad_framing")
    # Read ahead so the gzip checksum is verified before the member's last record is returned.
    member.fill(1)

    http_head, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    status = "ok"
    if not _digest_matches(headers.get("warc-block-digest"), block):
        status = "bad_block_digest"
    elif headers.get("warc-type") != "revisit" and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        status = "bad_payload_digest"
    return Record(offset, status, headers, _parse_header_fields(http_head), payload)


def content_length(headers: Mapping[str, str]) -> int | None:
    """Return the Content-Length, or None if it is missing or invalid."""
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) <= 18 else None


def _parse_header_fields(head: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines that begin with whitespace."""
    lines = (
        head.decode("utf-8", "replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    """Check ``content`` against an ``algorithm:value`` digest in Base32 or hex. Digests are optional: None passes."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.upper().rstrip("=") in (
        encode_base32(digest).rstrip("="),
        digest.hex().upper(),
    )


def _seek_member(archive: BinaryIO, start: int) -> bytes:
    """Scan from ``start`` for the next gzip magic number and return the buffered bytes beginning with it."""
    archive.seek(start)
    window = b""
    while chunk := archive.read(CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_offset := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_offset:]
    return b""
