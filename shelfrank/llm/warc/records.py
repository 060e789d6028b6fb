"""Write single WARC records and stream records sequentially, holding one in memory at a time."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_BYTES, INFLATE_BYTES = 16 << 10, 1 << 20
MAX_HEADER_BYTES = 1 << 20


class CorruptRecordError(Exception):
    """Raised when a record cannot be read. The message is used as the record's status."""


@dataclass
class Record:
    """A WARC record spanning `length` compressed bytes from `offset` in its file. Header names are lowercased.

    `status` is `ok`, `block_digest_mismatch` or `payload_digest_mismatch`. Unreadable records have no content and a
    status of `truncated`, `bad_gzip`, `bad_header` or `bad_length`.
    """

    offset: int
    length: int = 0
    status: str = "ok"
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a start line and header fields in the format shared by WARC and HTTP."""
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + HEADER_TERMINATOR
    )


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record into a single gzip member, adding the digest and length of `block` to its headers."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    return zlib.compress(
        serialize_headers("WARC/1.1", {**headers, **block_headers})
        + block
        + HEADER_TERMINATOR,
        level,
        GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield every record in a seekable stream.

    Each contiguous corrupt byte range is reported as one record, and reading resumes at the next gzip member.
    """
    reader = _GzipMemberReader(stream)
    corrupt_record = None
    while reader.start_next():
        record = Record(reader.offset)
        try:
            record.headers, block = _read_headers_and_block(reader)
        except CorruptRecordError as error:
            corrupt_record = corrupt_record or Record(record.offset, status=str(error))
            reader.skip_to_magic(record.offset + 1)
            corrupt_record.length = reader.offset - corrupt_record.offset
            continue
        if corrupt_record:
            yield corrupt_record
            corrupt_record = None
        record.length = reader.offset - record.offset
        _parse_block(record, block)
        yield record
    if corrupt_record:
        yield corrupt_record


class _GzipMemberReader:
    """Decompresses the gzip members of a stream sequentially, in chunks of bounded size."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.pending = b""
        self.bytes_read = 0

    @property
    def offset(self) -> int:
        return self.bytes_read - len(self.pending)

    def start_next(self) -> bool:
        self.inflater = zlib.decompressobj(GZIP_WBITS)
        return bool(self.pending) or self._read_more()

    def inflate(self) -> bytes:
        """Return the next decompressed chunk of the current member, or empty bytes once it is exhausted."""
        while not self.inflater.eof:
            has_input = bool(self.pending) or self._read_more()
            try:
                chunk = self.inflater.decompress(self.pending, INFLATE_BYTES)
            except zlib.error as error:
                raise CorruptRecordError("bad_gzip") from error
            self.pending = (
                self.inflater.unused_data
                if self.inflater.eof
                else self.inflater.unconsumed_tail
            )
            if chunk:
                return chunk
            if not has_input:
                raise CorruptRecordError("truncated")
        return b""

    def skip_to_magic(self, offset: int) -> None:
        """Seek to the first gzip magic number (a possible member start) at or after `offset`, or to EOF if none."""
        self.stream.seek(offset)
        self.pending, self.bytes_read = b"", offset
        while (magic_index := self.pending.find(GZIP_MAGIC)) < 0:
            self.pending = self.pending[1 - len(GZIP_MAGIC) :]
            if not self._read_more():
                magic_index = len(self.pending)
                break
        self.pending = self.pending[magic_index:]

    def _read_more(self) -> bool:
        data = self.stream.read(READ_BYTES)
        self.pending += data
        self.bytes_read += len(data)
        return bool(data)


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in fields
        if colon
    }


def _read_headers_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Read the current member's headers and content block. Only `Content-Length` determines where the block ends."""
    data = bytearray()
    while (header_end := data.find(HEADER_TERMINATOR)) < 0:
        chunk = reader.inflate()
        if not chunk or len(data) > MAX_HEADER_BYTES:
            raise CorruptRecordError("bad_header")
        data += chunk
    headers = _parse_headers(data[:header_end])
    if (
        not data.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptRecordError("bad_header")

    start = header_end + len(HEADER_TERMINATOR)
    end = start + int(headers["content-length"])
    while len(data) <= end + len(HEADER_TERMINATOR) and (chunk := reader.inflate()):
        data += chunk
    if data[end:] != HEADER_TERMINATOR:
        raise CorruptRecordError("bad_length")
    return headers, bytes(memoryview(data)[start:end])


def _parse_block(record: Record, block: bytes) -> None:
    """Set the record's HTTP headers, payload and status.

    Revisit records carry a payload digest but no payload, so that digest is not verified.
    """
    record.payload = block
    if record.headers.get("content-type", "").startswith("application/http"):
        header_bytes, _, record.payload = block.partition(HEADER_TERMINATOR)
        record.http_headers = _parse_headers(header_bytes)
    if record.headers.get("warc-type") == "revisit":
        record.payload = None
    if not _is_digest_valid(record.headers.get("warc-block-digest"), block):
        record.status = "block_digest_mismatch"
    elif record.payload is not None and not _is_digest_valid(
        record.headers.get("warc-payload-digest"), record.payload
    ):
        record.status = "payload_digest_mismatch"


def _is_digest_valid(expected_digest: str | None, data: bytes) -> bool:
    """Check `data` against a hex or Base32 `algorithm:value` digest. A missing digest is treated as valid."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
