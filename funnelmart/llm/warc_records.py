"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_RECORD_START = b"WARC/"
# A chunk decompresses to at most about 1,000 times its size, which bounds the reader's memory use.
_CHUNK_BYTES = 1 << 13
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Payload(NamedTuple):
    """The size, hex SHA-256 and optional content of a record block, excluding HTTP headers."""

    size: int
    digest: str
    content: bytes | None


class Record(NamedTuple):
    """A WARC record and the byte range of its gzip member. ``problem`` describes any error.

    Header names are lowercased.
    """

    offset: int
    length: int
    headers: dict[str, str]
    payload: Payload | None
    problem: str | None


def format_digest_header(data: bytes) -> str:
    """Return the SHA-256 digest header value for ``data``."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize ``block`` as a WARC record in one gzip member, omitting headers set to ``None``."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest_header(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header_bytes = "\r\n".join(("WARC/1.1", *lines)).encode()
    return zlib.compress(
        header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        level,
        _GZIP_WBITS,
    )


class _DigestVerifier:
    """Tracks the size and hashes of streamed bytes to verify them against a digest header."""

    def __init__(self, digest_header: str | None, *extra_algorithms: str):
        self._algorithm, _, self._value = (
            (digest_header or "").lower().replace("-", "").partition(":")
        )
        algorithms = {self._algorithm, *extra_algorithms}.intersection(
            _DIGEST_ALGORITHMS
        )
        self.size = 0
        self.hashes = {name: hashlib.new(name) for name in algorithms}

    def watch(self, parts: Iterable[bytes]) -> Iterator[bytes]:
        for chunk in parts:
            self.size += len(chunk)
            for hasher in self.hashes.values():
                hasher.update(chunk)
            yield chunk

    def fits(self) -> bool:
        """Return whether the digest matches the header (hex or Base32). Unknown algorithms pass."""
        if self._algorithm not in self.hashes:
            return True
        digest = self.hashes[self._algorithm].digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        return self._value == digest.hex() or self._value.rstrip("=") == base32_digest


class _ChunkReader:
    """Streams byte chunks up to a given length or a blank line without buffering them all."""

    def __init__(self, parts: Iterable[bytes]):
        self._parts = filter(None, parts)
        self._ahead = b""

    def _next(self) -> bytes:
        chunk, self._ahead = self._ahead or next(self._parts, b""), b""
        return chunk

    def rest(self) -> Iterator[bytes]:
        return iter(self._next, b"")

    def take(self, size: int) -> Iterator[bytes]:
        while size > 0 and (chunk := self._next()):
            self._ahead = chunk[size:]
            yield chunk[:size]
            size -= len(chunk)

    def head(self) -> Iterator[bytes]:
        """Yield bytes up to the next blank line, which is skipped, or to the end of the input."""
        tail = b""
        for chunk in self.rest():
            before, terminator, self._ahead = (tail + chunk).partition(
                _HEADER_TERMINATOR
            )
            # The terminator may span a chunk boundary.
            tail = before[-len(_HEADER_TERMINATOR) :]
            yield before[: -len(_HEADER_TERMINATOR)]
            if terminator:
                break
        yield tail


def _drain(parts: Iterable[bytes]) -> None:
    deque(parts, maxlen=0)


def _parse_member(
    member: _ChunkReader, with_content: bool
) -> tuple[dict, Payload | None, str | None]:
    """Parse a gzip member as it is decompressed, returning ``(headers, payload, problem)``."""
    if b"".join(member.take(len(_RECORD_START))) != _RECORD_START:
        return {}, None, "not a record"
    header_text = b"".join(member.head()).decode(errors="replace")
    _, *lines = header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    content_length = headers.get("content-length", "")
    if not (content_length.isdecimal() and len(content_length) < 20):
        return headers, None, "wrong content length"

    # Only Content-Length delimits a block, since it may contain blank lines or nested records.
    block_verifier = _DigestVerifier(headers.get("warc-block-digest"))
    payload_verifier = _DigestVerifier(headers.get("warc-payload-digest"), "sha256")
    block = _ChunkReader(block_verifier.watch(member.take(int(content_length))))
    if headers.get("content-type", "").startswith("application/http"):
        _drain(block.head())
    content = (b"".join if with_content else _drain)(
        payload_verifier.watch(block.rest())
    )
    if b"".join(member.take(len(_HEADER_TERMINATOR) + 1)) != _HEADER_TERMINATOR:
        return headers, None, "wrong content length"

    payload = Payload(
        payload_verifier.size, payload_verifier.hashes["sha256"].hexdigest(), content
    )
    if not block_verifier.fits():
        return headers, payload, "wrong block digest"
    if headers.get("warc-type") == "revisit":
        return headers, None, None
    return headers, payload, None if payload_verifier.fits() else "wrong payload digest"


def _decompress_member(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress the current gzip member in chunks, leaving the stream positioned just after it."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (chunk := stream.read(_CHUNK_BYTES)):
            raise zlib.error("the file ends inside a member")
        yield decompressor.decompress(chunk)
    stream.seek(stream.tell() - len(decompressor.unused_data))


def _find_next_gzip_magic(stream: BinaryIO, position: int) -> int:
    """Return the offset of the first gzip magic number at or after ``position``, or of EOF."""
    while True:
        stream.seek(position)
        chunk = stream.read(_CHUNK_BYTES)
        if (index := chunk.find(_GZIP_MAGIC)) >= 0:
            return position + index
        if len(chunk) < _CHUNK_BYTES:
            return position + len(chunk)
        position += len(chunk) - len(_GZIP_MAGIC)


def read_records(
    stream: BinaryIO, size: int, with_content: bool = True
) -> Iterator[Record]:
    """Yield the records of a seekable archive of ``size`` bytes, holding one in memory at a time.

    With ``with_content=False``, only headers are buffered, so blocks of any size use constant
    memory. Every byte of the file belongs to exactly one result. A contiguous range that can't be
    decompressed is reported as a single record, and reading resumes at the next gzip member.
    """
    last_record_end = offset = 0
    while offset < size:
        stream.seek(offset)
        try:
            parsed = _parse_member(
                member := _ChunkReader(_decompress_member(stream)), with_content
            )
            _drain(member.rest())
        except zlib.error:
            offset = _find_next_gzip_magic(stream, offset + 1)
            continue
        if last_record_end < offset:
            yield Record(
                last_record_end, offset - last_record_end, {}, None, "damaged member"
            )
        last_record_end = stream.tell()
        yield Record(offset, last_record_end - offset, *parsed)
        offset = last_record_end
    if last_record_end < size:
        yield Record(
            last_record_end, size - last_record_end, {}, None, "damaged member"
        )
