"""Serialize WARC records (ISO 28500) and recover them from corrupt files.

A file is a sequence of gzip members containing records, uncompressed records, or both. A member
must decompress and match its checksum. A record must have a version line, well-formed headers with
the mandatory fields, the declared length, two trailing CRLFs and, if it declares a block digest, a
matching digest. After a validation failure, the scan resynchronizes at the next offset where a
valid member or record starts, and reports the skipped bytes as a single gap.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 1 << 14
_MAX_SIGNATURE_BYTES = len(b"WARC/0.18\r\n")
_RECORD_END = b"\r\n\r\n"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_GZIP_MEMBER_START = re.compile(re.escape(_GZIP_MAGIC))
_HEADER = re.compile(
    _VERSION_LINE.pattern
    + rb"((?:[!-9;-~]++:[^\r\n]*+(?:\r\n[ \t][^\r\n]*+)*+\r\n)++)\r\n"
)
_PARTIAL_HEADER = re.compile(
    _VERSION_LINE.pattern + rb"(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+[^\n]*+"
)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")


class FileBytes:
    """Sliceable, bytes-like view of an open file that buffers only one window in memory."""

    def __init__(self, file: BinaryIO, size: int, window_bytes: int = 8 << 20):
        self._file = file
        self._size = size
        self._window_bytes = window_bytes
        self._offset, self._window = 0, memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> memoryview:
        start, stop, _ = span.indices(self._size)
        if start < self._offset or stop > self._offset + len(self._window):
            self._offset = self._file.seek(start)
            self._window = memoryview(
                self._file.read(max(stop - start, self._window_bytes))
            )
        return self._window[start - self._offset : stop - self._offset]


Bytes = bytes | memoryview | FileBytes


class Record(NamedTuple):
    """A valid record. `start` and `end` are its byte range, or that of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload_start(self) -> int:
        """Offset of the payload within the block, after any HTTP headers."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return 0
        match = _HTTP_HEADER_END.search(self.block)
        return match.end() if match else len(self.block)


class Gap(NamedTuple):
    """An unreadable byte range and its first validation error."""

    start: int
    end: int
    problem: str


class _ReadResult(NamedTuple):
    """The result of reading at one offset. `end` is None if corruption leaves it unknown."""

    records: list[tuple[dict[str, str], bytes]]
    end: int | None
    problem: str | None = None


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format conventional in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding the block's length and digest to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _RECORD_END


def compress_gzip_member(content: bytes, level: int = 4) -> bytes:
    """Compress to a deterministic gzip member with no timestamp."""
    return zlib.compress(content, level, _GZIP_WBITS)


def recover_records(data: Bytes, members: bool = True) -> Iterator[Record | Gap]:
    """Yield a file's records and gaps. Every unrecoverable byte is covered by a gap.

    If a gzip member is corrupt or contains a corrupt record, the whole member is reported as a gap,
    and any of its records that can still be verified are yielded too. A file that was compressed as
    a single member and then truncated therefore loses only its tail.
    """
    signatures = (_GZIP_MEMBER_START, _VERSION_LINE) if members else (_VERSION_LINE,)
    start, gap = 0, None
    while start < len(data):
        is_member = members and data[start : start + len(_GZIP_MAGIC)] == _GZIP_MAGIC
        records, end, problem = (_read_member if is_member else _read_record)(
            data, start
        )
        end = end or _find_next_match(data, start, *signatures)
        if problem:
            gap = gap._replace(end=end) if gap else Gap(start, end, problem)
        elif gap:
            yield gap
            gap = None
        yield from (Record(start, end, headers, block) for headers, block in records)
        start = end
    if gap:
        yield gap


def _find_next_match(data: Bytes, start: int, *patterns: re.Pattern) -> int:
    """Return the first offset after `start` where any pattern matches, or `len(data)` if none."""
    for chunk_start in range(start + 1, len(data), _READ_CHUNK_BYTES):
        chunk = data[
            chunk_start : chunk_start + _READ_CHUNK_BYTES + _MAX_SIGNATURE_BYTES
        ]
        if offsets := [
            match.start() for pattern in patterns if (match := pattern.search(chunk))
        ]:
            return chunk_start + min(offsets)
    return len(data)


def _read_member(data: Bytes, start: int) -> _ReadResult:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    end = start
    problem = "the gzip member is cut off"
    try:
        while not decompressor.eof and end < len(data):
            chunk = data[end : end + _READ_CHUNK_BYTES]
            content += decompressor.decompress(chunk)
            end += len(chunk) - len(decompressor.unused_data)
    except zlib.error as error:
        problem = f"the gzip member is damaged: {error}"

    entries = list(recover_records(memoryview(content), members=False))
    records = [
        (entry.headers, entry.block) for entry in entries if isinstance(entry, Record)
    ]
    if decompressor.eof:
        problems = (entry.problem for entry in entries if isinstance(entry, Gap))
        return _ReadResult(records, end, next(problems, None))
    # Without the member's checksum, a record can only be verified by its own digest. If any is
    # verified, resume at the next member so records stored uncompressed here are not read twice.
    verified = [
        (headers, block) for headers, block in records if _verify_digest(headers, block)
    ]
    return _ReadResult(
        verified,
        _find_next_match(data, start, _GZIP_MEMBER_START) if verified else None,
        problem,
    )


def _read_record(data: Bytes, start: int) -> _ReadResult:
    def failure(problem: str) -> _ReadResult:
        return _ReadResult([], None, problem)

    header_match = _match_header(data, start)
    if not header_match:
        return failure("there is no well-formed record header")
    headers: dict[str, str] = {}
    for line in _FOLDED_LINE.sub(" ", header_match[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if name in headers and name in _MANDATORY_FIELDS:
            return failure(f"the header repeats {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value

    if missing_fields := [name for name in _MANDATORY_FIELDS if name not in headers]:
        return failure(f"the header lacks {missing_fields[0]}")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        return failure("the content length is no number")
    block_start = start + header_match.end()
    block_end = block_start + int(headers["content-length"])
    if data[block_end : block_end + len(_RECORD_END)] != _RECORD_END:
        return failure("the record does not end where its length says")
    block = bytes(data[block_start:block_end])
    if _verify_digest(headers, block) is False:
        return failure("the block does not match its digest")
    return _ReadResult([(headers, block)], block_end + len(_RECORD_END))


def _match_header(data: Bytes, start: int) -> re.Match | None:
    """Match a header at `start`, doubling the read size while the bytes form a partial header."""
    read_size = _READ_CHUNK_BYTES
    while not (header_match := _HEADER.match(chunk := data[start : start + read_size])):
        if len(chunk) < read_size or not _PARTIAL_HEADER.fullmatch(chunk):
            return None
        read_size *= 2
    return header_match


def _verify_digest(headers: dict[str, str], block: bytes) -> bool | None:
    """Check the block against its base32 or hex digest; return None if absent or unsupported."""
    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected_digest.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
