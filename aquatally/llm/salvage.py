"""Reader for a single WARC file (ISO 28500) that recovers from corrupt data.

A file is a sequence of *units*: gzip members with one or more records, or uncompressed records. A
unit that fails validation is skipped. The reader resynchronizes by searching from its second byte
for the next gzip header or version line that starts a valid unit, and reports the skipped bytes as
a gap. Members are decompressed as streams, so they can be any size.
"""

import base64
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_UNIT_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_HEADER_FIELD = re.compile(r"^([!-9;-~]+):[ \t]*(.*?)[ \t]*\r$", re.MULTILINE)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 14
_TOO_LARGE = "unit too large"


class WarcRecord(NamedTuple):
    """A validated WARC record. Header field names are lowercased."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw body if the block is an HTTP message, otherwise the entire block."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


class ByteSpan(NamedTuple):
    """A byte range: either a valid unit with its records, or a gap with its first error.

    A member containing an oversized record has both its remaining records and a ``problem``. The
    records of a large member can be iterated only once, and only while the file is open.
    """

    offset: int
    length: int
    records: Iterable[WarcRecord]
    problem: str | None = None


class _CorruptDataError(Exception):
    """Raised when validation fails. The message identifies the failed check."""


class _RecordTooLargeError(_CorruptDataError):
    """Raised for an oversized record. ``block_end`` is the end offset implied by its header."""

    def __init__(self, block_end: int) -> None:
        super().__init__(_TOO_LARGE)
        self.block_end = block_end


class _GzipMemberReader:
    """Streaming reader for one gzip member, whose checksum is verified by zlib.

    Seeking discards all buffered data before the new position.
    """

    def __init__(self, file: BinaryIO, offset: int) -> None:
        self.end = offset
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)
        self._held = bytearray()
        self._inflated = 0
        self._sought = 0
        self._place = 0

    def seek(self, position: int) -> None:
        del self._held[: position - self._sought]
        self._sought = self._place = position

    def read(self, length: int) -> bytes:
        while self._inflated < self._place + length and not self._inflater.eof:
            content = self._inflate()
            self._held += content[max(self._sought - self._inflated, 0) :]
            self._inflated += len(content)
        buffer_offset = self._place - self._sought
        self._place += length
        return bytes(memoryview(self._held)[buffer_offset : buffer_offset + length])

    def _inflate(self) -> bytes:
        compressed = _read(self._file, self.end, _READ_BYTES)
        if not compressed:
            raise _CorruptDataError("truncated gzip member")
        try:
            content = self._inflater.decompress(compressed)
        except zlib.error:
            raise _CorruptDataError("corrupt gzip member") from None
        self.end += len(compressed) - len(self._inflater.unused_data)
        return content


def scan(
    file: BinaryIO,
    max_unit_bytes: int,
    start: int = 0,
    stop: float = math.inf,
    resume: int = 0,
) -> Iterator[ByteSpan]:
    """Yield the spans of a seekable file that begin in ``[start, stop)``, using bounded memory.

    An apparent unit at ``start`` may be embedded in another unit's block. The scan therefore looks
    back by the maximum record size, so it is aligned with unit boundaries on reaching ``start``.
    Gzip members can exceed that lookback, so pass the last :func:`find_long_member_end` result from
    earlier ranges as ``resume``.
    """
    size = file.seek(0, io.SEEK_END)
    offset = last_valid_end = max(start - _max_record_bytes(max_unit_bytes), resume)
    problem = None
    # Scan past the end of the range only for a gap that starts inside it.
    while offset < (
        limit := size if problem and last_valid_end >= start else min(stop, size)
    ):
        try:
            unit = _read_unit(file, offset, max_unit_bytes)
        except _CorruptDataError as exc:
            problem = problem or str(exc)
            offset = _find_next_unit_start(
                file, offset + 1, size if last_valid_end >= start else limit
            )
            continue
        if problem and last_valid_end >= start:
            yield ByteSpan(last_valid_end, offset - last_valid_end, [], problem)
        if start <= offset < stop:
            yield unit
        offset = last_valid_end = offset + unit.length
        problem = None
    if problem and last_valid_end >= start:
        yield ByteSpan(last_valid_end, size - last_valid_end, [], problem)


def find_long_member_end(
    file: BinaryIO, max_unit_bytes: int, start: int, stop: int
) -> int:
    """Return the end offset of the range's last member longer than the scan lookback, or 0."""
    lookback_bytes = _max_record_bytes(max_unit_bytes)
    spans = scan(file, max_unit_bytes, start, stop)
    long_members = (
        span for span in spans if span.records and span.length > lookback_bytes
    )
    return max((span.offset + span.length for span in long_members), default=0)


def _max_record_bytes(max_unit_bytes: int) -> int:
    """Return the maximum number of bytes a valid record can occupy in a file."""
    return _MAX_HEADER_BYTES + max_unit_bytes + len(BLANK_LINE)


def _read(file: BinaryIO | _GzipMemberReader, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def _find_next_unit_start(file: BinaryIO, offset: int, limit: int) -> int:
    for start in range(offset, limit, _READ_BYTES):
        if match := _UNIT_START.search(
            _read(file, start, _READ_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return start + match.start()
    return limit


def _read_unit(file: BinaryIO, offset: int, max_bytes: int) -> ByteSpan:
    if _read(file, offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        record, end = _read_record(file, offset, max_bytes)
        return ByteSpan(offset, end - offset, [record])
    member = _GzipMemberReader(file, offset)
    records = []
    problem = None
    for record, decompressed_bytes in _read_member_records(member, max_bytes):
        if record is None:
            problem = _TOO_LARGE
        elif decompressed_bytes <= max_bytes:
            records.append(record)
        else:
            records = None
    if records is None:
        # The checksum is in the trailer, so a member too large to buffer is validated, then reread.
        second_pass = _read_member_records(_GzipMemberReader(file, offset), max_bytes)
        records = (record for record, _ in second_pass if record)
    return ByteSpan(offset, member.end - offset, records, problem)


def _read_member_records(
    member: _GzipMemberReader, max_bytes: int
) -> Iterator[tuple[WarcRecord | None, int]]:
    """Yield each record (None if oversized) with its end offset in the decompressed stream."""
    position = 0
    while _read(member, position, 1):
        try:
            record, position = _read_record(member, position, max_bytes)
        except _RecordTooLargeError as exc:
            if _read(member, exc.block_end, len(BLANK_LINE)) != BLANK_LINE:
                raise
            record, position = None, exc.block_end + len(BLANK_LINE)
        yield record, position


def _read_record(
    file: BinaryIO | _GzipMemberReader, offset: int, max_bytes: int
) -> tuple[WarcRecord, int]:
    fields, block_start = _read_header(file, offset)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("unreadable content length")
    length = int(fields["content-length"])
    if length > max_bytes:
        raise _RecordTooLargeError(block_start + length)
    block = _read(file, block_start, length)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptDataError("block does not end at its content length")
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptDataError("wrong block digest")
    return WarcRecord(fields, block), block_start + length + len(BLANK_LINE)


def _read_header(
    file: BinaryIO | _GzipMemberReader, offset: int
) -> tuple[dict[str, str], int]:
    buffer = _read(file, offset, _READ_BYTES)
    if not (version := _VERSION_LINE.match(buffer)):
        raise _CorruptDataError("no version line")
    if BLANK_LINE not in buffer:
        buffer = _read(file, offset, _MAX_HEADER_BYTES)
    if (end := buffer.find(BLANK_LINE)) < 0:
        raise _CorruptDataError("header does not end")
    lines = (
        _HEADER_CONTINUATION.sub(
            " ", buffer[version.end() : end].decode(errors="replace")
        )
        + "\r\n"
    )
    pairs = _HEADER_FIELD.findall(lines)
    fields = {name.lower(): value for name, value in pairs}
    # A truncated header runs into the next one, which shows up as a duplicate field.
    required = [name for name, _ in pairs if name.lower() in _REQUIRED_FIELDS]
    is_complete = _REQUIRED_FIELDS <= fields.keys() and len(required) == len(
        _REQUIRED_FIELDS
    )
    if len(pairs) != lines.count("\n") or not is_complete:
        raise _CorruptDataError("malformed header")
    return fields, offset + end + len(BLANK_LINE)


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Verify a base32 or hex digest. Missing digests and unsupported algorithms always pass."""
    algorithm, _, value = expected_digest.lower().rstrip("=").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
