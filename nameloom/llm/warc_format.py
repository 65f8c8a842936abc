"""Low-level WARC (ISO 28500) I/O: encoding records, and streaming them with lazily read payloads."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import cached_property
from typing import BinaryIO

from nameloom.functions.python import register_pickle_by_value

register_pickle_by_value(__name__)

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the "sl" extra field, which stores the member's compressed and uncompressed lengths.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_HEADER_BYTES = len(_MEMBER_START) + len(_SKIP_FIELD) + 8
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})(;[^\r\n]*)?\r\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_READ_BYTES = 1 << 14
_SCAN_BYTES = 1 << 20
# A candidate record boundary in the middle of a file is accepted if valid records follow it for this many bytes.
_TRIAL_BYTES = 1 << 22


class CorruptArchiveError(ValueError):
    """A WARC file is truncated or contains data that is not a valid record."""


class NestedArchiveError(ValueError):
    """A split boundary falls inside a payload that is itself a large WARC archive."""


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize one record, as a separate gzip member if ``compression_level`` is given.

    Control characters in header values are percent-encoded to prevent header injection.
    """
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (
        _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", f"{name}: {value}")
        for name, value in fields.items()
    )
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines, "", ""]).encode(), block, b"\r\n\r\n"]
    )
    if compression_level is None:
        return record
    compressed = zlib.compress(record, compression_level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _MEMBER_START
        + _SKIP_FIELD
        + struct.pack("<II", _HEADER_BYTES + len(compressed), len(record))
        + compressed
    )


class Record:
    """A record with parsed headers. Its block is read lazily and must be accessed before reading the next record."""

    def __init__(
        self, offset: int, headers: dict[str, str], stream: _DecompressingStream
    ):
        self.offset = offset
        self.headers = headers
        self._stream = stream
        if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
            raise CorruptArchiveError(
                f"the record at offset {offset} has no valid Content-Length"
            )
        self.content_length = self._unread = int(headers["content-length"])

    @cached_property
    def http_head(self) -> tuple[str, dict[str, str]]:
        """The start line and headers of the HTTP message in the block; empty if there is none."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return "", {}
        raw_headers = self._stream.read_head(self._unread)
        self._unread -= len(raw_headers)
        return _parse_headers(raw_headers)

    @cached_property
    def payload(self) -> bytes:
        """The block without its HTTP headers and chunked transfer encoding. Content-Encoding is not decoded."""
        is_chunked = "chunked" in self.http_head[1].get("transfer-encoding", "").lower()
        body, self._unread = self._stream.read(self._unread), 0
        return _decode_chunked_body(body) if is_chunked else body

    def skip_rest(self) -> None:
        """Skip the unread remainder of the block."""
        self._stream.skip(self._unread)
        self._unread = 0


def read_records(
    file: BinaryIO, start: int = 0, strict: bool = False
) -> Iterator[Record]:
    """Yield records from offset ``start`` of a seekable file that is uncompressed, or gzipped per record or as a whole.

    If ``strict``, more than the standard two line endings after a record are treated as corruption.
    """
    stream = _DecompressingStream(file, start, strict)
    while (offset := stream.next_record()) is not None:
        version, headers = _parse_headers(stream.read_head())
        if not version.startswith("WARC/"):
            raise CorruptArchiveError(f"there is no record at offset {offset}")
        record = Record(offset, headers, stream)
        yield record
        record.skip_rest()


def read_range(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records in one byte-range split of a file. Across all splits, each record is yielded exactly once.

    A split's first record is located heuristically, since a payload may contain data that looks like a record.
    Each split therefore also locates the next split's first record and fails unless its own records lead exactly
    to that offset. The first split starts at a known boundary, which validates all the others by induction.
    A file gzipped as a whole is read entirely by its first split.
    """
    first_offset = _find_record_start(file, start, end) if start else 0
    if first_offset is None:
        return
    next_split_offset = _find_record_start(file, end, file.seek(0, io.SEEK_END))
    for record in read_records(file, first_offset):
        if record.offset == next_split_offset:
            return
        if next_split_offset is not None and record.offset > next_split_offset:
            break
        yield record
    if next_split_offset is not None:
        raise NestedArchiveError(
            f"offset {next_split_offset} lies in an archive within a payload; read the file with split=false"
        )


def _find_record_start(file: BinaryIO, start: int, end: int) -> int | None:
    """Return the first offset in the range from which valid records continue for ``_TRIAL_BYTES`` or until EOF."""
    visited_offsets = set()
    for offset in _find_marker_offsets(
        file, _GZIP_MAGIC + b"\x08" if _is_gzipped(file) else b"WARC/", start, end
    ):
        # Starting from a record visited during a failed attempt would hit the same error.
        if offset in visited_offsets:
            continue
        with suppress(CorruptArchiveError):
            for record in read_records(file, offset, strict=True):
                visited_offsets.add(record.offset)
                if record.offset >= offset + _TRIAL_BYTES:
                    break
            # An empty gzip member parses without error, but no record starts in it.
            if offset in visited_offsets:
                return offset
    return None


def _find_marker_offsets(
    file: BinaryIO, marker: bytes, start: int, end: int
) -> Iterator[int]:
    for position in range(start, end, _SCAN_BYTES):
        file.seek(position)
        content = file.read(min(_SCAN_BYTES, end - position) + len(marker) - 1)
        yield from (
            position + match.start()
            for match in re.finditer(re.escape(marker), content)
        )


def _is_gzipped(file: BinaryIO) -> bool:
    file.seek(0)
    return file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC


class _DecompressingStream:
    """A buffered reader over a plain or gzipped file that decompresses on demand."""

    def __init__(self, file: BinaryIO, start: int, strict: bool):
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self._strict = strict
        self._zipped = _is_gzipped(file)
        self._fetch: Callable[[int], bytes] = (
            self._inflate if self._zipped else file.read
        )
        file.seek(start)
        self._ready = b""
        self._member = None
        self._member_start = 0
        # The gzip member's end offset and remaining uncompressed bytes, if its header has the "sl" field.
        self._member_end = self._member_left = 0

    def next_record(self) -> int | None:
        """Skip line endings and return the file offset of the next record or its gzip member, or None at EOF."""
        skipped_bytes = 0
        while not (remaining := self._ready.lstrip(b"\r\n")):
            skipped_bytes, self._ready = skipped_bytes + len(self._ready), self._fetch(
                1024
            )
            if not self._ready:
                break
        if self._strict and skipped_bytes + len(self._ready) - len(remaining) > len(
            b"\r\n\r\n"
        ):
            raise CorruptArchiveError(
                f"there are stray line ends before offset {self._file.tell()}"
            )
        self._ready = remaining
        if not remaining:
            return None
        if not b"WARC/".startswith(remaining[:5]):
            raise CorruptArchiveError(
                f"there is no record before offset {self._file.tell()}"
            )
        return (
            self._member_start if self._zipped else self._file.tell() - len(remaining)
        )

    def read_head(self, limit: int = 1 << 62) -> bytes:
        """Read up to and including the next blank line, or ``limit`` bytes if none is found within that limit."""
        while (
            not (blank_line := _BLANK_LINE.search(self._ready, 0, limit))
            and len(self._ready) < limit
        ):
            self._ready += self._require(max(len(self._ready), 1024))
        return self.read(blank_line.end() if blank_line else limit)

    def read(self, size: int) -> bytes:
        chunks, self._ready = [self._ready[:size]], self._ready[size:]
        while size := size - len(chunks[-1]):
            chunks.append(self._require(min(size, 1 << 20)))
        return b"".join(chunks)

    def skip(self, size: int) -> None:
        """Skip ``size`` bytes, seeking instead of reading when the target offset is known."""
        size, self._ready = max(size - len(self._ready), 0), self._ready[size:]
        if size and not self._zipped:
            self._seek(self._file.tell() + size)
        elif (
            size
            and self._member_end
            and 0 <= self._member_left - size <= len(b"\r\n\r\n")
        ):
            self._seek(self._member_end)
            self._member = None
        else:
            while size:
                size -= len(self._require(min(size, 1 << 20)))

    def _seek(self, offset: int) -> None:
        if offset > self._size:
            raise CorruptArchiveError("the file ends inside a record")
        self._file.seek(offset)

    def _require(self, size: int) -> bytes:
        if not (content := self._fetch(size)):
            raise CorruptArchiveError("the file ends inside a record")
        return content

    def _inflate(self, size: int) -> bytes:
        """Decompress up to ``size`` bytes from a single gzip member. The result is empty only at EOF."""
        content = b""
        while not content:
            compressed = (
                self._member and self._member.unconsumed_tail
            ) or self._file.read(_READ_BYTES)
            if not self._member:
                if not compressed:
                    return b""
                self._open_member(compressed)
            try:
                content = self._member.decompress(compressed, size)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the gzip member at offset {self._member_start} is corrupt"
                ) from error
            self._member_left -= len(content)
            if self._member.eof:
                self._file.seek(-len(self._member.unused_data), io.SEEK_CUR)
                self._member = None
            elif not content and not compressed:
                raise CorruptArchiveError("the file ends inside a gzip member")
        return content

    def _open_member(self, start: bytes) -> None:
        self._member, self._member_start = zlib.decompressobj(
            wbits=31
        ), self._file.tell() - len(start)
        self._member_end = 0
        if (
            len(start) >= _HEADER_BYTES
            and start[3] == 4
            and start.startswith(_SKIP_FIELD, len(_MEMBER_START))
        ):
            member_length, self._member_left = struct.unpack_from(
                "<II", start, _HEADER_BYTES - 8
            )
            self._member_end = (
                self._member_start + member_length
                if member_length > _HEADER_BYTES
                else 0
            )


def _parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and the fields keyed by lowercase name. Repeated fields are joined with commas."""
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line.strip(), fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if unframed, as crawlers often keep only the header."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_line.end() : size_line.end() + size])
        position = size_line.end() + size + 2
    return body
