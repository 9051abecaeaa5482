"""Read and write WARC 1.1 records (ISO 28500). Headers are parsed first so content blocks can be skipped."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

# A gzip header with the extra field `sl`, which holds the member's compressed and uncompressed sizes.
# It lets a reader skip a record without decompressing it; other readers ignore it.
_MEMBER_HEADER_FORMAT = "<4s6s6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_NO_TIME_OR_SYSTEM = b"\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 16
_MAX_LINE_BYTES = 1 << 24
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


class Record(NamedTuple):
    """A WARC record. `offset` is the byte offset of the record or its gzip member. Keys in `fields` are lowercase."""

    offset: int
    fields: dict[str, str]
    block: bytes | None


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding control characters in the header."""
    fields = {**fields, "Content-Length": str(len(block))}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(
        _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), _RECORD_END, block, _RECORD_END])


def gzip_member(record: bytes, level: int = 3) -> bytes:
    compressed = zlib.compress(record, level, wbits=-15)
    member_size = _MEMBER_HEADER_BYTES + len(compressed) + 8
    header = struct.pack(
        _MEMBER_HEADER_FORMAT,
        _GZIP_WITH_EXTRA,
        _NO_TIME_OR_SYSTEM,
        _SKIP_FIELD,
        member_size,
        len(record),
    )
    return header + compressed + struct.pack("<II", zlib.crc32(record), len(record))


def read_records(
    source: BinaryIO, needs_block: Callable[[Record], bool]
) -> Iterator[Record]:
    """Yield records from a seekable plain or gzipped file, loading a block only when `needs_block` returns true.

    Raises `ValueError` if the file is corrupt or truncated, unless the corruption is inside a skipped block.
    """
    file_size = source.seek(0, io.SEEK_END)
    offset = source.seek(0)
    while offset < file_size:
        header = source.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
        source.seek(offset)
        magic, _, extra, member_size, _ = struct.unpack(_MEMBER_HEADER_FORMAT, header)
        if not magic.startswith(b"\x1f\x8b"):
            if record := _read_record(
                source,
                offset,
                needs_block,
                lambda length: source.seek(length, io.SEEK_CUR),
            ):
                yield record
        elif (magic, extra) == (_GZIP_WITH_EXTRA, _SKIP_FIELD) and member_size:
            member = io.BufferedReader(_GzipMemberReader(source), 1024)
            if record := _read_record(member, offset, needs_block, lambda _: None):
                if record.block is not None:
                    member.read()
                yield record
            source.seek(offset + member_size)
        else:
            member = io.BufferedReader(_GzipMemberReader(source))
            while record := _read_record(
                member,
                offset,
                needs_block,
                lambda length: _discard_bytes(member, length),
            ):
                yield record
        offset = source.tell()
    if offset > file_size:
        raise ValueError("the last record is cut off")


def _read_record(
    stream: BinaryIO,
    offset: int,
    needs_block: Callable,
    skip_bytes: Callable[[int], object],
) -> Record | None:
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record at byte {offset}")
    record = Record(offset, _read_fields(stream), None)
    if not record.fields.get("content-length", "").isdecimal():
        raise ValueError(f"the record at byte {offset} has no length")
    length = int(record.fields["content-length"])
    if not needs_block(record):
        skip_bytes(length + len(_RECORD_END))
        return record
    block = stream.read(length)
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise ValueError(f"the record at byte {offset} does not end where it says")
    return record._replace(block=block)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line, unfolding continuation lines and comma-joining repeated fields."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _discard_bytes(stream: BinaryIO, length: int) -> None:
    while length:
        if not (chunk := stream.read(min(length, _CHUNK_BYTES))):
            raise ValueError("a record is cut off")
        length -= len(chunk)


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress a single gzip member. At EOF, the source is positioned immediately after the member."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._state = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._state.eof:
            compressed = self._state.unconsumed_tail or self._source.read(
                min(len(buffer), _CHUNK_BYTES)
            )
            try:
                data = self._state.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise ValueError("a gzip member is damaged") from error
            if self._state.eof:
                self._source.seek(-len(self._state.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("a gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)
