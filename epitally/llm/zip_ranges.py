"""Locate the byte ranges of ZIP archive members without reading their contents.

Record layouts follow the public ZIP specification (APPNOTE 6.3). Files are opened inside tasks
with PyArrow, which supports local and mounted file systems, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

STORED, DEFLATED = 0, 8

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_BUFFER_BYTES = 1 << 20
_URI_PATTERN = re.compile(r"(?:([a-z][a-z0-9+.-]*):(//[^/]*)?)?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class CorruptDataError(ValueError):
    """Raised when data does not match its expected format. The message is a short error code."""


class ZipMember(NamedTuple):
    """A ZIP archive member and the byte range of its (possibly compressed) data."""

    name: str
    method: int
    start: int
    size: int


class _RecordLayout(NamedTuple):
    """A ZIP record's signature and the struct format of the fields this module needs."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes) -> tuple[int, ...]:
        if len(data) < self.size or not data.startswith(self.signature):
            raise CorruptDataError("damaged_directory")
        return struct.unpack_from(self.layout, data)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(
            file.read_at(self.size, offset) if offset < file.size() else b""
        )


_END_RECORD = _RecordLayout(b"PK\x05\x06", "<4xH4xH2LH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END_RECORD = _RecordLayout(b"PK\x06\x06", "<16xL12x3Q")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8x2H8x2L3H8xL")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26x2H")


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and a path within it."""
    scheme, authority, path = _URI_PATTERN.fullmatch(location).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority}{quote(path)}"
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_file_system(location)
    return file_system.open_input_file(path)


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Stream the central directory and yield its members in order."""
    num_entries, directory_size, directory_offset = _find_central_directory(file)
    directory = open_range(file, directory_offset, directory_size)
    for _ in range(num_entries):
        entry = _DIRECTORY_ENTRY.unpack(directory.read(_DIRECTORY_ENTRY.size))
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            *field_sizes,
            header_offset,
        ) = entry
        raw_name, extra, _ = (directory.read(field_size) for field_size in field_sizes)
        if flags & _ENCRYPTED:
            raise CorruptDataError("encrypted_member")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        # The local header repeats the name, but its extra fields may differ from the directory's.
        data_offset = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, header_offset))
        )
        if data_offset + compressed_size > directory_offset:
            raise CorruptDataError("damaged_directory")
        name = raw_name.decode("utf-8" if flags & _UTF8_NAME else "cp437", "replace")
        yield ZipMember(name, method, data_offset, compressed_size)


def open_range(
    file: pa.NativeFile, start: int, size: int, method: int = STORED
) -> BinaryIO:
    """Open a stored or deflated byte range as a stream of uncompressed data."""
    if method not in (STORED, DEFLATED):
        raise CorruptDataError("unknown_compression")
    stream = io.BufferedReader(file.get_stream(start, size), _BUFFER_BYTES)
    return (
        stream
        if method == STORED
        else io.BufferedReader(_DeflateReader(stream), _BUFFER_BYTES)
    )


class _DeflateReader(io.RawIOBase):
    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                io.DEFAULT_BUFFER_SIZE
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self._inflater.eof):
                raise EOFError("The deflated member ends early")
        buffer[: len(data)] = data
        return len(data)


def _find_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    end_offset = _find_end_record(file)
    disk_number, *directory_info, _ = _END_RECORD.read(file, end_offset)
    locator_offset = end_offset - _ZIP64_LOCATOR.size
    if (
        locator_offset >= 0
        and file.read_at(4, locator_offset) == _ZIP64_LOCATOR.signature
    ):
        (zip64_offset,) = _ZIP64_LOCATOR.read(file, locator_offset)
        disk_number, *directory_info = _ZIP64_END_RECORD.read(file, zip64_offset)
    if disk_number:
        raise CorruptDataError("several_volumes")
    if sum(directory_info[1:]) > end_offset:
        raise CorruptDataError("damaged_directory")
    return directory_info


def _find_end_record(file: pa.NativeFile) -> int:
    """Return the offset of the end-of-central-directory record, whose comment must end at EOF."""
    tail_offset = max(file.size() - _END_RECORD.size - _MAX_COMMENT_BYTES, 0)
    tail = file.read_at(file.size() - tail_offset, tail_offset)
    pos = len(tail)
    while (pos := tail.rfind(_END_RECORD.signature, 0, pos)) >= 0:
        comment_size = len(tail) - pos - _END_RECORD.size
        if comment_size >= 0 and _END_RECORD.unpack(tail[pos:])[-1] == comment_size:
            return tail_offset + pos
    raise CorruptDataError("not_a_zip_file")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    payload = b""
    while len(extra) >= 4 and not payload:
        tag, size = struct.unpack_from("<2H", extra)
        payload, extra = extra[4 : 4 + size] if tag == _ZIP64_EXTRA_ID else b"", extra[
            4 + size :
        ]
    if len(payload) < 8 * values.count(_ZIP64_SENTINEL):
        raise CorruptDataError("damaged_directory")
    zip64_values = (
        int.from_bytes(payload[i : i + 8], "little") for i in range(0, len(payload), 8)
    )
    return [
        next(zip64_values) if value == _ZIP64_SENTINEL else value for value in values
    ]
