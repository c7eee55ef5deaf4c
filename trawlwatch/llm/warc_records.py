"""Serialize and parse WARC 1.1 records, and locate them from any offset in a compressed archive.

An archive is a sequence of gzip members, each containing one record.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FRAMING = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
# Deflate stores incompressible data verbatim, in blocks of at most this many bytes.
LONGEST_STORED_BLOCK = 65_535
_VERSION_LINE = re.compile(rb"WARC/\d\.\d")
_VERSION_BYTES = len(b"WARC/1.1")
_READ_BYTES = 2**22
_STEP_BYTES = 2**13


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Build a WARC or HTTP header with its terminating blank line, omitting ``None`` fields."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields, keyed by lowercase name, and body."""
    header, _, body = message.partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def build_compressed_record(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    header = build_header_block("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(header + block + BLANK_LINE, level, GZIP_FRAMING)


@dataclass(frozen=True)
class ArchiveMember:
    """A parsed record and the expected start offset of the next one."""

    fields: dict[str, str]
    block: bytes
    end: int


class ArchiveReader:
    """Random-access archive reader with a read buffer of a few megabytes."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.buffer, self.buffer_start = b"", 0

    def members(
        self, start: int, end: int
    ) -> Iterator[tuple[int, ArchiveMember | None]]:
        """Yield ``(offset, member)`` for members starting in a byte range, ``None`` if corrupt.

        Contiguous ranges covering the file yield each member exactly once, regardless of the split
        points. To guarantee this, members just before a corrupt region, where no range can start
        reading, belong to the range that reaches them.
        """
        offset = self._first_anchor(start, end) if start else 0
        while offset is not None and offset < self.size:
            if offset >= end and self._is_anchor(offset):
                return
            member = self._member_at(offset)
            yield offset, member
            offset = member.end if member else self._first_anchor(offset + 1, end)

    def _first_anchor(self, start: int, end: int) -> int | None:
        for offset in range(start, end, _STEP_BYTES):
            window = self._read(
                offset, min(_STEP_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            for match in re.finditer(GZIP_MAGIC, window):
                if self._is_anchor(offset + match.start()):
                    return offset + match.start()
        return None

    def _is_anchor(self, start: int) -> bool:
        """Return whether ``start`` is a sync point where reading can safely begin.

        One valid member is not enough, because a payload can be a nested archive that gzip stores
        verbatim. Such a copy is interrupted after one stored block, so a longer run of valid
        members must belong to the outer archive.
        """
        offset = start
        while offset < self.size and offset - start <= LONGEST_STORED_BLOCK:
            member = self._member_at(offset)
            if member is None:
                return False
            offset = member.end
        return True

    def _member_at(self, offset: int) -> ArchiveMember | None:
        """Return the member at ``offset``, or ``None`` on a bad WARC header, length or checksum."""
        decompressor = zlib.decompressobj(GZIP_FRAMING)
        record = bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, _STEP_BYTES)
            offset += len(chunk)
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or (
                len(record) >= _VERSION_BYTES and not _VERSION_LINE.match(record)
            ):
                return None
        fields, body = split_header(bytes(record))
        length = fields.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != BLANK_LINE:
            return None
        return ArchiveMember(
            fields, body[: int(length)], offset - len(decompressor.unused_data)
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self.size - offset)
        if (
            not self.buffer_start
            <= offset
            <= self.buffer_start + len(self.buffer) - size
        ):
            self.buffer, self.buffer_start = (
                self.file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self.buffer[
            offset - self.buffer_start : offset - self.buffer_start + size
        ]
