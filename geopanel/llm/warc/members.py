"""Locate and decode the gzip members of an archive, starting at any byte offset."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from geopanel.llm.warc.files import GZIP_WINDOW_BITS

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_MAX_HEADER_BYTES = 16 << 20
# Maximum size of a DEFLATE stored block, which holds incompressible data verbatim.
_MAX_STORED_BLOCK = 65_535
_READ_AHEAD_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A WARC record and its byte range in the archive. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


class Archive:
    """An open archive, read through a bounded buffer."""

    def __init__(self, name: str, file: pa.NativeFile) -> None:
        self._name = name
        self._file = file
        self._size = file.size()
        self._window_start, self._window = 0, b""

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that begin in ``[start, stop)``, even if they extend past ``stop``."""
        offset = self._first_record(start, stop) if start else 0
        if offset is None:
            return
        while offset < min(stop, self._size):
            record = self._decode(offset)
            if record is None:
                raise ValueError(
                    f"{self._name} has no whole WARC record at byte {offset}"
                )
            yield record
            offset = record.end
        # Readers of later splits skip data they cannot validate, so detect corruption here.
        if not self._starts_chain(offset):
            raise ValueError(
                f"{self._name} has no whole WARC record soon after byte {offset}"
            )

    def _first_record(self, start: int, stop: int) -> int | None:
        while start < min(stop, self._size):
            magic_index = self._chunk(start).find(_GZIP_MAGIC)
            if magic_index < 0:
                start += _CHUNK_BYTES - len(_GZIP_MAGIC) + 1
            elif start + magic_index < stop and self._starts_chain(start + magic_index):
                return start + magic_index
            else:
                start += magic_index + 1
        return None

    def _starts_chain(self, offset: int) -> bool:
        """Check for consecutive valid records from ``offset`` to EOF or past any stored block.

        A single valid record is not enough: a payload may be a nested archive stored verbatim.
        """
        lookahead_end = min(self._size, offset + _MAX_STORED_BLOCK + 1)
        while offset < lookahead_end:
            record = self._decode(offset)
            if record is None:
                return False
            offset = record.end
        return True

    def _decode(self, offset: int) -> Record | None:
        """Decode the gzip member at ``offset``. Return None unless it is one valid record."""
        decompressor = zlib.decompressobj(GZIP_WINDOW_BITS)
        data, position, header = bytearray(), offset, None
        while not decompressor.eof:
            chunk = self._chunk(position)
            position += len(chunk)
            try:
                data += decompressor.decompress(chunk)
                header = header or _parse_header(data)
            except (zlib.error, ValueError):
                return None
            if not chunk or len(data) > (
                header.record_bytes if header else _MAX_HEADER_BYTES
            ):
                return None
        if header is None or len(data) != header.record_bytes:
            return None
        block = bytes(data[header.block_start : -len(_BLANK_LINE)])
        return Record(
            offset, position - len(decompressor.unused_data), header.fields, block
        )

    def _chunk(self, offset: int) -> bytes:
        chunk_size = min(_CHUNK_BYTES, self._size - offset)
        if not 0 <= offset - self._window_start <= len(self._window) - chunk_size:
            length = min(_READ_AHEAD_BYTES, self._size - offset)
            self._window_start, self._window = offset, self._file.read_at(
                length, offset
            )
        buffer_offset = offset - self._window_start
        return self._window[buffer_offset : buffer_offset + chunk_size]


class _RecordHeader(NamedTuple):
    fields: dict[str, str]
    block_start: int
    record_bytes: int


def _parse_header(data: bytearray) -> _RecordHeader | None:
    """Parse the leading WARC header. Return None if incomplete; raise ``ValueError`` if invalid."""
    if not _VERSION.startswith(data[: len(_VERSION)]):
        raise ValueError("not a WARC record")
    end = data.find(_BLANK_LINE)
    if end < 0:
        return None
    lines = _FOLDED_LINE.sub(" ", data[:end].decode(errors="replace")).split("\r\n")
    pairs = (line.split(":", 1) for line in lines[1:])
    fields = {name.lower(): value.strip() for name, value in pairs}
    block_start = end + len(_BLANK_LINE)
    block_bytes = int(fields.get("content-length", ""))
    return _RecordHeader(
        fields, block_start, block_start + block_bytes + len(_BLANK_LINE)
    )
