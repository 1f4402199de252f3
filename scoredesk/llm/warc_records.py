"""Encode WARC records as gzip members and read them from a byte range of an archive."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_READ_BYTES, _STEP_BYTES = 2**20, 2**13
# Maximum size of a stored (uncompressed) DEFLATE block. An archive nested in a record's payload
# can therefore appear verbatim only as consecutive members spanning fewer bytes than this.
_MAX_STORED_BLOCK_BYTES = 65_535


@dataclass(frozen=True)
class WarcMember:
    """A WARC record, with lowercase header names, and its byte range in the file."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw HTTP message body, or the whole content block for non-HTTP records."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a single gzip member. Header values must not contain line breaks."""
    fields = (f"{name}: {value}" for name, value in headers.items())
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, compresslevel=6, mtime=0
    )


class ArchiveReader:
    """Random-access reader for one archive's members. Memory use scales with the largest record."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._window, self._window_start = b"", 0

    def members(self, start: int, end: int, strict: bool) -> Iterator[WarcMember]:
        """Iterate over the records that start in ``[start, end)``, reading each in full.

        If ``strict`` is set, corrupt data raises an error in the split that owns the preceding
        record. Otherwise reading resumes at the next valid member.
        """
        if strict and start == 0 < self._size and not self._decode(0):
            raise ValueError(f"{self._name} does not start with a gzipped WARC record")
        candidates = self._walk(self._safe_start(start, end), end, strict)
        return (member for member in candidates if member.offset >= start)

    def _safe_start(self, start: int, end: int) -> int:
        """Return a start offset that avoids matching members nested in another record's payload."""
        member = first = self._search(start, end)
        if first is None:
            return end
        while member:
            if (
                member.end == self._size
                or member.end - first.offset > _MAX_STORED_BLOCK_BYTES
            ):
                return first.offset
            member = self._decode(member.end)
        # A short sequence is either nested or followed by corruption. Rescan from 0 to tell which.
        return 0

    def _walk(self, start: int, end: int, strict: bool) -> Iterator[WarcMember]:
        member = self._search(start, end)
        while member and member.offset < end:
            yield member
            next_member = self._decode(member.end)
            if strict and not next_member and member.end < self._size:
                raise ValueError(f"{self._name} is damaged at byte {member.end}")
            member = next_member or self._search(member.end, end)

    def _search(self, start: int, end: int) -> WarcMember | None:
        """Return the first valid member that starts in ``[start, end)``, or None."""
        candidates = takewhile(end.__gt__, self._magic_offsets(start, end))
        return next(filter(None, map(self._decode, candidates)), None)

    def _magic_offsets(self, start: int, end: int) -> Iterator[int]:
        for base in range(start, min(end, self._size), _STEP_BYTES):
            chunk = self._read(base, _STEP_BYTES + len(_GZIP_MAGIC) - 1)
            yield from (
                base + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def _decode(self, offset: int) -> WarcMember | None:
        """Decode the member at ``offset``; return None on a bad gzip header, checksum or WARC header."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, _STEP_BYTES)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
        header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
        lines = _HEADER_CONTINUATION.sub(
            " ", header_bytes.decode(errors="replace")
        ).split("\r\n")[1:]
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        if not length.isdecimal() or int(length) > len(body):
            return None
        return WarcMember(
            offset,
            position - len(decompressor.unused_data),
            headers,
            body[: int(length)],
        )

    def _read(self, offset: int, n_bytes: int) -> bytes:
        n_bytes = max(min(n_bytes, self._size - offset), 0)
        window_offset = offset - self._window_start
        if n_bytes and not 0 <= window_offset <= len(self._window) - n_bytes:
            self._window = self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
            self._window_start, window_offset = offset, 0
        return self._window[window_offset : window_offset + n_bytes]
