"""Locate and parse WARC records in a byte stream, either uncompressed or gzipped per record."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_PLAIN_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d\d?\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_RECORD_TERMINATOR = b"\r\n\r\n"
_INFLATE_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, optional HTTP headers and payload."""

    fields: dict[str, str]
    http_head: bytes | None
    payload: bytes


class WarcFile:
    """A random-access reader for an open WARC file of ``length`` bytes."""

    def __init__(self, stream: BinaryIO, length: int, compressed: bool):
        self._stream = stream
        self._length = length
        self._compressed = compressed

    def candidates(self, start: int, stop: int) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, successor)`` for each candidate record starting in ``[start, stop)``.

        ``successor`` is the offset at which the next record would begin. Payloads can contain
        arbitrary bytes, including whole records, so candidates must be verified by following the
        successor chain from the start of the file.
        """
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        self._stream.seek(start)
        for match in re.finditer(
            magic, self._stream.read(stop - start + len(magic) - 1)
        ):
            self._stream.seek(start + match.start())
            if (
                successor := self._successor()
            ) is not None and successor <= self._length:
                yield start + match.start(), successor

    def records_at(self, offset: int) -> Iterator[WarcRecord]:
        """Yield the record at a verified offset, or every record in the gzip member there."""
        self._stream.seek(offset)
        if not self._compressed:
            yield _read_record(self._stream)
            return
        member = io.BytesIO(content := self._inflate())
        while member.tell() < len(content):
            yield _read_record(member)

    def _successor(self) -> int | None:
        if self._compressed:
            return (
                self._stream.tell()
                if _read_header_fields(io.BytesIO(self._inflate()))
                else None
            )
        fields = _read_header_fields(self._stream)
        return (
            self._stream.tell()
            + int(fields["content-length"])
            + len(_RECORD_TERMINATOR)
            if fields
            else None
        )

    def _inflate(self) -> bytes:
        """Decompress the current gzip member and seek to its end; return empty bytes if invalid."""
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        try:
            while not decompressor.eof and (chunk := self._stream.read(_INFLATE_BYTES)):
                parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return b""
        self._stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
        return b"".join(parts) if decompressor.eof else b""


def _read_header_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Parse a WARC header; return None if it is malformed or lacks a valid Content-Length."""
    if not _VERSION_PATTERN.fullmatch(stream.readline(16)):
        return None
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            fields[name := name.lower()] = value.strip(" \t\r\n")
        else:
            return None
    return (
        fields
        if _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
        else None
    )


def _read_record(stream: BinaryIO) -> WarcRecord:
    fields = _read_header_fields(stream)
    block = stream.read(int(fields["content-length"])) if fields else b""
    if not fields or stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        raise ValueError("a WARC record does not end where its header says")
    if not fields.get("content-type", "").startswith("application/http"):
        return WarcRecord(fields, None, block)
    http_head, _, payload = block.partition(_RECORD_TERMINATOR)
    return WarcRecord(fields, http_head, payload)
