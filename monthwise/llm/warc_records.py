"""Streaming parser that splits a possibly corrupt WARC file into records."""

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + re.escape(WARC_MAGIC))
CHUNK_BYTES, HEADER_BYTES = 1 << 13, 1 << 16


class Record(NamedTuple):
    """A byte range of a file and the SHA-256 of its raw bytes. Only readable records have an id and a target URI."""

    offset: int
    length: int
    digest: bytes
    readable: bool
    record_id: str | None
    target_uri: str | None


def split_records(
    file: BinaryIO, size: int, start: int = 0, stop: int | None = None
) -> Iterator[Record]:
    """Yield the uncompressed or individually gzipped records that begin in ``[start, stop)``, in order.

    Bytes outside any intact record are yielded as one unreadable range up to the next record, so every byte is
    hashed exactly once and a corrupt record never hides later ones. An unreadable range is emitted with the
    preceding record, or with the start of the file if there is none. Records and ranges may extend past ``stop``.
    """
    stop = size if stop is None else min(stop, size)
    offset, end, fields = _find_next_record(file, start, stop if start else size, size)
    if start == 0 < offset:
        yield _hash_byte_range(file, 0, offset, {})
    while offset < stop:
        yield _hash_byte_range(file, offset, end, fields)
        prev_end = end
        offset, end, fields = _find_next_record(file, prev_end, size, size)
        if prev_end < offset:
            yield _hash_byte_range(file, prev_end, offset, {})


def _find_next_record(
    file: BinaryIO, offset: int, stop: int, size: int
) -> tuple[int, int, dict[str, str]]:
    """Return the next intact record's offset, end and headers, or ``(stop, stop, {})`` if none starts before stop."""
    while offset < stop:
        if parsed := _parse_record(file, offset, size):
            return offset, *parsed
        offset = _find_next_start(file, offset + 1, stop)
    return stop, stop, {}


def _parse_record(
    file: BinaryIO, offset: int, size: int
) -> tuple[int, dict[str, str]] | None:
    """Return the end offset and headers of the record at ``offset``, or None if no intact record starts there."""
    if _read(file, offset, len(GZIP_MAGIC)) == GZIP_MAGIC:
        head, end = _inflate(file, offset)
        fields = _parse_header_fields(head)
        return (end, fields) if fields else None
    head = _read(file, offset, HEADER_BYTES)
    fields = _parse_header_fields(head)
    if not fields:
        return None
    trailer_offset = (
        offset
        + head.index(BLANK_LINE)
        + len(BLANK_LINE)
        + int(fields["content-length"])
    )
    has_trailer = (
        trailer_offset < size
        and _read(file, trailer_offset, len(BLANK_LINE)) == BLANK_LINE
    )
    return (trailer_offset + len(BLANK_LINE), fields) if has_trailer else None


def _inflate(file: BinaryIO, offset: int) -> tuple[bytes, int]:
    """Return the leading decompressed bytes and the end offset of a gzip member.

    The bytes are empty if the member is truncated or fails its checksum.
    """
    decompressor = zlib.decompressobj(wbits=31)
    head = b""
    file.seek(offset)
    try:
        while not decompressor.eof and (chunk := file.read(CHUNK_BYTES)):
            head += decompressor.decompress(chunk)[: HEADER_BYTES - len(head)]
    except zlib.error:
        return b"", offset
    return (
        (head, file.tell() - len(decompressor.unused_data))
        if decompressor.eof
        else (b"", offset)
    )


def _parse_header_fields(head: bytes) -> dict[str, str]:
    """Return header fields by lowercase name, or ``{}`` unless the header is complete with a valid Content-Length."""
    header, terminator, _ = head.partition(BLANK_LINE)
    if not (terminator and header.startswith(WARC_MAGIC)):
        return {}
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    return (
        fields if re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")) else {}
    )


def _find_next_start(file: BinaryIO, offset: int, stop: int) -> int:
    for start in range(offset, stop, CHUNK_BYTES):
        if match := RECORD_START.search(
            _read(file, start, CHUNK_BYTES + len(WARC_MAGIC))
        ):
            return start + match.start()
    return stop


def _hash_byte_range(
    file: BinaryIO, start: int, end: int, fields: dict[str, str]
) -> Record:
    hasher = hashlib.sha256()
    for offset in range(start, end, HEADER_BYTES):
        hasher.update(_read(file, offset, min(HEADER_BYTES, end - offset)))
    identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
    return Record(start, end - start, hasher.digest(), bool(fields), *identifiers)


def _read(file: BinaryIO, offset: int, n_bytes: int) -> bytes:
    file.seek(offset)
    return file.read(n_bytes)
