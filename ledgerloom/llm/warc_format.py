"""Encode and decode WARC 1.1 records as gzip members, and locate record boundaries from an arbitrary offset."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_READ_BYTES = 2**14
# Deflate stores at most this many uncompressed bytes before inserting another block header.
_MAX_STORED_BLOCK_BYTES = 2**16


class CorruptArchiveError(ValueError):
    """Raised when the input is not a valid gzip member containing exactly one WARC record."""


class WarcRecord(NamedTuple):
    """A WARC record and the byte range of its gzip member. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode one record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        compresslevel=6,
        mtime=0,
    )


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[WarcRecord]:
    """Yield the records whose gzip member starts in ``[start, stop)``. The last may end well past ``stop``.

    Each range also validates the record boundary where the next range begins, so corruption raises an error in at
    least one range instead of silently dropping records.
    """
    candidates = (
        offset
        for offset in _find_magic_offsets(file, start, stop)
        if _is_record_boundary(file, file_size, offset)
    )
    offset = next(candidates, None) if start else 0
    if offset is None:
        return
    while offset < min(stop, file_size):
        record = _read_record(file, offset)
        yield record
        offset = record.end
    _validate_member_chain(file, file_size, offset)


def _find_magic_offsets(file: BinaryIO, start: int, stop: int) -> Iterator[int]:
    for chunk_start in range(start, stop, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start()
            for match in re.finditer(re.escape(_GZIP_MAGIC), chunk)
        )


def _is_record_boundary(file: BinaryIO, file_size: int, offset: int) -> bool:
    try:
        _validate_member_chain(file, file_size, offset)
    except CorruptArchiveError:
        return False
    return True


def _validate_member_chain(file: BinaryIO, file_size: int, offset: int) -> None:
    """Decode consecutive members until EOF or until they span the maximum stored block size.

    One valid member can be a false positive, since a crawled archive may be embedded uncompressed in a record.
    Embedded members cannot chain this far because the enclosing member's block headers interrupt them.
    """
    lookahead_end = min(file_size, offset + _MAX_STORED_BLOCK_BYTES)
    while offset < lookahead_end:
        offset = _read_record(file, offset).end


def _read_record(file: BinaryIO, offset: int) -> WarcRecord:
    content, end = _inflate_member(file, offset)
    header_bytes, _, body = content.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines[1:])
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    block = body.removesuffix(_BLANK_LINE)
    content_length = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not content_length.isdecimal()
        or int(content_length) != len(block)
    ):
        raise CorruptArchiveError(
            f"the member at byte {offset} is not exactly one WARC record"
        )
    return WarcRecord(offset, end, headers, block)


def _inflate_member(file: BinaryIO, offset: int) -> tuple[bytes, int]:
    """Decompress a member and return its content and end offset. Fail fast if the WARC prefix is missing."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"no intact gzip member at byte {offset}"
            ) from error
        if not compressed or not _VERSION_PREFIX.startswith(
            content[: len(_VERSION_PREFIX)]
        ):
            raise CorruptArchiveError(f"no complete WARC record at byte {offset}")
    return bytes(content), file.tell() - len(decompressor.unused_data)
