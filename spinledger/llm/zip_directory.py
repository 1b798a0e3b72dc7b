"""Locate ZIP members from the central directory using only range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa


class CorruptArchiveError(ValueError):
    """Raised when a package, index or record does not conform to its format."""


@dataclass(frozen=True)
class _Layout:
    mark: bytes
    format: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.format)

    def fields(self, data: bytes, offset: int = 0) -> tuple:
        if len(data) < offset + self.size or not data.startswith(self.mark, offset):
            raise CorruptArchiveError(f"a ZIP record {self.mark!r} is missing")
        return struct.unpack_from(self.format, data, offset)


# ZIP record signatures and struct formats. Only the fields this module needs are unpacked.
_EOCD = _Layout(b"PK\x05\x06", "<4xH6xIIH")
_ZIP64_LOCATOR = _Layout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _Layout(b"PK\x06\x06", "<16xI20xQQ")
_CENTRAL_HEADER = _Layout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _Layout(b"PK\x03\x04", "<26xHH")
_STORED, _DEFLATED = 0, 8
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_ZIP64_FIELD, _SEE_ZIP64 = 0x1, 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF

# zlib `wbits` values for raw deflate and gzip streams.
_RAW, GZIP = -15, 31
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    header_offset: int
    stored_bytes: int

    @property
    def is_stored(self) -> bool:
        """Whether the member is uncompressed and therefore supports random access."""
        return self.method == _STORED

    def data_offset(self, file: pa.NativeFile) -> int:
        """Compute the data offset from the local header, whose extra fields may differ from the central directory's."""
        name_length, extra_length = _LOCAL_HEADER.fields(
            read_range(file, self.header_offset, _LOCAL_HEADER.size)
        )
        return self.header_offset + _LOCAL_HEADER.size + name_length + extra_length

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's uncompressed content in chunks of bounded size."""
        if self.method not in (_STORED, _DEFLATED):
            raise CorruptArchiveError(
                f"{self.name} is compressed by the unknown method {self.method}"
            )
        start = self.data_offset(file)
        end = start + self.stored_bytes
        raw_chunks = (
            read_range(file, offset, min(_CHUNK_BYTES, end - offset))
            for offset in range(start, end, _CHUNK_BYTES)
        )
        return raw_chunks if self.is_stored else inflate(raw_chunks, _RAW)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if min(offset, length) < 0 or offset + length > file.size():
        raise CorruptArchiveError("a range lies outside the file")
    return file.read_at(length, offset)


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptArchiveError("compressed data ends too early")


def list_members(file: pa.NativeFile) -> list[Member]:
    """Return the archive's members in central directory order."""
    directory = read_range(file, *_directory_range(file))
    members = []
    pos = 0
    while pos < len(directory):
        (
            flags,
            method,
            stored_bytes,
            size,
            name_length,
            extra_length,
            comment_length,
            offset,
        ) = _CENTRAL_HEADER.fields(directory, pos)
        extra_start = pos + _CENTRAL_HEADER.size + name_length
        name = directory[pos + _CENTRAL_HEADER.size : extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, stored_bytes, offset = _apply_zip64_extra(
            [size, stored_bytes, offset],
            directory[extra_start : extra_start + extra_length],
        )
        members.append(Member(name, method, offset, stored_bytes))
        pos = extra_start + extra_length + comment_length
    return members


def _directory_range(file: pa.NativeFile) -> tuple[int, int]:
    """Return the offset and length of the central directory.

    The valid EOCD record is the one whose comment ends at EOF. If a ZIP64 locator precedes it, the ZIP64
    record takes precedence.
    """
    tail_length = min(
        file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_length, tail_length)
    pos = max(len(tail) - _EOCD.size + len(_EOCD.mark), 0)
    while (pos := tail.rfind(_EOCD.mark, 0, pos)) >= 0:
        disk_number, length, offset, comment_length = _EOCD.fields(tail, pos)
        if pos + _EOCD.size + comment_length != len(tail):
            continue
        if pos >= _ZIP64_LOCATOR.size and tail.startswith(
            _ZIP64_LOCATOR.mark, pos - _ZIP64_LOCATOR.size
        ):
            (zip64_eocd_offset,) = _ZIP64_LOCATOR.fields(
                tail, pos - _ZIP64_LOCATOR.size
            )
            disk_number, length, offset = _ZIP64_EOCD.fields(
                read_range(file, zip64_eocd_offset, _ZIP64_EOCD.size)
            )
        if disk_number:
            raise CorruptArchiveError("the ZIP file is split over several disks")
        return offset, length
    raise CorruptArchiveError("not a ZIP file, or cut off")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Resolve values that overflowed 32 bits from the ZIP64 extra field, which stores only those values."""
    overflow_count = values.count(_SEE_ZIP64)
    while overflow_count and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD and 8 * overflow_count <= length <= len(extra) - 4:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + length :]
    if overflow_count:
        raise CorruptArchiveError("a ZIP64 extra field is missing")
    return values
