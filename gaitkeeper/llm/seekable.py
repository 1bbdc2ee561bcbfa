"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table is a skippable frame, so any Zstandard tool can still decompress the whole file. It lists
each frame's compressed size, content size and checksum (the low 32 bits of its content's XXH64).
"""

from __future__ import annotations

import io
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers, flag and layouts of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame does not match its seek table entry."""


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. Records are never split across frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._content = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if self._content and len(self._content) + len(record) > self._frame_bytes:
            self._end_frame()
        offset = len(self._content)
        self._content += record
        return len(self._entries), offset

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._content)
        self._file.write(frame)
        self._entries.append(
            _ENTRY.pack(
                len(frame), len(self._content), _compute_checksum(self._content)
            )
        )
        self._content = bytearray()


class SeekableReader:
    """Reads individual frames. `starts` holds each frame's offset in the decompressed file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = _read_seek_table(file)
        self._places = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]
        self.starts = [
            0,
            *accumulate(content_size for _, content_size, _ in self._entries),
        ]

    def frame(self, index: int) -> bytes:
        """Decompress one frame and validate it against the seek table."""
        compressed_size, content_size, checksum = self._entries[index]
        self._file.seek(self._places[index])
        try:
            content = self._decompressor.decompress(
                self._file.read(compressed_size), content_size
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {index} cannot be decompressed: {error}"
            ) from error
        if (len(content), _compute_checksum(content)) != (content_size, checksum):
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content


def _read_seek_table(file: BinaryIO) -> list[tuple[int, int, int]]:
    file_size = file.seek(0, io.SEEK_END)

    def read_tail(n_bytes: int) -> bytes:
        if n_bytes > file_size:
            raise CorruptFileError("the file is shorter than its seek table")
        file.seek(file_size - n_bytes)
        return file.read(n_bytes)

    n_frames, flags, magic = _FOOTER.unpack(read_tail(_FOOTER.size))
    if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
        raise CorruptFileError("the file does not end in a seek table with checksums")
    table = read_tail(_HEADER.size + n_frames * _ENTRY.size + _FOOTER.size)
    if _HEADER.unpack_from(table) != (_SKIPPABLE_MAGIC, len(table) - _HEADER.size):
        raise CorruptFileError("the seek table's header does not match its footer")
    return list(_ENTRY.iter_unpack(table[_HEADER.size : -_FOOTER.size]))


def _compute_checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
