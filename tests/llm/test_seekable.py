"""Byte-level tests for the Zstandard seekable format."""

import io
import struct

import pytest
import xxhash
import zstandard

from gaitkeeper.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter

RECORDS = [b"first", b"", b"second", b"a record longer than a frame" * 9, b"last"]


def write_sample_records():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes=16)
    locations = [writer.add(record) for record in RECORDS]
    writer.finish()
    return buffer.getvalue(), locations


def test_reads_records_by_frame_and_offset():
    data, locations = write_sample_records()
    assert locations == [(0, 0), (0, 5), (0, 5), (1, 0), (2, 0)]
    reader = SeekableReader(io.BytesIO(data))
    for record, (frame, offset) in zip(RECORDS, locations):
        assert reader.frame(frame)[offset : offset + len(record)] == record


def test_standard_decompressor_reads_entire_file():
    stream = zstandard.ZstdDecompressor().stream_reader(
        write_sample_records()[0], read_across_frames=True
    )
    assert stream.read() == b"".join(RECORDS)


def test_seek_table_has_standard_layout():
    data, _ = write_sample_records()
    assert data[-9:] == bytes.fromhex("03000000 80 b1ea928f")
    assert data[-53:-45] == bytes.fromhex("5e2a4d18 2d000000")
    assert struct.unpack("<II", data[-17:-9]) == (
        4,
        xxhash.xxh64_intdigest(b"last") % 2**32,
    )


@pytest.mark.parametrize("at", [12, -1, -10, -50])
def test_detects_corrupted_byte(at):
    # Simulate corruption by flipping one bit.
    data = bytearray(write_sample_records()[0])
    data[at] ^= 1
    with pytest.raises(CorruptFileError):
        reader = SeekableReader(io.BytesIO(data))
        for frame in range(3):
            reader.frame(frame)


@pytest.mark.parametrize("size", [0, 40])
def test_detects_truncated_file(size):
    with pytest.raises(CorruptFileError):
        SeekableReader(io.BytesIO(write_sample_records()[0][:size]))
