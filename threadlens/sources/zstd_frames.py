"""Split and decompress Zstandard files (RFC 8878), the format of most public dumps.

A file is a sequence of frames that decompress independently. Parallel compression and concatenation produce many
frames, and their headers give the frame boundaries, so a file can be split without decompressing it.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from typing import BinaryIO

import zstandard

ZSTD_SUFFIX_PATTERN = r"\.(?:zst|zstd)$"

# Format constants: magic numbers, the run-length encoded block type, and the maximum window size.
_FRAME = 0xFD2FB528
_SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
_RLE_BLOCK = 1
_MAX_WINDOW_SIZE = 1 << 31

# Scanning a single-frame file would only read it twice, so the scan stops at a frame that spans this many splits.
_RANGES_PER_FRAME = 8
_READ_BYTES = 16 << 10


def frame_ranges(stream: BinaryIO, split_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield frame-aligned `(start, end)` byte ranges covering the file. All but the last span at least `split_bytes`."""
    file_size = stream.seek(0, io.SEEK_END)
    start = stream.seek(0)
    while (
        _skip_frame(stream, stream.tell() + _RANGES_PER_FRAME * split_bytes)
        and stream.tell() < file_size
    ):
        if stream.tell() - start >= split_bytes:
            yield start, stream.tell()
            start = stream.tell()
    yield start, file_size


def open_frames(stream: BinaryIO, start: int = 0, end: float = math.inf) -> BinaryIO:
    """Open a frame-aligned byte range as a decompressed stream. Reading fails on corrupt or truncated frames."""
    return io.BufferedReader(_ChunkStream(_decompress(stream, start, end)))


def _skip_frame(stream: BinaryIO, limit: int) -> bool:
    """Seek past the frame at the current position. Return False if there is none or its blocks continue past `limit`."""

    def read_uint(num_bytes: int) -> int:
        return int.from_bytes(stream.read(num_bytes), "little")

    magic = read_uint(4)
    if magic in _SKIPPABLE_FRAMES:
        stream.seek(read_uint(4), io.SEEK_CUR)
        return True
    if magic != _FRAME:
        return False
    flags = read_uint(1)
    is_single_segment = flags >> 5 & 1
    has_checksum = flags >> 2 & 1
    window_bytes = 1 - is_single_segment
    dict_id_bytes = (0, 1, 2, 4)[flags & 3]
    content_size_bytes = (is_single_segment, 2, 4, 8)[flags >> 6]
    stream.seek(window_bytes + dict_id_bytes + content_size_bytes, io.SEEK_CUR)
    while stream.tell() < limit and (header := read_uint(3)):
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        stream.seek(1 if block_type == _RLE_BLOCK else block_size, io.SEEK_CUR)
        if is_last:
            stream.seek(4 * has_checksum, io.SEEK_CUR)
            return True
    return False


def _decompress(stream: BinaryIO, start: int, end: float) -> Iterator[bytes]:
    stream.seek(start)
    decompressor = zstandard.ZstdDecompressor(max_window_size=_MAX_WINDOW_SIZE)
    frame = None
    while compressed := stream.read(min(_READ_BYTES, end - stream.tell())):
        while compressed:
            frame = frame or decompressor.decompressobj()
            yield frame.decompress(compressed)
            compressed, frame = (frame.unused_data, None) if frame.eof else (b"", frame)
    if frame:
        raise EOFError("a Zstandard file ends within a frame")


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._unread or memoryview(next(self._pieces, b""))
        length = min(len(buffer), len(chunk))
        buffer[:length], self._unread = chunk[:length], chunk[length:]
        return length
