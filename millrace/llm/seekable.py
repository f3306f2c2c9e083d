"""Read and write the Zstandard seekable format: independent frames followed by a table of sizes and checksums.

Any Zstandard decoder can decompress the whole file. This module also supports random access to single frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Constants from the format specification. The seek table and our labels are skippable frames, which decoders ignore.
_LABELS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class CorruptFile(OSError):
    """Raised when a file is truncated or fails checksum validation."""


class FrameWriter:
    """Appends frames to a stream. The file is valid once ``finish`` has been called."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as an independently readable frame."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))

    def finish(self, labels: bytes) -> None:
        """Write the caller's frame metadata, ``labels``, followed by the seek table."""
        label_frame = _pack_skippable_frame(
            _LABELS_MAGIC,
            zstandard.ZstdCompressor(write_checksum=True).compress(labels),
        )
        entries = np.array(
            [*self._entries, (len(label_frame), 0, _checksum(b""))], _ENTRY
        )
        seek_table = entries.tobytes() + _FOOTER.pack(
            len(entries), _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            label_frame + _pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table)
        )


class FrameReader:
    """Loads a stream's seek table, then reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _FOOTER.size
        num_entries, flags, magic = _FOOTER.unpack(
            self._read(footer_offset, _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFile("the file does not end with a seek table")
        table_size = num_entries * _ENTRY.itemsize
        entries = np.frombuffer(
            self._read(footer_offset - table_size, table_size), _ENTRY
        )
        self._borders = [0, *entries["stored"].cumsum(dtype=np.int64).tolist()]
        self._checksums = entries["checksum"]
        self.sizes = entries["size"][:-1].astype(np.int64)

    def labels(self) -> bytes:
        """Return the metadata passed to ``FrameWriter.finish``."""
        return self._decompressed(len(self.sizes), _SKIPPABLE_HEADER.size)

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content after verifying its checksum."""
        content = self._decompressed(index)
        if _checksum(content) != self._checksums[index]:
            raise CorruptFile(f"frame {index} does not match its checksum")
        return content

    def _decompressed(self, index: int, skip_bytes: int = 0) -> bytes:
        start = self._borders[index] + skip_bytes
        try:
            return self._decompressor.decompress(
                self._read(start, self._borders[index + 1] - start)
            )
        except zstandard.ZstdError as error:
            raise CorruptFile(f"frame {index} cannot be decompressed") from error

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFile("the file is too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
