"""Read and write Zstandard's seekable format: independent frames followed by a seek table.

The table stores each frame's compressed size, decompressed size and the low 32 bits of its
content's XXH64. The table and a custom metadata *label* are each stored in a skippable frame, so
any Zstandard tool can decompress the file.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from aeromargin.errors import DataQualityError

# Magic numbers for the label's skippable frame, the seek table frame and the footer.
_LABEL_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Appends frames to a stream. ``size`` is the number of bytes written so far."""

    def __init__(self, stream: BinaryIO, level: int):
        self.size = 0
        self._stream, self._entries = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level)

    def append(self, content: bytes) -> None:
        """Compress ``content`` and write it as an independent frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, label: bytes) -> None:
        """Finalize the file by writing ``label`` and the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(label)
        self._write(_build_skippable_frame(_LABEL_MAGIC, compressed), b"")
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(_build_skippable_frame(_TABLE_MAGIC, self._entries + footer))

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))
        self.size += len(frame)


class FrameReader:
    """Provides random access to a file's frames. Reading corrupt data raises ``DataQualityError``.

    Attributes:
        label: the metadata passed to :meth:`FrameWriter.finish`.
        lengths: the decompressed size of each frame.
    """

    def __init__(self, stream: BinaryIO, name: str):
        self._stream, self._name = stream, name
        self._decompressor = zstandard.ZstdDecompressor()
        end = stream.seek(0, 2) - _FOOTER.size
        self._require(end >= _HEADER.size, "footer")
        num_frames, *markers = _FOOTER.unpack(self._read(end, _FOOTER.size))
        start = end - num_frames * _ENTRY.size
        self._require(
            markers == [_HAS_CHECKSUMS, _FOOTER_MAGIC] and 0 < start < end, "footer"
        )
        entries = np.frombuffer(self._read(start, end - start), "<u4").reshape(
            num_frames, 3
        )
        self._offsets = [0, *np.cumsum(entries[:, 0], dtype=np.int64).tolist()]
        self._require(self._offsets[-1] == start - _HEADER.size, "seek table")
        self.lengths = entries[:-1, 1].astype(np.int64)
        self._checksums = entries[:-1, 2]
        self.label = self._unpack(
            self._offsets[-2] + _HEADER.size, self._offsets[-1], "label"
        )

    def frame(self, index: int) -> bytes:
        """Decompress a single frame, verify its length and checksum, and return its content."""
        section = f"frame {index}"
        content = self._unpack(self._offsets[index], self._offsets[index + 1], section)
        expected = self.lengths[index], self._checksums[index]
        self._require((len(content), _checksum(content)) == expected, section)
        return content

    def _unpack(self, start: int, end: int, section: str) -> bytes:
        try:
            return self._decompressor.decompress(self._read(start, end - start))
        except zstandard.ZstdError as error:
            raise self._damaged(section) from error

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)

    def _require(self, is_valid: bool, section: str) -> None:
        if not is_valid:
            raise self._damaged(section)

    def _damaged(self, section: str) -> DataQualityError:
        return DataQualityError(f"{self._name} is damaged in its {section}.")


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
