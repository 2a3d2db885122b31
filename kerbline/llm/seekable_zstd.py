"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

from kerbline.errors import RejectedDataError

# Struct layouts and magic numbers from version 0.1 of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    def __init__(self, file: BinaryIO, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def write(self, content: bytes) -> int:
        """Compress ``content`` into a new frame and return the frame's index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            _TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(-_FOOTER.size, 2)
        self.n_frames, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise RejectedDataError("the file does not end with a plain seek table")
        file.seek(footer_offset - self.n_frames * _ENTRY.size)
        entries = _ENTRY.iter_unpack(file.read(self.n_frames * _ENTRY.size))
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def read(self, index: int) -> bytes:
        self._file.seek(self._starts[index])
        return self._decompressor.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )
