"""Decompress multi-member gzip archives, which usually hold one record per member.

The standard library's reader returns a member's bytes before verifying their checksum, and does not
report the offset of a corrupt member. It would therefore emit a corrupt record as valid and lose
all subsequent records.
"""

import io
import re
import zlib
from collections.abc import Iterator

# The first bytes of every gzip member.
GZIP_MAGIC = b"\x1f\x8b\x08"

# Deflate expands by a factor of about 1,000 at most, so a chunk decompresses to 8 MB or less.
_SLICE_BYTES = 8 << 10
# Longer than a record's trailing newlines, so no record completes before its checksum is verified.
_WITHHELD_BYTES = 64
_PADDING = re.compile(rb"\0*")


class GzipMembers(io.RawIOBase):
    """A decompressed stream of the members from offset ``start``. Corruption raises ``zlib.error``."""

    def __init__(self, content: bytes, start: int = 0):
        self._content, self._start = content, start
        self._pieces = filter(None, self._unpack())
        self._ready = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._ready or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._ready = chunk[:size], chunk[size:]
        return size

    def after_damage(self) -> "GzipMembers | None":
        """Return a reader that resumes at the next gzip magic number, or None if there is none."""
        start = self._content.find(GZIP_MAGIC, self._start + 1)
        return GzipMembers(self._content, start) if start >= 0 else None

    def _unpack(self) -> Iterator[bytes]:
        while self._start < len(self._content):
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            offset = self._start
            tail = b""
            while not decompressor.eof:
                compressed = self._content[offset : offset + _SLICE_BYTES]
                if not compressed:
                    raise zlib.error("the archive ends inside a member")
                decompressed = tail + decompressor.decompress(compressed)
                offset += len(compressed) - len(decompressor.unused_data)
                tail = decompressed[-_WITHHELD_BYTES:]
                yield decompressed[:-_WITHHELD_BYTES]
            yield tail
            self._start = _PADDING.match(self._content, offset).end()
