"""Lines of event logs that Spark compressed with zstd or lz4.

Spark writes lz4 logs in blocks of its own format, which Hadoop's codecs don't read: a magic
word, the method, the lengths before and after decompression and a checksum, then the data.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
import xxhash
import zstandard

_MAGIC = b"LZ4Block"
_HEADER = struct.Struct("<8sBIII")
_RAW, _LZ4 = 0x10, 0x20
_CHECKSUM_SEED = 0x9747B28C
#: Compressed bytes that are read, and lines that are passed on, at a time.
CHUNK, LINES = 1 << 20, 2000


def lz4_blocks(data: memoryview, growing: bool) -> Iterator[bytes]:
    """What each block holds.  A log that is still being written may end within a block."""
    at = 0
    while at < len(data):
        header = bytes(data[at : at + _HEADER.size])
        if len(header) < _HEADER.size:
            if growing:
                return
            raise ValueError("it ends within a block")
        magic, token, packed, size, checksum = _HEADER.unpack(header)
        if magic != _MAGIC or token & 0xF0 not in (_RAW, _LZ4):
            raise ValueError(f"no lz4 block at byte {at}")
        at += _HEADER.size
        body, at = data[at : at + packed], at + packed
        if len(body) < packed:
            if growing:
                return
            raise ValueError("it ends within a block")
        if not size:  # the end of one stream; another may follow
            continue
        out = bytes(body) if token & 0xF0 == _RAW else pa.decompress(pa.py_buffer(body), size, codec="lz4_raw", asbytes=True)
        if xxhash.xxh32_intdigest(out, _CHECKSUM_SEED) & 0xFFFFFFF != checksum:
            raise ValueError(f"wrong checksum before byte {at}")
        yield out


def zstd_chunks(data: memoryview, growing: bool) -> Iterator[bytes]:
    """What each chunk of all frames holds.  A log that is still being written may end within a frame."""
    frame, at = zstandard.ZstdDecompressor().decompressobj(), 0
    while at < len(data):
        chunk = data[at : at + CHUNK]
        yield frame.decompress(chunk)
        at += len(chunk) - len(frame.unused_data)
        if frame.eof and at < len(data):
            frame = zstandard.ZstdDecompressor().decompressobj()
    if len(data) and not frame.eof and not growing:
        raise ValueError("it ends within a frame")


def lines_of(chunks: Iterator[bytes]) -> Iterator[list[str]]:
    """The lines of a stream, in lists; bytes that aren't UTF-8 become U+FFFD."""
    rest = b""
    for chunk in chunks:
        *whole, rest = (rest + chunk).split(b"\n")
        for at in range(0, len(whole), LINES):
            yield [line.decode("utf-8", "replace") for line in whole[at : at + LINES]]
    if rest:
        yield [rest.decode("utf-8", "replace")]
