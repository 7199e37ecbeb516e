"""Vectorised word and n-gram hashing of whole Arrow batches of texts.

Words are runs of characters other than space and U+0009 to U+000D. Hashes are
64-bit and depend on the words alone, so equal word sequences have equal hashes in
every task. Work goes chunk by chunk, which bounds the memory a long batch needs.
"""

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text hashed at once; each byte takes about 80 for a moment.
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: All ASCII characters other than letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _byte_codes(lower: bool) -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    if lower:
        letters[65:91] += np.uint64(32)
    return mix(letters + np.uint64(0x5851F42D4C957F2D))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 4 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of codes[start:end] for each pair of starts and ends."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(codes) + 1)[starts])


class Words(NamedTuple):
    """The words of some consecutive documents of a batch."""

    first: int  # index of the first document in its batch
    bounds: np.ndarray  # documents + 1 offsets into the words
    hashes: np.ndarray
    data: np.ndarray  # the UTF-8 bytes
    starts: np.ndarray  # byte offsets of the words
    ends: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and documents + 1 offsets; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def give_back() -> None:
    """Return freed memory to the system. A Python worker waits for its next task with all that it doesn't give back."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library holds on to it
    if trim:
        trim(0)


def chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of up to most bytes, or of one longer document."""
    at, n = 0, len(offsets) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, min(end, n)
        at = end
    give_back()


def words_of(texts: pa.Array, lower: bool = False, apart: np.ndarray = _SPACE) -> Iterator[Words]:
    """The words of all texts, in chunks; lower folds A-Z to a-z first. apart: for each byte, whether it separates words."""
    whole, offsets = utf8(texts)
    for a, b in chunks(offsets):
        data, ends = whole[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        inner = np.zeros(len(data) + 1, bool)
        inner[:-1] = ~apart[data]
        begins = inner.copy()
        begins[1:] &= ~inner[:-1]
        begins[ends] |= inner[ends]
        starts = np.flatnonzero(begins)
        stops = inner[:-1].copy()
        stops[:-1] &= begins[1:-1] | ~inner[1:-1]
        stops = np.flatnonzero(stops) + 1
        hashes = span_hashes(_byte_codes(lower)[data], starts, stops)
        yield Words(a, np.searchsorted(starts, ends), hashes, data, starts, stops)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive words; windows may cross documents."""
    at = np.arange(max(0, len(hashes) - n + 1))
    return span_hashes(hashes, at, at + n)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word, the index of its document."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
