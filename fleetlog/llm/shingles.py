"""Words and word shingles of many texts at once, as 64-bit hashes.

A column of texts reaches Python as one buffer of UTF-8 bytes.  Numpy finds
and hashes all its words in a few passes over that buffer, with no Python
object per word.  Words are what lies between ASCII white space; the letters
A to Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text is handled alone.
CHUNK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_SOLID = np.ones(256, bool)
_SOLID[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    """Powers of the base and of its inverse modulo 2**64, at least ``n``."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about
    ``CHUNK_BYTES``; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        own = offsets[row:end + 1]
        yield row, end, data[own[0]:own[-1]], own - own[0]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the range of words of each text as offsets."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    _grow_powers(n + 1)
    low = LOWER[data]
    solid = _SOLID[low]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    first = solid & border[:-1]
    first[1:] |= solid[1:] & ~solid[:-1]
    last = solid & border[1:]
    last[:-1] |= solid[:-1] & ~solid[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * _powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, by its first word."""
    runs = max(0, len(words) - size + 1)
    out = words[:runs].copy()
    for k in range(1, size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k:k + runs]
    return mix(out)
