"""Words of many UTF-8 texts at once, as numpy arrays over one Arrow buffer.

A word is a run of bytes other than space and the controls 0x09 to 0x0D; all of
these are ASCII, so cutting bytes cuts no character. Words, word windows and
lines are compared by 64-bit hashes: two different ones within a text of a
million words agree with a probability below one in ten million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
LOWER = bytes(range(256)).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))
SLICE_BYTES = 1 << 20

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of an Arrow string column; null rows are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8), ends


def slices(ends: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of about ``most`` bytes; a longer text makes a range of its own."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield first, last
        first = last


class Texts:
    """Words and line hashes of neighbouring texts.

    ``data`` holds their bytes, ``ends`` where each begins and the last ends
    (from 0). ``doc`` is the text that each word is in.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, lower: bool = False):
        self.data, self.ends, n = data, ends, len(data)
        cut = np.zeros(n + 1, dtype=bool)
        cut[ends] = True
        space = _IS_SPACE[data]
        begins, stops = ~space, ~space
        begins[1:] &= space[:-1] | cut[1:-1]
        stops[:-1] &= space[1:] | cut[1:-1]
        self.starts, self.stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.doc = np.searchsorted(ends, self.starts, side="right") - 1
        values = _VALUES
        if lower:
            values = _VALUES[np.frombuffer(LOWER, dtype=np.uint8)]
        powers = np.full(n, _BASE, dtype=np.uint64)
        powers[:1] = 1
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[data] * np.cumprod(powers), out=self._sums[1:])
        powers = np.full(n + 1, _INVERSE, dtype=np.uint64)
        powers[0] = 1
        self._inverse = np.cumprod(powers)

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A hash of the bytes in each range, wherever the range lies."""
        return mix((self._sums[stops] - self._sums[starts]) * self._inverse[starts] + (stops - starts).astype(np.uint64))

    def words(self) -> np.ndarray:
        return self.hashes(self.starts, self.stops)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within one text, and the number of each run's first word."""
        words, n = self.words(), max(0, len(self.starts) - size + 1)
        total = np.zeros(n, dtype=np.uint64)
        for i in range(size):
            total = mix(total + words[i : i + n])
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1 : size - 1 + n])
        return total[first], first

    def count(self, flags: np.ndarray) -> np.ndarray:
        """For each text, the number of its bytes that are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[self.ends[1:]] - sums[self.ends[:-1]]
