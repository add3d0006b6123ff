"""MinHash sketches of word-shingle sets: band keys and packed low bits of the minima."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from cohortlab.llm.rows import free_worker
from cohortlab.llm.words import LOWER, Texts, mix, slices, utf8

MINIMA = 128
BANDS, ROWS = 32, 4
BITS = 4
_RANDOM = np.random.default_rng(5)
_TIMES = _RANDOM.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_BAND_TIMES = _RANDOM.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 14


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Each text's set of distinct word shingles, as sorted hashes.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    hashes, first = texts.windows(size)
    n_docs = len(texts.ends) - 1
    cuts = np.searchsorted(texts.doc[first], np.arange(n_docs + 1))
    word_cuts = np.searchsorted(texts.doc, np.arange(n_docs + 1))
    words = None
    for i in range(n_docs):
        if cuts[i + 1] > cuts[i]:
            yield np.unique(hashes[cuts[i] : cuts[i + 1]])
        elif word_cuts[i + 1] > word_cuts[i]:
            words = texts.words() if words is None else words
            total = np.full(1, word_cuts[i + 1] - word_cuts[i], dtype=np.uint64)
            for j in range(word_cuts[i], word_cuts[i + 1]):
                total = mix(total * np.uint64(3) + words[j])
            yield total
        else:
            yield hashes[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``MINIMA`` permutations over a non-empty set."""
    low = shingles.astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(low), _BLOCK):
        np.minimum(least, (low[i : i + _BLOCK, None] * _TIMES + _PLUS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key a band; sets that agree in all minima of a band share its key."""
    rows = least[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    return mix((rows * _BAND_TIMES).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def pack(least: np.ndarray) -> np.ndarray:
    """``BITS`` bits of each minimum, 16 minima to a 64-bit word."""
    low = ((least * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.uint64)
    per = 64 // BITS
    return (low.reshape(-1, per) << (np.arange(per, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed sketches (last axis), corrected for chance agreement."""
    differ = a ^ b
    differ = differ | (differ >> np.uint64(1))
    differ = (differ | (differ >> np.uint64(2))) & np.uint64(0x1111111111111111)
    agree = 1 - np.bitwise_count(differ).sum(axis=-1) / MINIMA
    chance = 1 / (1 << BITS)
    return (agree - chance) / (1 - chance)


def sketcher(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, text) to (id, sequence, n_shingles, keys, sketch)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            data, ends = utf8(batch.column(1))
            for first, last in slices(ends):
                part = data[ends[first] : ends[last]]
                texts = Texts(part, ends[first : last + 1] - ends[first], lower=True)
                raw = part.tobytes().translate(LOWER)
                out: dict[str, list] = {"sequence": [], "n_shingles": [], "keys": [], "sketch": []}
                for i, shingles in enumerate(shingle_sets(texts, size)):
                    words = b" ".join(raw[texts.ends[i] : texts.ends[i + 1]].split())
                    out["sequence"].append(hashlib.sha256(words).digest())
                    out["n_shingles"].append(len(shingles))
                    least = minima(shingles) if len(shingles) else None
                    out["keys"].append([] if least is None else band_keys(least))
                    out["sketch"].append(b"" if least is None else pack(least).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(out["sequence"], pa.binary()),
                        pa.array(out["n_shingles"], pa.int64()),
                        pa.array(out["keys"], pa.list_(pa.int64())),
                        pa.array(out["sketch"], pa.binary()),
                    ],
                    names=["id", *out],
                )

    return run
