"""Word shingles of a text as a sorted set of 64-bit hashes, and MinHash sketches of such sets."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX_1 = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(29)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * _MIX_2
    return x ^ (x >> _SHIFT)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles, A-Z lower-cased.

    Words are runs of characters other than space and the controls 9 to 13.
    A text with fewer words than ``width`` is one shingle as a whole; one
    without words (or None) has the empty set. A 64-bit hash stands for each
    shingle, so set sizes and intersections are those of the shingles
    themselves up to a collision chance of about n * n / 2**65 per text.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    out = np.full(len(words) - span + 1, np.uint64(span))
    for i in range(span):
        out = _mixed(out * _MIX_1 + hashed[i : len(hashed) - span + 1 + i])
    return np.unique(out)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted distinct arrays."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


class MinHasher:
    """``count`` minima of a set under seeded multiply-shift hash functions.

    The functions depend only on ``seed`` and their number, so every task and
    every run computes the same minima.
    """

    def __init__(self, count: int, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.terms = rng.integers(0, 2**63, count, dtype=np.uint64)

    def minima(self, values: np.ndarray) -> np.ndarray:
        """The minimum (upper 32 bits) of each hash function over a non-empty set."""
        low = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(values), 4096):
            part = values[start : start + 4096]
            for i, (a, b) in enumerate(zip(self.factors, self.terms, strict=True)):
                low[i] = min(low[i], (part * a + b).min())
        return (low >> np.uint64(32)).astype(np.uint32)
