"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of characters other than space and U+0009 to U+000D. Hashing is
a polynomial over random byte values, read off one running sum, so a batch
costs a few array passes instead of a Python call per word.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * _GOLDEN
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full((1 << bits) - 1, x, np.uint64)]) for x in (_BASE, inverse))


@dataclass
class Words:
    """data: all texts' bytes, each followed by a space; text i starts at byte bounds[i]
    and holds the words first[i] to first[i + 1] of ``hashes``."""

    data: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte flag over each text."""
        total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def split_words(texts: Sequence[bytes], fold: bool = False) -> Words:
    """Words of each text; ``fold`` lower-cases A to Z first."""
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined.lower() if fold else joined, np.uint8)
    bounds = np.r_[0, np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)]
    space = _SPACE[data]
    before = np.r_[True, space[:-1]]
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
    power, inverse = _powers(max(22, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, bounds, hashes, np.searchsorted(starts, bounds))


def windows(words: Words, n: int) -> np.ndarray:
    """Hash of the n words from each position on; those that run past the text's end mean nothing."""
    out = np.zeros(len(words.hashes), np.uint64)
    factor = 1
    for k in range(min(n, len(out))):
        out[: len(out) - k] += words.hashes[k:] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    return mix(out)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-word shingles, and where each text's begin.

    A text of fewer words has its whole sequence as one; one without words has none.
    """
    counts = words.counts
    last = np.repeat(words.first[1:], counts)
    keep = np.arange(len(last)) + n <= last
    out = windows(words, n)
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        a, b = words.first[i], words.first[i + 1]
        value = int(b - a)
        for h in words.hashes[a:b].tolist():
            value = (value * _BASE + h) % (1 << 64)
        out[a], keep[a] = mix(np.array([value], np.uint64))[0], True
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return out[keep], np.r_[0, np.cumsum(made)]
