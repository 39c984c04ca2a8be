"""Vectorised 64-bit fingerprints of byte substrings, words and word shingles.

A substring's fingerprint is a polynomial in an odd base modulo 2^64 with a
random value per byte, read off running sums, so any substring costs the same
whatever its length.  Values depend on the bytes alone, never on the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=None)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Fingerprints:
    """Fingerprints of any substring of one byte array."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(1 << max(20, len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up[: len(data)], out=self._sums[1:])

    def all_of(self, length: int) -> np.ndarray:
        """Fingerprints of every substring of ``length`` bytes, by start."""
        count = len(self._sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:count]) * self._down[:count])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the substrings ``[start, end)``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of several texts, A-Z lower-cased and split at ASCII white space.

    Returns their fingerprints, their start and end bytes in the texts joined
    by one space, and where each text's words begin (one entry more than texts).
    """
    data = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~BLANK[data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    begin = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begin[1:])
    return Fingerprints(data).between(starts, ends), starts, ends, np.searchsorted(starts, begin)


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of ``size`` words, by first word."""
    count = len(word_hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = mix(out + word_hashes[k : k + count])
    return out


def document_words(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The word fingerprints of each text, worked out in pieces of bounded size."""
    at = 0
    while at < len(texts):
        end, held = at, 0
        while end < len(texts) and (end == at or held + len(texts[end]) < 1 << 19):
            held += len(texts[end])
            end += 1
        hashes, _, _, begin = words(texts[at:end])
        yield from (hashes[a:b] for a, b in zip(begin[:-1], begin[1:]))
        at = end
