"""Vectorised 64-bit fingerprints of words and word sequences."""

from __future__ import annotations

import functools

import numpy as np

SHIFT = np.uint64(31)
MIX = np.uint64(0xBF58476D1CE4E5B9)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


@functools.lru_cache(maxsize=8)
def multipliers(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed odd random numbers; a longer series starts with the shorter one."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> SHIFT)) * MIX
    return x ^ (x >> SHIFT)


def word_hashes(text: str | None) -> np.ndarray:
    """One fingerprint per word; A-Z count as a-z, words end at ASCII blanks."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = ~BLANK[data]
    edge = np.diff(np.concatenate(([False], inside, [False])).view(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    place = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    factor = multipliers(1 << int(length.max()).bit_length())
    terms = (data[inside].astype(np.uint64) + np.uint64(1)) * factor[place]
    return mixed(np.add.reduceat(terms, np.cumsum(length) - length))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct fingerprints of all ``n`` words in a row; a shorter text is one shingle."""
    words = word_hashes(text)
    n = min(n, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k, factor in enumerate(multipliers(16, 1)[:n] if n <= 16 else multipliers(n, 1)):
        total += words[k : len(words) - n + 1 + k] * factor
    return np.unique(mixed(total))
