"""64-bit hashes of the words of many texts at once.

A word is a run of characters other than ASCII white space (space and the codes 9 to
13), or a run of letters, digits and non-ASCII characters; A to Z are read as a to z. Hashes stand for the words wherever only equality
counts: two different words share one with a chance of about 1 in 10^19.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from strata.llm.batches import text_bytes

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes that belong to words, for the two kinds of words and for letters alone.
NOT_SPACE = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
LETTER_OR_DIGIT = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@functools.cache
def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: np.uint64) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return of(_BASE), of(_BASE_INVERSE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over the whole 64-bit range (a one-to-one map)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_edges(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of each word, and for each text the index of its first word (with the end)."""
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    inside = members[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends), np.searchsorted(first, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (with the end)."""
    data, offsets = text_bytes(texts)
    first, last, rows = word_edges(data, offsets)
    return hashes_between(data, first, last), rows


def hashes_between(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each first to each last one."""
    if not len(first):
        return np.zeros(0, dtype=np.uint64)
    powers, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.cumsum(_byte_values()[data] * powers[: len(data)], dtype=np.uint64)
    before = np.where(first > 0, sums[np.maximum(first, 1) - 1], np.uint64(0))
    return mixed((sums[last] - before) * inverse[first])


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` words that starts at each word (``k - 1`` fewer than words)."""
    count = len(words) - k + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(k):
        total = total * _BASE_INVERSE + words[i : i + count]
    return mixed(total)
