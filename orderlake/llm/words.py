"""Words of whole texts as numpy arrays, computed for many documents at once.

A word is a run of characters other than the space and the ASCII controls
tab to carriage return.  Its 64-bit hash comes from one running polynomial
sum over the bytes, so no Python loop touches single words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000
U64 = np.uint64

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = {"base": np.ones(1, U64), "inverse": np.ones(1, U64)}
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.int64).astype(U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["base"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, value in (("base", _BASE), ("inverse", pow(_BASE, -1, 2**64))):
            factors = np.full(size, value, U64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors, dtype=U64)
    return _POWERS["base"][:n], _POWERS["inverse"][:n]


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums before each byte, and factors that free a range from its place:
    ``mix((sums[end] - sums[start]) * factors[start])`` depends on its bytes alone."""
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], dtype=U64, out=sums[1:])
    return sums, inverse


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums, factors = running_sums(data)
    return mix((sums[end] - sums[start]) * factors[start])


@dataclass
class Words:
    """Words of one slice of documents, in text order."""

    data: np.ndarray  # the slice's UTF-8 bytes, A-Z lower-cased on request
    row: np.ndarray  # index of each word's document in the slice
    start: np.ndarray  # byte positions in data
    end: np.ndarray
    hash: np.ndarray
    text_start: np.ndarray  # byte position of each document in data
    rows: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes of text, or a single row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield first, last
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts joined, and each text's offsets; nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw and offsets[-1] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    n = len(data)
    inside = ~IS_SPACE[data]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    begins = inside & first[:n]
    begins[1:] |= inside[1:] & ~inside[:-1]
    stops = np.zeros(n + 1, bool)
    stops[1:] = inside
    stops[1:n] &= ~inside[1:] | first[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    hashes = range_hashes(data, start, end)
    row = np.searchsorted(offsets[1:], start, side="right")
    return Words(data, row, start, end, hashes, offsets[:-1], len(texts))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every run of ``width`` words within a document; a
    document with fewer words has its whole word sequence as the only one."""
    counts = words.counts()
    firsts = np.cumsum(counts) - counts
    total = np.zeros(len(words.hash), U64)
    for k in range(min(width, len(total))):
        total[: len(total) - k] += words.hash[k:] * U64(pow(_BASE, k + 1, 2**64))
    left = (firsts + counts)[words.row] - np.arange(len(words.row))
    full = left >= width
    short = np.flatnonzero((counts > 0) & (counts < width))
    few = []
    for r in short:
        own = words.hash[firsts[r] : firsts[r] + counts[r]]
        weights = np.array([pow(_BASE, k + 1, 2**64) for k in range(len(own))], U64)
        few.append(int((own * weights).sum(dtype=U64)) ^ len(own))
    return (
        np.concatenate([words.row[full], short]),
        np.concatenate([mix(total[full]), mix(np.array(few, U64))]),
    )


def distinct_pairs(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, value)`` pairs, sorted by row and then value."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def distinct_words(words: Words) -> tuple[Words, np.ndarray]:
    """One word of each hash, with its bytes alone, and each word's index in them."""
    _, first, index = np.unique(words.hash, return_index=True, return_inverse=True)
    length = words.end[first] - words.start[first]
    end = np.cumsum(length)
    start = end - length
    taken = np.repeat(words.start[first] - start, length) + np.arange(end[-1] if len(end) else 0)
    return Words(words.data[taken], words.row[first], start, end, words.hash[first], start, len(first)), index
