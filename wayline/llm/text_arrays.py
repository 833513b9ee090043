"""Words of whole Arrow batches as numpy arrays, without a Python loop over words.

A batch is cut into runs of rows of about ``CHUNK_BYTES`` so that working memory depends
on the longest document, not on the batch. Words are runs of ASCII letters, digits and
non-ASCII characters; everything else separates them. Hashes ignore the case of ASCII and
Latin-1 letters. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    p = np.full(size, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < n``."""
    return _powers(int(base), max(1 << 16, 1 << int(n).bit_length()))[:n]


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets) of runs of rows of about ``CHUNK_BYTES``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """The words of some documents: row of each word, byte range and 64-bit hash."""

    first_row: int
    rows: int
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with ASCII and Latin-1 letters in lower case."""
    low = _LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    low[accented] += 0x20
    return low


def words(texts: pa.Array) -> Iterator[Words]:
    """Words of every text, a bounded run of rows at a time."""
    for first, data, offsets in chunks(texts):
        inside = _WORD_BYTE[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens[heads] = inside[heads]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        closes[heads[1:] - 1] = inside[heads[1:] - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[lower_bytes(data)] * powers(_ODD, len(data)), out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * powers(_INVERSE, len(data) + 1)[start])
        row = np.searchsorted(offsets, start, "right") - 1
        yield Words(first, len(offsets) - 1, row, start, end, hashes, data, offsets)


def windows(row: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of each run of ``size`` words that stays in one document."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _ODD + hashes[k : k + n]
    at = np.flatnonzero(row[:n] == row[size - 1 :])
    return at, mix(total[at])


def shingle_sets(w: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each document's distinct word ``size``-grams, sorted by row.

    A document with fewer words has one shingle made of all its words; one without
    words has none.
    """
    at, h = windows(w.row, w.hash, size)
    row = w.row[at]
    counts = np.bincount(w.row, minlength=w.rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.searchsorted(w.row, short)
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            whole[has] = whole[has] * _ODD + w.hash[first[has] + k]
        row, h = np.concatenate([row, short]), np.concatenate([h, mix(whole + np.uint64(1))])
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    keep = np.ones(len(h), bool)
    keep[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return row[keep], h[keep]
