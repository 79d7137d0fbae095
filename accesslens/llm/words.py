"""Whole texts as numpy arrays: word boundaries and 64-bit word hashes.

Spark hands texts to Python as Arrow columns. Their bytes are read in place, so
a few megabytes of documents are split and hashed with a handful of array
operations instead of a Python loop over words. ``chunks`` bounds the memory: it
cuts a column into runs of documents of about ``CHUNK_BYTES``; a longer document
is a run of its own. Arrays take about 60 times a run's bytes.

Hashes are polynomials over the bytes modulo 2**64 with a final mixing step, the
same in every process. Two different words share a hash with a probability of
about 2**-64, which is taken as never.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: ASCII letters and every byte of a character beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Texts:
    """Bytes of consecutive documents; document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in order: byte range, document index and hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Row ranges of a string column with their texts; null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first:last + 1]
        yield slice(first, last), Texts(data[own[0]:own[-1]], own - own[0])
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class ByteHashes:
    """Hashes of any byte ranges of one text array, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.size = max(CHUNK_BYTES * 2, 1 << int(len(data) + 1).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        # +1: a leading zero byte counts
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(self.size, _BASE)[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _powers(self.size, _INVERSE)[start])


def ranges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every run of marked bytes; runs end with their document."""
    size = len(inside)
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before = np.zeros(size + 1, bool)
    before[1:] = inside
    here = np.zeros(size + 1, bool)
    here[:-1] = inside
    start = np.flatnonzero(here & (~before | edge))
    end = np.flatnonzero(before & (~here | edge))
    return start, end, np.searchsorted(offsets, start, "right") - 1


def words(texts: Texts, lower: bool = False) -> Words:
    """Words between ASCII white space; ``lower`` folds A-Z before hashing."""
    start, end, doc = ranges(~SPACE[texts.data], texts.offsets)
    data = LOWER[texts.data] if lower else texts.data
    return Words(start, end, doc, ByteHashes(data).of(start, end))


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within one document."""
    n = len(w.doc) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    first = np.flatnonzero(w.doc[:n] == w.doc[size - 1:])
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + w.hash[first + k]
    return first, mixed(total)


def per_doc(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a per-byte array over each document."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
