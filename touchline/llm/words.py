"""Words and their hashes for a whole batch of texts at once, in numpy.

A word is a run of characters other than the ASCII white space ``[\\x20\\x09-\\x0D]``. Batches
arrive as Arrow string columns; the functions read their UTF-8 bytes in place, so no text is
copied into Python strings. Hashes are 64-bit, equal for equal words in every process, and are
computed piece by piece, so that memory stays a few times the size of the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once, and the most that one batch of texts holds unless one text is longer.
PIECE_BYTES = 1 << 18
BATCH_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of an odd base modulo 2**64, grown when a longer run is asked for."""

    def __init__(self, base: int) -> None:
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(int(self.values[-1]) * self.base % (1 << 64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and where each text begins in them, with the end as last entry."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about BATCH_BYTES of text each; a longer text comes alone."""
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_BYTES, "right")) - 1)
        yield at, to
        at = to


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about BATCH_BYTES of text."""
    for batch in batches:
        for at, to in small_slices(batch.column(column)):
            yield batch.slice(at, to - at)


def spans_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of the bytes in each span; spans are in order and don't overlap."""
    table, out, at = _FOLDED if fold_case else _BYTE, np.empty(len(start), np.uint64), 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + PIECE_BYTES, "right")))
        size = int(end[to - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[low : low + size]] * _POWERS.upto(size), out=sums[1:])
        out[at:to] = (sums[end[at:to] - low] - sums[start[at:to] - low]) * _INVERSES.upto(size + 1)[start[at:to] - low]
        at = to
    return mix(out)


@dataclass
class Words:
    """Words of several texts: text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(column: pa.Array, fold_case: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """The words of every text; `breaks` tells which bytes lie between words."""
    data, offsets = text_bytes(column)
    word = ~breaks[data]
    before = np.zeros(len(data), bool)
    before[1:] = word[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(word & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = word[1:]
    inner = offsets[(offsets > 0)]
    after[inner - 1] = False
    end = np.flatnonzero(word & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), spans_hash(data, start, end, fold_case))


def windows_hash(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `size` consecutive words within one text."""
    n = len(words.hash)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out, at = np.empty(n - size + 1, np.uint64), 0
    while at < len(out):
        to = min(len(out), at + PIECE_BYTES)
        part = words.hash[at : to + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS.upto(len(part)), out=sums[1:])
        out[at:to] = (sums[size:] - sums[:-size]) * _INVERSES.upto(to - at)
        at = to
    left = np.repeat(words.first[1:], np.diff(words.first))[: len(out)] - np.arange(len(out))
    inside = np.flatnonzero(left >= size)
    return inside, mix(out[inside])
