"""Words of whole texts, and 64-bit hashes of words and word sequences, computed on the
UTF-8 bytes of an Arrow batch at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. These are single bytes in UTF-8, so words are found without decoding.
A word's hash is a polynomial over its bytes, taken as the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

#: Java form of the word pattern for Spark's regular expression functions.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes hashed at once; small enough for the work arrays to stay in the processor's cache.
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


def n_words(text):
    """Column: number of words of a text column; null counts as no text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, base, np.uint64)]))


_UP = _powers(int(_BASE), CHUNK_BYTES)
_DOWN = _powers(pow(int(_BASE), -1, 2**64), CHUNK_BYTES)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, longer than usual only for a very long text."""
    if size < len(_UP):
        return _UP, _DOWN
    return _powers(int(_BASE), size), _powers(pow(int(_BASE), -1, 2**64), size)


@dataclass
class Words:
    """Words of consecutive rows ``row`` to ``row + len(first) - 2`` of a batch.

    ``first[i]`` to ``first[i + 1]`` are the words of the i-th row; ``start`` and ``end`` are
    byte positions in ``data``.
    """

    row: int
    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    #: Per-word arrays that an operator adds for its own use.
    marks: tuple[np.ndarray, ...] = ()

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``length`` words from each word on, and whether so many are left in its row."""
        n = len(self.hash)
        out = np.zeros(n, np.uint64)
        for i in range(min(length, n)):
            out[:n - i] = out[:n - i] * _BASE + self.hash[i:]
        last = np.repeat(self.first[1:], np.diff(self.first))
        return mix(out), np.arange(n) + length <= last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the position where each starts; null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, starts.astype(np.int64)


def words_of(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """All words of all texts, in chunks of whole texts. ``lower`` hashes A-Z as a-z."""
    if not len(texts):
        return
    data, starts = text_bytes(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(starts, starts[row] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield _hashed(data[starts[row]:starts[stop]], starts[row:stop + 1] - starts[row], row, lower)
        row = stop


def _hashed(data: np.ndarray, rows: np.ndarray, row: int, lower: bool) -> Words:
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(row, data, np.zeros(len(rows), np.int64), none, none, np.zeros(0, np.uint64))
    inside = ~_SPACE[data]
    cut = np.zeros(size + 1, bool)
    cut[rows] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    start = np.flatnonzero(inside & (~before | cut[:size]))
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    up, down = _power_tables(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * up[:size], out=sums[1:])
    return Words(row, data, np.searchsorted(start, rows), start, end,
                 mix((sums[end] - sums[start]) * down[start]))
