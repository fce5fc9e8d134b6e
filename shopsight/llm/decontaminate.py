"""Benchmark passages inside documents, found even with words changed, lost or added.

Texts are compared as sequences of lower-cased words by edit distance. A passage may start at
any word of a document:

1. An item that allows k edits is cut into k + 1 pieces. Each edit changes at most one piece, so
   every occurrence holds one of them unchanged, wherever the edits sit.
2. Where a piece is found, an edit makes at most one word and two word pairs foreign to the
   benchmark. Places with more than the edits allowed explain are dropped; this loses nothing.
3. The exact edit distance decides, from a bit-parallel table with one column per word.

The benchmark is the stated query set: it goes to the executors in blocks of bounded size, and
each block is matched against all documents in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.words import Words, mix, words_of

#: Edits allowed for each hundred words of an item.
MAX_EDIT_PERCENT = 20
BLOCK_ITEMS = 10_000
#: Places of pieces looked at together.
PLACES_AT_ONCE = 1 << 20


def edit_distances(item: list[int], text: list[int], anchored: bool = False) -> list[int]:
    """Fewest word edits between ``item`` and a part of ``text`` that ends with each of its words.
    The part starts anywhere, or with the first word if ``anchored``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    # Bits tell where a column of the distance table rises and falls from one row to the next.
    every, last = (1 << len(item)) - 1, len(item) - 1
    rises, falls, edits, out = every, 0, len(item), []
    for word in text:
        same = places.get(word, 0)
        across = (((same & rises) + rises) ^ rises) | same
        up, down = falls | (every & ~(across | rises)), rises & across
        edits += (up >> last & 1) - (down >> last & 1)
        up, down = (up << 1 | anchored) & every, down << 1 & every
        rises, falls = down | (every & ~(same | falls | up)), up & (same | falls)
        out.append(edits)
    return out


class _Listed:
    """Tells which hashes occur in a list."""

    def __init__(self, parts: list[np.ndarray]):
        self.values = np.unique(np.concatenate([np.zeros(1, np.uint64), *parts]))
        # A table over 22 bits of the hash settles most cases without a search.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.values >> np.uint64(42)] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        known = self.maybe[hashes >> np.uint64(42)]
        at = np.flatnonzero(known)
        near = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        known[at] = self.values[near] == hashes[at]
        return known

    def foreign_before(self, hashes: np.ndarray) -> np.ndarray:
        """How many hashes before each position, and in all, are not listed."""
        return np.concatenate([[0], np.cumsum(~self.holds(hashes))])


class Matcher:
    """A block of benchmark items, ready to be looked for in batches of texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.words = [], []
        #: Length of a piece -> hash, item and position in the item of each such piece.
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        texts = pa.array([t for _, t in items], pa.string())
        for words in words_of(texts, lower=True):
            hashes: dict[int, np.ndarray] = {}
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                if a == b:
                    continue
                cuts = np.linspace(0, b - a, (b - a) * MAX_EDIT_PERCENT // 100 + 2).astype(int).tolist()
                for start, end in zip(cuts, cuts[1:]):
                    if end - start not in hashes:
                        hashes[end - start] = words.sequences(end - start)[0]
                    pieces.setdefault(end - start, []).append((int(hashes[end - start][a + start]), len(self.ids), start))
                self.ids.append(items[words.row + i][0])
                self.words.append(words.hash[a:b])
        self.known_words = _Listed(self.words)
        self.known_pairs = _Listed([mix(w[:-1] + mix(w[1:])) for w in self.words])
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.edits = self.sizes * MAX_EDIT_PERCENT // 100
        self.pieces = {}
        for length, own in pieces.items():
            own.sort()
            hashed = np.array([p[0] for p in own], np.uint64)
            self.pieces[length] = (_Listed([hashed]), hashed, np.array([p[1:] for p in own], np.int64))
        self.word_lists = [w.tolist() for w in self.words]

    def _places(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Items of which a piece is found, the word where it is found, and its position in the item."""
        for length, (listed, hashed, owners) in self.pieces.items():
            hashes, whole = words.sequences(length)
            at = np.flatnonzero(listed.holds(hashes) & whole)
            low = np.searchsorted(hashed, hashes[at])
            count = np.searchsorted(hashed, hashes[at], "right") - low
            before = np.concatenate([[0], np.cumsum(count)])
            a = 0
            while a < len(at):
                b = max(a + 1, int(np.searchsorted(before, before[a] + PLACES_AT_ONCE, "right")) - 1)
                nth = np.arange(before[a], before[b]) - np.repeat(before[a:b], count[a:b])
                item, offset = owners[np.repeat(low[a:b], count[a:b]) + nth].T
                yield item, np.repeat(at[a:b], count[a:b]), offset
                a = b

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Matches as (row, item id, first word, words, edits): for each row and item the one
        with fewest edits, the first of equals and its shortest form."""
        found = []
        for words in words_of(texts, lower=True) if self.words else ():
            if len(words.hash):
                found += self._find(words)
        return found

    def _find(self, words: Words) -> list[tuple[int, int, int, int, int]]:
        foreign = self.known_words.foreign_before(words.hash)
        pairs = self.known_pairs.foreign_before(mix(words.hash[:-1] + mix(words.hash[1:])))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for item, at, offset in self._places(words):
            row = np.searchsorted(words.first, at, "right") - 1
            # Every occurrence around the piece covers the words from ``a`` to ``b``.
            start, edits = at - offset, self.edits[item]
            a, b = start + edits, start + self.sizes[item] - edits
            inside = (a >= words.first[row]) & (b <= words.first[row + 1])
            item, row, start, edits, a, b = (x[inside] for x in (item, row, start, edits, a, b))
            likely = (foreign[b] - foreign[a] <= edits) & (pairs[b - 1] - pairs[a] <= 2 * edits)
            for i, r, s in np.unique(np.stack([item, row, start])[:, likely], axis=1).T.tolist():
                self._verify(words, r, s, i, best)
        return [(words.row + row, self.ids[item], first, size, edits)
                for (row, item), (edits, first, size) in sorted(best.items())]

    def _verify(self, words: Words, row: int, start: int, item: int, best: dict) -> None:
        own, most = self.word_lists[item], int(self.edits[item])
        first, last = int(words.first[row]), int(words.first[row + 1])
        low = max(first, start - most)
        text = words.hash[low:min(last, start + len(own) + most)].tolist()
        # Words in common, order aside, bound the distance from below.
        there = set(text)
        if sum(w in there for w in own) < len(own) - most:
            return
        # Read backwards, a part ends with the word where it starts.
        by_start = edit_distances(own[::-1], text[::-1])[::-1]
        edits = min(by_start)
        at = by_start.index(edits)
        known = best.get((row, item))
        if edits > most or known and known[:2] <= (edits, low + at - first):
            return
        size = edit_distances(own, text[at:], anchored=True).index(edits) + 1
        best[row, item] = (edits, low + at - first, size)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str):
    """Matchers of at most BLOCK_ITEMS items each."""
    block = []
    for row in benchmark.select(F.col(item_col).cast("long"), F.col(text_col)).where(F.col(text_col).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == BLOCK_ITEMS:
            yield Matcher(block)
            block = []
    if block:
        yield Matcher(block)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items found in documents: id_col, item_id, first_word (position from 0),
    n_words and n_edits of the closest occurrence.

    Documents without a match have no row. Null and empty texts match nothing, on either side.
    Repeated rows are searched one by one.
    """
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, item_id long, first_word long, n_words long, n_edits long"
    rows = docs.select(F.col(id_col), F.col(text_col).alias("searched_text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for matcher in _blocks(benchmark, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(matcher)

        def run(batches, shared=shared):
            for batch in batches:
                hits = shared.value.find(batch.column(1))
                ids = batch.column(0).take(pa.array([h[0] for h in hits], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([h[k] for h in hits], pa.int64()) for k in range(1, 5))],
                                                 [id_col, "item_id", "first_word", "n_words", "n_edits"])

        found = found.union(rows.mapInArrow(run, schema))
    return found


def uncontaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found, with the columns of ``docs``."""
    at = docs.columns.index(text_col)
    for matcher in _blocks(benchmark, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(matcher)

        def run(batches, shared=shared):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[h[0] for h in shared.value.find(batch.column(at))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
