"""Passages that repeat across documents, found with FM-indexes over shards of passages.

A window is 13 consecutive words. Its anchor is the smallest hash of the seven-word sequences
in it, so equal windows have equal anchors wherever they occur. Only stretches of text whose
anchor occurs in several documents are looked at further:

* Stretches go to shards by anchor, each distinct one once, with the smallest document id.
* A shard's stretches are indexed by their Burrows-Wheeler transform in a wavelet matrix.
* The stretches are then streamed through backward search. For each position it tells which
  part of the suffix order matches the last 13 words, and so the first document that has them.

Words covered by a window that also starts in a document with a smaller id are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.storage import stored
from shopsight.llm.words import Words, words_of

WINDOW_WORDS = 13
ANCHOR_WORDS = 7
#: Words of distinct stretches after which a shard is closed at the next anchor.
SHARD_WORDS = 200_000
#: Distinct stretches that a task remembers to leave out repeats.
HELD_STRETCHES = 50_000


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words at which a window starts, and each window's anchor."""
    n = len(words.hash) - WINDOW_WORDS + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, _ = words.sequences(ANCHOR_WORDS)
    span, width = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    last = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(n) + WINDOW_WORDS <= last[:n])
    return starts, least[starts].view(np.int64)


def _runs(starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of adjacent windows with one anchor."""
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1)]) if len(keys) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    return first, np.concatenate([first[1:], [len(keys)]])[:len(first)] - 1


class FmIndex:
    """Full-text index of a word sequence for patterns of up to 16 words.

    Suffixes are ordered by their first 16 words, which is all that such patterns can tell
    apart. The wavelet matrix has one bit vector per bit of a word number.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        order = text.astype(np.int64)
        for step in (1, 2, 4, 8):
            after = np.zeros(n, np.int64)
            after[:n - step] = order[step:] + 1
            order = np.unique(order * (after.max(initial=0) + 1) + after, return_inverse=True)[1]
        self.suffixes = np.argsort(order, kind="stable")
        self.size = n
        column = text[self.suffixes - 1]
        self.counts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.bits = max(int(text.max(initial=0)).bit_length(), 1)
        self.ones, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            up = (column >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(up)]))
            self.zeros.append(n - int(up.sum()))
            column = np.concatenate([column[~up], column[up]])
        self.origin = self._descend(np.arange(len(self.counts) - 1), np.zeros(len(self.counts) - 1, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level in range(self.bits):
            ones = self.ones[level][at]
            at = np.where(symbols >> (self.bits - 1 - level) & 1, self.zeros[level] + ones, at - ones)
        return at

    def search(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Part of the suffix order whose suffixes begin with the ``length`` words of ``text``
        before each of ``ends``; it is empty where they do not occur."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for back in range(1, length + 1):
            symbols = text[ends - back]
            start = self.counts[symbols] - self.origin[symbols]
            low, high = start + self._descend(symbols, low), start + self._descend(symbols, high)
        return low, high


def first_documents(texts: pa.Array, ids: np.ndarray) -> list[np.ndarray]:
    """For each stretch, the smallest id in ``ids`` of a stretch holding each of its windows."""
    hashes, sizes = [], []
    for words in words_of(texts):
        hashes.append(words.hash)
        sizes.append(np.diff(words.first))
    hashes, sizes = np.concatenate(hashes), np.concatenate(sizes)
    # Word number 0 separates stretches, so no window runs from one into the next.
    text = np.zeros(len(hashes) + len(sizes), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    place = np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes)
    text[place] = np.unique(hashes, return_inverse=True)[1] + 1
    index = FmIndex(text)
    begin = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    n_windows = sizes - WINDOW_WORDS + 1
    offsets = np.concatenate([[0], np.cumsum(n_windows)])
    ends = np.repeat(begin - offsets[:-1], n_windows) + np.arange(offsets[-1]) + WINDOW_WORDS
    low, high = index.search(text, ends, WINDOW_WORDS)
    parts, which = np.unique(low, return_inverse=True)
    stops = np.zeros(len(parts), np.int64)
    stops[which] = high
    by_suffix = np.append(ids[owner[index.suffixes]], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(by_suffix, np.stack([parts, stops], 1).ravel())[::2]
    return np.split(least[which], offsets[1:-1])


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=16).digest()


def _scan(docs: DataFrame) -> DataFrame:
    """id, n_words and kept_sha256 of the whole text of each document."""
    def run(batches):
        for batch in batches:
            for words in words_of(batch.column(1)):
                rows = len(words.first) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, rows), pa.array(np.diff(words.first)),
                     pa.array([_kept_sha256(words, i, None) for i in range(rows)])], ["id", "n_words", "sha"])

    return docs.mapInArrow(run, "id long, n_words long, sha string")


def _kept_sha256(words: Words, row: int, keep: np.ndarray | None) -> str:
    """SHA-256 of the words of a row, or of those that ``keep`` marks, joined by one space."""
    a, b = words.first[row], words.first[row + 1]
    if a == b:
        return hashlib.sha256(b"").hexdigest()
    text = words.data[words.start[a]:words.end[b - 1]].tobytes()
    kept = text.split()
    return hashlib.sha256(b" ".join(kept if keep is None else [w for w, k in zip(kept, keep) if k])).hexdigest()


def _anchor_rows(docs: DataFrame) -> DataFrame:
    """Anchors of each document, once each: id, anchor and apart.

    Within a batch, the first and last document with an anchor tell the others that it is
    shared. Those between have their own id in ``apart`` (else null), so that the documents of a
    very common passage need not meet.
    """
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for words in words_of(batch.column(1)):
                starts, keys = anchors(words)
                first, _ = _runs(starts, keys)
                found.append((ids[np.searchsorted(words.first, starts[first], "right") - 1 + words.row], keys[first]))
            own, keys = map(np.concatenate, zip(*found))
            order = np.lexsort((own, keys))
            own, keys = own[order], keys[order]
            new_key = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
            once = new_key | np.concatenate([[True], own[1:] != own[:-1]])[:len(keys)]
            own, keys, new_key = own[once], keys[once], new_key[once]
            ends = new_key | np.concatenate([new_key[1:], [True]])[:len(keys)]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(keys, pa.int64()), pa.array(own, pa.int64(), mask=ends)],
                                             ["id", "anchor", "apart"])

    return docs.where("id is not null").mapInArrow(run, "id long, anchor long, apart long")


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """id and those of its anchors that documents with other ids have too."""
    alike = Window.partitionBy("anchor", "apart")
    rows = _anchor_rows(docs).select("*", F.min("id").over(alike).alias("low"), F.max("id").over(alike).alias("high"))
    return rows.where("apart is not null or low < high").select("id", "anchor")


def _shared_stretches(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, str, int, int, int]]:
    """Stretches of text around shared anchors: anchor, digest, text, id, first word and words."""
    ids, shared = batch.column(0).to_numpy(), batch.column(2)
    for words in words_of(batch.column(1)):
        starts, keys = anchors(words)
        first, last = _runs(starts, keys)
        rows = np.searchsorted(words.first, starts[first], "right") - 1
        raw, seen, listed = words.data.tobytes(), -1, frozenset()
        for a, b, row in zip(first.tolist(), last.tolist(), rows.tolist()):
            if row != seen:
                seen, listed = row, frozenset(shared[words.row + row].as_py())
            key = int(keys[a])
            if key in listed:
                i, j = int(starts[a]), int(starts[b]) + WINDOW_WORDS - 1
                text = b" ".join(raw[words.start[i]:words.end[j]].split()).decode()
                yield key, _digest(text), text, int(ids[words.row + row]), i - int(words.first[row]), j - i + 1


def _places(affected: DataFrame) -> DataFrame:
    """Where the stretches stand: stretch_id, id and first word."""
    def run(batches):
        for batch in batches:
            found = [(digest, own, at) for _, digest, _, own, at, _ in _shared_stretches(batch)]
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))],
                                             ["stretch_id", "id", "at"])

    return affected.mapInArrow(run, "stretch_id binary, id long, at long")


def _distinct(affected: DataFrame) -> DataFrame:
    """Each distinct stretch once, with the smallest id that has it, dealt by anchor.

    Repeats are left out before the stretches are dealt, so that the text is shuffled once.
    """
    names = ["anchor", "stretch_id", "stretch", "n_words", "id"]

    def rows(held: dict[bytes, list]) -> pa.RecordBatch:
        columns = zip(*((key, digest, text, size, own) for digest, (key, text, size, own) in held.items())) if held else [[]] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.string(), pa.int64(), pa.int64()))], names)

    def run(batches):
        held: dict[bytes, list] = {}
        for batch in batches:
            for key, digest, text, own, _, size in _shared_stretches(batch):
                known = held.setdefault(digest, [key, text, size, own])
                known[3] = min(known[3], own)
                if len(held) >= HELD_STRETCHES:
                    yield rows(held)
                    held = {}
        yield rows(held)

    found = affected.mapInArrow(run, "anchor long, stretch_id binary, stretch string, n_words long, id long")
    return (found.repartition("anchor").groupBy("anchor", "stretch_id")
            .agg(F.first("stretch").alias("stretch"), F.first("n_words").alias("n_words"), F.min("id").alias("id")))


def _searched(distinct: DataFrame) -> DataFrame:
    """First document of each window of each distinct stretch, one index per shard."""
    def shard(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        found = first_documents(table["stretch"], table["id"].to_numpy())
        return pa.RecordBatch.from_arrays([table["stretch_id"].combine_chunks(), pa.array(found, pa.list_(pa.int64()))],
                                          ["stretch_id", "first_ids"])

    def run(batches) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            offsets = np.concatenate([[0], np.cumsum(batch.column(3).to_numpy())])
            at = 0
            for cut in cuts[:-1]:
                new = cut > 0 or (held and held[-1].column(0)[-1].as_py() != keys[0])
                if new and size + offsets[cut] - offsets[at] >= SHARD_WORDS:
                    held.append(batch.slice(at, cut - at))
                    yield shard([b for b in held if b.num_rows])
                    held, size, at = [], 0, cut
            held.append(batch.slice(at))
            size += offsets[-1] - offsets[at]
            held = [b for b in held if b.num_rows]
        if held:
            yield shard(held)

    return distinct.sortWithinPartitions("anchor").mapInArrow(run, "stretch_id binary, first_ids array<long>")


def _cut(affected: DataFrame) -> DataFrame:
    """n_removed and kept_sha256 of documents with windows to remove (``removed``)."""
    def run(batches):
        for batch in batches:
            for words in words_of(batch.column(1)):
                rows = len(words.first) - 1
                n_removed, kept = [], []
                for i in range(rows):
                    size = int(words.first[i + 1] - words.first[i])
                    starts = np.array(batch.column(2)[words.row + i].as_py(), np.int64)
                    marks = np.zeros(size + WINDOW_WORDS + 1, np.int64)
                    np.add.at(marks, starts, 1)
                    np.add.at(marks, starts + WINDOW_WORDS, -1)
                    keep = np.cumsum(marks)[:size] == 0
                    n_removed.append(size - int(keep.sum()))
                    kept.append(_kept_sha256(words, i, keep))
                whole = [_kept_sha256(words, i, None) for i in range(rows)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.row, rows), pa.array(whole),
                                                  pa.array(n_removed, pa.int64()), pa.array(kept)], ["id", "sha", "n_removed", "kept"])

    return affected.mapInArrow(run, "id long, sha string, n_removed long, kept string")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages that an earlier document has: id_col, n_words, n_removed and
    kept_sha256 (of the words kept, joined by one space).

    Null and empty texts have no words. A passage repeated within one document only, or in
    rows that share an id, stays. Rows without an id are neither cut nor a reason to cut.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hits = _shared_anchors(texts).groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    affected = stored(texts.join(hits, "id").select("id", "text", "anchors"), "passages-affected", free_shuffles=True)
    places = _places(affected)
    firsts = _searched(_distinct(affected))
    windows = (places.join(firsts, "stretch_id")
               .select("id", F.filter(F.transform("first_ids", lambda f, i: F.when(f < F.col("id"), F.col("at") + i)),
                                      lambda p: p.isNotNull()).alias("removed")).where(F.size("removed") > 0)
               .groupBy("id").agg(F.flatten(F.collect_list("removed")).alias("removed")))
    windows = stored(windows, "passages-windows", free_shuffles=True)
    cut = _cut(affected.select("id", "text").join(windows, "id")).distinct().toDF("cut_id", "cut_sha", "n_removed", "kept")
    whole = _scan(texts)
    return (whole.join(cut, (F.col("id") == F.col("cut_id")) & (F.col("sha") == F.col("cut_sha")), "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("kept", "sha").alias("kept_sha256")))
