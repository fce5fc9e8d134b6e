"""Token files: the ids of a corpus as flat unsigned integers, with 64-bit document offsets.

A folder holds shards. Each shard is three flat little-endian files: ``<name>.tokens`` with
the ids of its documents end to end (16 bits each if the vocabulary allows, else 32),
``<name>.offsets`` with n + 1 unsigned 64-bit positions, and ``<name>.docs`` with the n
document ids. The manifest lists the shards in ascending document order with their base, the
number of ids in all shards before it, so any document is found without reading the rest.
"""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.storage import new_name, open_folder, stored
from shopsight.llm.words import Words, words_of

MANIFEST = "first_doc long, shard string, item_bytes int, n_docs long, n_tokens long"
#: Words whose ids an encoder remembers before it starts afresh.
REMEMBERED_WORDS = 2_000_000
_MARK = "\x01"


class Encoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    A tokenizer that drops white space encodes each word for itself, so every distinct word
    is encoded once and its ids are copied from then on. Others encode whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.mark = self._encode([_MARK])[0]
        probe = ["one", "Two's", "3"]
        apart = sum(self._encode(probe), [])
        self.by_word = len(self.mark) == 1 and all(
            self._encode([text])[0] == apart for text in ("one Two's 3", " one\n Two's\t3 "))
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.used = np.zeros(1 << 20, self.dtype), 0
        self.starts, self.sizes = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words all at once, a mark between them, and remember their ids."""
        odd = [i for i, w in enumerate(words) if _MARK in w]
        if odd:  # words that hold the mark itself
            own = self._encode([words[i] for i in odd])
            self._remember(hashes[odd], np.array([len(x) for x in own]), np.array(sum(own, []), np.int64))
            rest = np.delete(np.arange(len(words)), odd)
            hashes, words = hashes[rest], [words[i] for i in rest]
        if words:
            flat = np.array(self._encode([f" {_MARK} ".join(words)])[0], np.int64)
            marks = np.flatnonzero(flat == self.mark[0])
            self._remember(hashes, np.diff(np.concatenate([[-1], marks, [len(flat)]])) - 1, np.delete(flat, marks))

    def _remember(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        at, ends = len(self.known), self.used + np.cumsum(sizes)
        while at + len(hashes) > len(self.starts):
            self.starts, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts[at:at + len(hashes)], self.sizes[at:at + len(hashes)] = ends - sizes, sizes
        self.used += len(ids)
        self.known.update(zip(hashes.tolist(), range(at, at + len(hashes))))

    def _places(self, keys: list[int]) -> np.ndarray:
        """Where the ids of each word are remembered; -1 for new words."""
        return np.fromiter(map(self.known.get, keys, itertools.repeat(-1)), np.int64, len(keys))

    def _words(self, words: Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        distinct, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        keys = distinct.tolist()
        at = self._places(keys)
        new = np.flatnonzero(at < 0)
        if len(new):
            raw = words.data.tobytes()
            spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())
            self._learn(distinct[new], [raw[a:b].decode() for a, b in spans])
            at = self._places(keys)
        at = at[which]
        sizes, starts = self.sizes[at], self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        stops = ends[words.first[1:]]
        return np.insert(flat, stops, end_id), np.diff(np.concatenate([[0], stops])) + 1

    def batches(self, texts: pa.Array, end_id: int):
        """Ids of consecutive texts end to end, ``end_id`` after each, and the count of each."""
        if self.by_word:
            for words in words_of(texts):
                yield self._words(words, end_id)
            return
        for start in range(0, len(texts), 256):
            ids = [x + [end_id] for x in self._encode([t or "" for t in texts.slice(start, 256).to_pylist()])]
            yield np.concatenate(ids).astype(self.dtype), np.array([len(x) for x in ids])


_ENCODERS: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    """The worker process's encoder for a file; its remembered words serve later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write token files to ``folder``, which every executor must reach, in ascending id
    order, and return the manifest: first_doc, shard, item_bytes, n_docs, n_tokens, base.

    ``tokenizer`` is a path that exists on every executor. Null and empty texts are written
    as the end id alone. Repeated rows are written as often as they occur; rows without an id
    come first, with document id -1. An empty table gives an empty manifest.
    """
    def run(batches):
        encoder, files, name, first, n_docs, n_tokens = _encoder(tokenizer), None, new_name(""), None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if files is None:
                system, root = open_folder(folder)
                system.create_dir(root, recursive=True)
                files = [system.open_output_stream(f"{root}/{name}.{kind}") for kind in ("tokens", "offsets", "docs")]
                files[1].write(np.zeros(1, "<u8").tobytes())
                first = batch.column(0)[0].as_py()
            files[2].write(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            for ids, counts in encoder.batches(batch.column(1), end_id):
                files[0].write(ids.astype(encoder.dtype).tobytes())
                files[1].write((n_tokens + np.cumsum(counts)).astype("<u8").tobytes())
                n_docs, n_tokens = n_docs + len(counts), n_tokens + len(ids)
        if files:
            for f in files:
                f.close()
            yield pa.RecordBatch.from_pylist([{"first_doc": first, "shard": name, "item_bytes": encoder.dtype.itemsize,
                                               "n_docs": n_docs, "n_tokens": n_tokens}], schema=schema)

    schema = pa.schema([("first_doc", pa.int64()), ("shard", pa.string()), ("item_bytes", pa.int32()),
                        ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shards = stored(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, MANIFEST), "token-manifest")
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(system: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the folder is mounted, else read."""
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    with system.open_input_stream(path) as f:
        return np.frombuffer(f.read(), dtype)


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per stored document: doc_id (null if it had none), start (ids of all documents
    before it), n_tokens, and ids_crc32 of its ids as little-endian 32-bit integers."""
    def run(batches):
        system, root = open_folder(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                path = f"{root}/{shard['shard']}"
                ids = _mapped(system, f"{path}.tokens", f"<u{shard['item_bytes']}")
                offsets, docs = _mapped(system, f"{path}.offsets", "<u8"), _mapped(system, f"{path}.docs", "<i8")
                for a in range(0, len(docs), 10_000):
                    cuts = offsets[a:a + 10_001].astype(np.int64)
                    crc = [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(cuts[:-1], cuts[1:])]
                    own = docs[a:a + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, pa.int64(), mask=own < 0), pa.array(shard["base"] + cuts[:-1]),
                         pa.array(np.diff(cuts)), pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One shard a task: the manifest is a small table in few files.
    return manifest.repartition(max(1, manifest.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
