"""Packing of tokenised documents into training sequences of a fixed length, by minimum bin slack.

A sequence is filled with the combination of remaining piece lengths that leaves the least
room, found by dynamic programming over a bitset of reachable sums. Pieces of equal length
are interchangeable, so the search runs on counts per length, and a combination serves as
many sequences as the counts allow. The search therefore takes equally long for any number of
documents. Spark then deals the pieces to the places found: a piece's rank among those of
its length, counted over all tasks, names its place.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.storage import stored
from shopsight.llm.token_files import Encoder


class Places(NamedTuple):
    """Places for consecutive pieces, all pieces being ordered by length: the pieces from
    ``first`` on fill ``each`` places a sequence, from ``sequence`` and ``offset`` on."""

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    each: np.ndarray


def fullest(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; long pieces are preferred."""
    reach, steps = 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        copies, left = 1, min(counts[length], room // length)
        while left:
            taken = min(copies, left)
            steps.append((reach, length, taken))
            reach |= reach << length * taken
            copies, left = copies * 2, left - taken
        reach &= (2 << room) - 1
        if reach >> room:
            break
    total, found = reach.bit_length() - 1, {}
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            total -= length * taken
            found[length] = found.get(length, 0) + taken
    return found


def plan_places(counts: Mapping[int, int], capacity: int) -> tuple[Places, int]:
    """Places for ``counts[n]`` pieces of each length n, and the number of sequences.

    Each sequence starts with the longest piece left and takes the combination that fills
    the rest best.
    """
    left = {n: c for n, c in sorted(counts.items()) if c}
    used = dict(zip(left, np.cumsum([0, *left.values()]).tolist()))
    rows, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[n] // c for n, c in chosen.items()), 0
        for length, each in chosen.items():
            rows.append((used[length], sequence, offset, each))
            used[length] += times * each
            offset += length * each
            left[length] -= times * each
            if not left[length]:
                del left[length]
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Places(*table.T), sequence


@functools.cache
def _encoder(path: str) -> Encoder:
    """The worker process's encoder for a file; its remembered words serve later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Documents as token ids, cut only where longer than ``capacity``: doc_id, piece (from 0), start
    (ids of the document before it), length, ids (little-endian unsigned 32-bit), and with
    writer and nth the piece's rank among those of its length that one task made."""
    def run(batches):
        encoder, writer = _encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            done = 0
            for ids, counts in encoder.batches(batch.column(1), end_id):
                pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(counts[doc] - start, capacity)
                order = np.argsort(length, kind="stable")
                lengths, first, own = np.unique(length[order], return_index=True, return_counts=True)
                nth = np.empty(len(doc), np.int64)
                nth[order] = np.arange(len(doc)) - np.repeat(first, own) + seen[length[order]]
                seen[lengths] += own
                flat = pa.py_buffer(ids.astype("<u4").tobytes())
                # The pieces follow each other without gaps, so their ends are the value offsets.
                ends = np.concatenate([[0], np.cumsum(length)]).astype("<i4") * 4
                values = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends.tobytes()), flat])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(done + doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     values, pa.array(np.full(len(doc), writer), pa.int32()), pa.array(nth)],
                    ["doc_id", "piece", "start", "length", "ids", "writer", "nth"])
                done += len(counts)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary, writer int, nth long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens: doc_id, piece, start, length,
    ids, sequence_id and offset of each piece.

    ``tokenizer`` is a path that exists on every executor. Each document is followed by
    ``end_id``, so null and empty texts give that id alone. Repeated rows are packed each;
    rows without an id keep a null id. An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "token-pieces")
    made = pieces.groupBy("length", "writer").agg(F.count(F.lit(1)).alias("made"))
    before = Window.partitionBy("length").orderBy("writer").rowsBetween(Window.unboundedPreceding, -1)
    # One row per length and task; stored, it has a known size and is broadcast only if small.
    ranks = stored(made.select(F.col("length").alias("of_length"), F.col("writer").alias("of_writer"), "made",
                               F.coalesce(F.sum("made").over(before), F.lit(0)).alias("earlier")), "piece-ranks")
    counts = {r.of_length: r.n for r in ranks.groupBy("of_length").agg(F.sum("made").alias("n")).collect()}
    places, _ = plan_places(counts, capacity)
    shorter = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        shorter[length + 1:] += n

    def run(batches):
        for batch in batches:
            column = {n: batch.column(n).to_numpy() for n in ("length", "nth", "earlier")}
            at = shorter[column["length"]] + column["earlier"] + column["nth"]
            place = np.searchsorted(places.first, at, side="right") - 1
            turn, copy = np.divmod(at - places.first[place], places.each[place])
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + [pa.array(places.sequence[place] + turn),
                                     pa.array(places.offset[place] + copy * column["length"])], names)

    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    ranked = pieces.join(ranks, (F.col("length") == F.col("of_length")) & (F.col("writer") == F.col("of_writer")))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.select(*names[:5], "nth", "earlier").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, n_tokens and ids, from all their pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def packing_report(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """Where each piece was packed, with a CRC-32 of its ids instead of the ids."""
    packed = pack_documents(docs, tokenizer, **options)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
