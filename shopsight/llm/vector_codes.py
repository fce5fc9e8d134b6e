"""Vector compression: each vector becomes one small code per part, by ball k-means.

Vectors are cut into equal parts, and each part position learns its own codebook. An entry and
the parts assigned to it form a ball. Only entries nearer than the ball's diameter are its
neighbours. A part in the ball's core, nearer to its entry than half the way to any
neighbour, keeps its entry without further work; farther out, in ring after ring, one more
neighbour comes into question. All distances are whole numbers, so the result is exact.

Assignments are stored with the vectors and renewed every few rounds. Balls made of older
assignments are wider, which costs time but changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.storage import free_name, stored
from shopsight.llm.vectors import as_chunk, summed, travelling, usable, whole_numbers

#: Rounds after which the stored assignments are renewed.
RENEW = 3


class Codes(NamedTuple):
    """``rows``: the carried columns, code (one byte per part) and error (squared distance to
    the coded vector). ``books``: entries by part, entry and position, as whole numbers."""

    rows: DataFrame
    books: np.ndarray


def _squares(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


def nearest_entries(parts: np.ndarray, entry: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` to each part (the lower one on ties), and its squared distance.

    ``entry`` assigns each part to a ball; any assignment gives the same result.
    """
    own = _squares(parts - book[entry])
    found, best = entry.astype(np.int64), own.copy()
    apart = _squares(book[:, None] - book[None])
    for ball in np.unique(entry).tolist():
        members = np.flatnonzero(entry == ball)
        members = members[np.argsort(-own[members])]
        # An entry can be as near as the part's own only within twice that distance of it.
        inward = -4 * own[members]
        for other in np.argsort(apart[ball], kind="stable").tolist():
            if other == ball:
                continue
            ring = members[:np.searchsorted(inward, -apart[ball, other], side="right")]
            if not len(ring):
                break
            distance = _squares(parts[ring] - book[other])
            closer = (distance < best[ring]) | ((distance == best[ring]) & (other < found[ring]))
            found[ring[closer]], best[ring[closer]] = other, distance[closer]
    return found, best


def _read(chunk: dict, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Parts (position, vector, component) and assignments (position, vector) of a chunk."""
    count, _, width = shape
    parts = np.frombuffer(chunk["parts"], f"<i{chunk['item'][0]}").reshape(count, -1, width)
    return parts.astype(np.int64), np.frombuffer(chunk["codes"], np.uint8).reshape(count, -1)


def _pack(parts: np.ndarray, codes: np.ndarray) -> dict[str, bytes]:
    item = next(n for n in (2, 4, 8) if not parts.size or np.abs(parts).max() < 1 << (8 * n - 1))
    return {"parts": parts.astype(f"<i{item}").tobytes(), "codes": codes.astype(np.uint8).tobytes(), "item": bytes([item])}


def _assign(parts: np.ndarray, codes: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = [nearest_entries(p, c, b) for p, c, b in zip(parts, codes, books)]
    return np.array([f[0] for f in found]), np.array([f[1] for f in found])


def _moved(chunks: DataFrame, books: np.ndarray, active: list[int]) -> np.ndarray:
    """The codebooks after one round; only ``active`` part positions can still change."""
    count, size, width = books.shape

    def run(rows):
        totals = np.zeros((count, size, width + 1), np.int64)
        for chunk in rows:
            parts, codes = _read(chunk, books.shape)
            for at in active:
                entry, _ = nearest_entries(parts[at], codes[at], books[at])
                np.add.at(totals[at, :, :width], entry, parts[at])
                totals[at, :, width] += np.bincount(entry, minlength=size)
        return totals.ravel()

    totals = summed(chunks.select("parts", "codes", "item"), run, books.size + count * size)
    moved = books.copy()
    for at in active:
        for entry in range(size):
            start = (at * size + entry) * (width + 1)
            *sums, members = totals[start:start + width + 1]
            if members:
                moved[at, entry] = [s // members for s in sums]
    return moved


def compress(vectors: DataFrame, factor: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6,
             id_col: str = "vec_id", vector_col: str = "embedding", carry: Sequence[str] = ()) -> Codes:
    """Codes of all vectors and the codebooks they refer to; ``carry`` names further columns
    to return.

    Components become ``floor(factor * x)``. Codebooks start as the parts of the ``entries``
    smallest ids (fewer if there are fewer; at most 256) and are moved to the floored means of their parts
    ``rounds`` times; entries without parts stay. Vectors that are null, empty or hold a null
    or non-finite component are left out, as are those whose length differs from that of the
    smallest id. Where ``parts`` doesn't divide the length, zeros fill the last part. Rows
    without an id never start an entry. Repeated rows are coded each. An empty table gives no
    rows and no entries.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"entries must be from 1 to 256, not {entries}")
    columns = [id_col, *carry]
    travel, lists, singles = travelling(vectors, columns)
    rows = vectors.select(*travel, F.col(vector_col).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    named = rows.where("c0 is not null").orderBy("c0", "vector").select("vector")
    smallest = named.first()
    dims = len(smallest.vector) if smallest else 1
    starts = [r.vector for r in named.where(F.size("vector") == dims).limit(entries).collect()]
    names = [*columns, free_name("code", vectors.select(*columns)), free_name("error", vectors.select(*columns))]
    padded = -(-dims // parts) * parts

    def cut(array: pa.Array) -> np.ndarray:
        whole = whole_numbers(array, dims, factor)
        whole = np.pad(whole, ((0, 0), (0, padded - dims)))
        return np.ascontiguousarray(whole.reshape(len(whole), parts, -1).transpose(1, 0, 2))

    books = cut(pa.array(starts or [[0.0]], pa.list_(pa.float64())))

    def begin(batches):
        for batch in batches:
            if batch.num_rows:
                own = cut(batch.column(len(columns)))
                codes, _ = _assign(own, np.zeros(own.shape[:2], np.int64), books)
                yield as_chunk(batch.columns[:len(columns)], _pack(own, codes))

    data = "parts binary, codes binary, item binary"
    chunks = stored(rows.where(F.size("vector") == dims).mapInArrow(begin, f"{lists}, {data}"), "vector-chunks")

    def renew(books):
        def run(batches):
            for batch in batches:
                for i, chunk in enumerate(batch.select(["parts", "codes", "item"]).to_pylist()):
                    own, codes = _read(chunk, books.shape)
                    yield as_chunk([c[i].values for c in batch.columns[:len(columns)]],
                                   _pack(own, _assign(own, codes, books)[0]))
        return run

    active = list(range(parts))
    for turn in range(rounds if starts else 0):
        if turn and turn % RENEW == 0:
            chunks = stored(chunks.mapInArrow(renew(books), f"{lists}, {data}"), "vector-chunks")
        moved = _moved(chunks, books, active)
        # A codebook that a round leaves as it is stays so for good.
        active = [at for at in active if (moved[at] != books[at]).any()]
        books = moved
        if not active:
            break

    def finish(batches):
        for batch in batches:
            for i, chunk in enumerate(batch.select(["parts", "codes", "item"]).to_pylist()):
                codes, errors = _assign(*_read(chunk, books.shape), books)
                code = codes.T.astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [c[i].values for c in batch.columns[:len(columns)]]
                    + [pa.array([row.tobytes() for row in code], pa.binary()), pa.array(errors.sum(0), pa.int64())],
                    [f"c{j}" for j in range(len(columns))] + ["code", "error"])

    coded = chunks.mapInArrow(finish, f"{singles}, code binary, error long").toDF(*names)
    return Codes(coded, books if starts else books[:, :0])


def compression_report(vectors: DataFrame, label_col: str = "label", **options) -> DataFrame:
    """Each vector's code as hex digits, its error, the error summed over the vectors with the
    same label (null being one label), and a SHA-256 of all codebooks, to tell versions apart.

    Takes the options of ``compress`` and treats odd rows as it does.
    """
    coded, books = compress(vectors, carry=[label_col], **options)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = stored(coded.toDF("vec_id", "label", "code", "error"), "vector-codes")
    # Stored, the totals have a known size: Spark broadcasts them only if they are small.
    totals = stored(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return (rows.join(totals, rows["label"].eqNullSafe(totals["of"]))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
