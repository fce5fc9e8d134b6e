"""Centroid clustering over dictionaries of subvectors.

Each chunk of vectors is encoded once and without loss: neighbouring dimensions form blocks,
each block has a dictionary of its distinct subvectors, and a vector is the row of its codes.
A round measures every distinct subvector against every centroid once. A vector's squared
distance is then the sum of the entries that its codes point to, and the new centroids come
from counting codes per cluster. All arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.storage import stored
from shopsight.llm.vectors import LONGEST, as_chunk, summed, travelling, usable, whole_numbers


class Block(NamedTuple):
    """Distinct subvectors of some neighbouring dimensions, and each vector's code for them."""

    values: np.ndarray
    codes: np.ndarray


def _joined(left: Block, right: Block) -> Block:
    pairs, codes = np.unique(left.codes * len(right.values) + right.codes, return_inverse=True)
    a, b = np.divmod(pairs, len(right.values))
    return Block(np.concatenate([left.values[a], right.values[b]], axis=1), codes)


def encode(vectors: np.ndarray) -> list[Block]:
    """Dictionaries for blocks of dimensions, from whole-number vectors (a row each).

    Blocks start as single dimensions. Two neighbours become one block as long as the larger
    dictionary costs less to measure than the look-up it saves for every vector.
    """
    blocks = [Block(values[:, None], codes) for values, codes in
              (np.unique(column, return_inverse=True) for column in vectors.T)]
    while True:
        merged: list[Block] = []
        at = 0
        while at < len(blocks):
            if at + 1 < len(blocks):
                both = _joined(blocks[at], blocks[at + 1])
                if both.values.size - blocks[at].values.size - blocks[at + 1].values.size < len(vectors):
                    merged.append(both)
                    at += 2
                    continue
            merged.append(blocks[at])
            at += 1
        if len(merged) == len(blocks):
            return blocks
        blocks = merged


def _pack(blocks: list[Block]) -> dict[str, bytes]:
    shapes = np.array([b.values.shape for b in blocks], "<i8")
    small = max(len(b.values) for b in blocks) <= 1 << 16
    return {"shapes": shapes.tobytes(), "values": np.concatenate([b.values.ravel() for b in blocks]).astype("<i8").tobytes(),
            "codes": np.array([b.codes for b in blocks]).astype("<u2" if small else "<u4").tobytes(),
            "item": b"\2" if small else b"\4"}


def _unpack(chunk: dict) -> list[Block]:
    shapes = np.frombuffer(chunk["shapes"], "<i8").reshape(-1, 2)
    values = np.split(np.frombuffer(chunk["values"], "<i8"), np.cumsum(shapes.prod(1))[:-1])
    codes = np.frombuffer(chunk["codes"], f"<u{chunk['item'][0]}").reshape(len(shapes), -1)
    return [Block(v.reshape(s), c) for v, s, c in zip(values, shapes, codes)]


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the smaller number on ties) and squared distance."""
    total, first = np.zeros((len(blocks[0].codes), len(centroids)), np.int64), 0
    for block in blocks:
        width = block.values.shape[1]
        difference = block.values[:, None] - centroids[None, :, first:first + width]
        total += np.einsum("abi,abi->ab", difference, difference)[block.codes]
        first += width
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(blocks: list[Block], cluster: np.ndarray, k: int) -> np.ndarray:
    """Component sums per cluster: how often each code occurs in it times its subvector."""
    parts = []
    for block in blocks:
        n = len(block.values)
        parts.append(np.bincount(cluster * n + block.codes, minlength=k * n).reshape(k, n) @ block.values)
    return np.concatenate(parts, axis=1)


def _round(chunks: DataFrame, centroids: np.ndarray) -> tuple[list[list[int]], list[int], list[int]]:
    """Per centroid: component sums, number of vectors, and summed squared distance."""
    k, dims = centroids.shape

    def run(rows):
        totals = np.zeros((k, dims + 3), np.int64)
        for chunk in rows:
            blocks = _unpack(chunk)
            cluster, distance = nearest(blocks, centroids)
            totals[:, :dims] += _sums(blocks, cluster, k)
            totals[:, dims] += np.bincount(cluster, minlength=k)
            # Distances are summed in halves, so that no sum leaves 64 bits.
            np.add.at(totals[:, dims + 1], cluster, distance >> 32)
            np.add.at(totals[:, dims + 2], cluster, distance & 0xFFFFFFFF)
        return totals.ravel()

    flat = summed(chunks.select("shapes", "values", "codes", "item"), run, k * (dims + 3))
    rows = [flat[i:i + dims + 3] for i in range(0, len(flat), dims + 3)]
    return [r[:dims] for r in rows], [r[dims] for r in rows], [(r[-2] << 32) + r[-1] for r in rows]


def cluster_vectors(vectors: DataFrame, dims: int = 64, k: int = 8, rounds: int = 10, factor: int = 1024,
                    seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding",
                    carry: Sequence[str] = ()) -> DataFrame:
    """Cluster of each vector: vec_id, the ``carry`` columns, cluster, distance (squared), cluster_inertia
    and inertia (distances summed over the cluster and over all), and centroid_sha256.

    Components become ``floor(factor * x)``. Centroids start as the ``k`` vectors whose ids
    have the smallest SHA-256 together with ``seed`` (fewer if there are fewer vectors) and move to the floored means of their
    vectors ``rounds`` times; one without vectors stays. Vectors that are null, hold a null
    or non-finite component, or have another number of components than ``dims`` are left
    out. Repeated rows count each; rows without an id join a cluster but never start one. An empty table gives no rows.
    Sums beyond 64 bits are given as the largest long.
    """
    columns = [id_col, *carry]
    travel, lists, singles = travelling(vectors, columns)
    rows = (vectors.select(*travel, F.col(vector_col).cast("array<double>").alias("vector"))
            .where((F.size("vector") == dims) & usable(F.col("vector"))))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("c0").cast("string")), 256)
    first = rows.where("c0 is not null").orderBy(key, "vector").select("vector").limit(k).collect()
    if first:
        centroids = whole_numbers(pa.array([r.vector for r in first], pa.list_(pa.float64())), dims, factor)
    else:
        centroids = np.zeros((1, dims), np.int64)

    def begin(batches):
        for batch in batches:
            if batch.num_rows:
                yield as_chunk(batch.columns[:-1], _pack(encode(whole_numbers(batch.column(len(columns)), dims, factor))))

    chunks = stored(rows.mapInArrow(begin, f"{lists}, shapes binary, values binary, codes binary, item binary"),
                    "encoded-vectors")
    for _ in range(rounds):
        sums, members, _ = _round(chunks, centroids)
        moved = np.array([[s // n for s in own] if n else old for own, n, old in zip(sums, members, centroids.tolist())], np.int64)
        if (moved == centroids).all():
            break
        centroids = moved
    inertia = _round(chunks, centroids)[2]
    overall = min(sum(inertia), LONGEST)
    inertia = np.array([min(i, LONGEST) for i in inertia], np.int64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def finish(batches):
        for batch in batches:
            for i, chunk in enumerate(batch.select(["shapes", "values", "codes", "item"]).to_pylist()):
                cluster, distance = nearest(_unpack(chunk), centroids)
                yield pa.RecordBatch.from_arrays(
                    [c[i].values for c in batch.columns[:len(columns)]]
                    + [pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia[cluster]),
                       pa.array(np.full(len(cluster), overall)), pa.array(digests).take(pa.array(cluster))],
                    [f"c{j}" for j in range(len(columns))] + names)

    names = ["cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    result = chunks.mapInArrow(finish, f"{singles}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.toDF(*columns, *names)
