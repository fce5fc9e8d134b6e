"""Vector compression, centroid clustering and document packing against plain Python versions,
on small made-up rows with nulls, ties, repeated rows and columns named like the operators' own."""

import hashlib
import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shopsight.llm import centroids, packing, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, distance string, c0 int"


def _vectors(n: int, dims: int, seed: int) -> list[list[float] | None]:
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 0.2) for _ in range(dims)] for _ in range(6)]
    rows: list = [[x + rng.gauss(0, 0.1) for x in rng.choice(middles)] for _ in range(n)]
    rows += [list(rows[3])] * 5 + [[0.0] * dims] * 3  # exact copies and ties
    odd = [None, [], [None] + [0.1] * (dims - 1), [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [0.5] * (dims + 1)]
    return rows + odd + [[1e4] + [0.0] * (dims - 1)]  # a far outlier


def _frame(spark, vectors):
    labels = [None, 1, 2, 1]
    rows = [(i, v, labels[i % 4], "x", "y", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(None, [0.1] * 16, 9, "x", "y", 1)], SCHEMA).repartition(3)


def _usable(rows, dims):
    return [r for r in rows if r.embedding and len(r.embedding) == dims and all(x is not None and math.isfinite(x) for x in r.embedding)]


def _square(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def _lloyd(points, starts, rounds):
    """Plain k-means on whole numbers: final means, then each point's (entry, distance)."""
    book = [list(s) for s in starts]
    for _ in range(rounds):
        groups = defaultdict(list)
        for p in points:
            groups[min(range(len(book)), key=lambda j: (_square(p, book[j]), j))].append(p)
        for j, members in groups.items():
            book[j] = [sum(c) // len(members) for c in zip(*members)]
    return book, [min((_square(p, b), j) for j, b in enumerate(book)) for p in points]


def test_vector_codes_equal_plain_rounds(spark):
    frame = _frame(spark, _vectors(300, 16, 1))
    rows = _usable(frame.collect(), 16)
    whole = {id(r): [math.floor(4096 * x) for x in r.embedding] for r in rows}
    seeds = sorted((r for r in rows if r.vec_id is not None), key=lambda r: r.vec_id)[:16]
    codes, errors, books = defaultdict(list), defaultdict(int), []
    for part in range(8):
        cut = lambda r: whole[id(r)][2 * part:2 * part + 2]
        book, found = _lloyd([cut(r) for r in rows], [cut(s) for s in seeds], 6)
        books += [x for entry in book for x in entry]
        for r, (distance, entry) in zip(rows, found):
            codes[r.vec_id].append(entry)
            errors[r.vec_id] += distance
    by_label = defaultdict(int)
    for r in rows:
        by_label[r.label] += errors[r.vec_id]
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    expected = {r.vec_id: (bytes(codes[r.vec_id]).hex(), errors[r.vec_id], by_label[r.label], digest) for r in rows}
    assert {r[0]: tuple(r)[1:] for r in vector_codes.compression_report(frame).collect()} == expected
    assert len(vector_codes.compress(frame.limit(0)).rows.collect()) == 0


def test_rings_find_the_nearest_entry_from_any_assignment():
    rng = np.random.default_rng(2)
    for spread in (2, 40, 4000):  # narrow ranges give many ties
        parts, book = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (16, 3))
        distances = ((parts[:, None] - book[None]) ** 2).sum(-1)
        for entry in (np.zeros(500, np.int64), rng.integers(0, 16, 500), distances.argmin(1)):
            found, best = vector_codes.nearest_entries(parts, entry, book)
            assert (found == distances.argmin(1)).all() and (best == distances.min(1)).all()


def test_clusters_equal_plain_rounds(spark):
    frame = _frame(spark, _vectors(300, 16, 4))
    rows = _usable(frame.collect(), 16)
    order = sorted((r for r in rows if r.vec_id is not None), key=lambda r: hashlib.sha256(f"3:{r.vec_id}".encode()).hexdigest())
    whole = [[math.floor(1024 * x) for x in r.embedding] for r in rows]
    book, found = _lloyd(whole, [[math.floor(1024 * x) for x in r.embedding] for r in order[:8]], 10)
    inertia = defaultdict(int)
    for distance, cluster in found:
        inertia[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, b)).encode()).hexdigest() for b in book]
    expected = {r.vec_id: (c, d, inertia[c], sum(inertia.values()), digest[c]) for r, (d, c) in zip(rows, found)}
    assert {r[0]: tuple(r)[1:] for r in centroids.cluster_vectors(frame, dims=16).collect()} == expected
    assert centroids.cluster_vectors(frame.limit(0), dims=16).count() == 0


def test_dictionaries_lose_nothing():
    rng = np.random.default_rng(3)
    for high in (2, 50, 10**6):
        vectors = rng.integers(-high, high, (400, 12))
        blocks = centroids.encode(vectors)
        assert (np.concatenate([b.values[b.codes] for b in blocks], axis=1) == vectors).all()
    assert len(centroids.encode(np.tile(vectors[:1], (400, 1)))) == 1


def test_fullest_combination_is_the_best_one():
    rng = random.Random(6)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(1, 6))}
        room, sums = rng.randint(0, 60), {0}
        for length, n in counts.items():
            sums = {s + length * i for s in sums for i in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert all(counts[n] >= c for n, c in chosen.items())
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packed_sequences_hold_every_document_once(spark, capacity):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    words = ["sale", "harbour", "Ünlü", "x1", "co-operate", "\x01", "price,"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(300)] + [None, "", " \n", "sale " * 9000]
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)] + [(None, "no id", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, length int").repartition(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = {i: _ids(tokenizer, t) for i, t, *_ in rows}

    packed = packing.pack_documents(docs, path, capacity)
    pieces = packed.collect()
    whole = {s.sequence_id: np.frombuffer(s.ids, "<u4").tolist() for s in packing.sequences(packed).collect()}
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.piece):
        assert p.start == len(found[p.doc_id]) == p.piece * capacity
        found[p.doc_id] += whole[p.sequence_id][p.offset:p.offset + p.length]
    assert dict(found) == expected
    total = sum(map(len, expected.values()))
    assert sum(map(len, whole.values())) == total and max(map(len, whole.values())) <= capacity
    assert len(whole) <= math.ceil(total / capacity) + 1
    report = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.packing_report(docs, path, capacity=capacity).collect()}
    assert report == {(p.doc_id, p.piece): zlib.crc32(p.ids) for p in pieces}
    assert packing.pack_documents(docs.limit(0), path).count() == 0
