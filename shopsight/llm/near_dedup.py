"""Near-duplicate documents by HyperMinHash sketches, banding and exact verification.

Each document's set of word shingles is sketched in 128 registers. A register keeps, for
the smallest hash that falls into it, the count of leading zeros and ten bits after them.
Documents that agree on all registers of a band are candidates; a Jaccard estimate corrected
for chance collisions drops most false ones, and the full shingle sets decide the rest.

Documents with equal sets are one candidate. In each band bucket the members are first
compared with the bucket's smallest id and then with a few others, so a group of copies costs
few comparisons per member. Only buckets that still hold several components are compared further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.storage import semi_filter, stored
from shopsight.llm.words import Words, words_of

SHINGLE_WORDS = 5
#: Two documents are near-duplicates from this percentage of their union in common.
SIMILAR_PERCENT = 75
REGISTERS = 128
#: Registers in a band. At the threshold a pair misses all 32 bands once in about 200,000.
BAND_REGISTERS = 4
MANTISSA_BITS = 10
#: Further members, chosen at random, that a bucket's members are compared with. Together they
#: link most of a group of copies that its smallest id leaves apart.
HUBS = 3
#: Members of a bucket that are compared in one task; larger buckets are dealt into such blocks.
SKETCH_BLOCK = 1024

_INDEX_BITS = np.uint64(REGISTERS.bit_length() - 1)


def _saved(df: DataFrame, job: str) -> DataFrame:
    """Store ``df`` and have later joins with it sort and merge both sides.

    Spark judges a stored table by its compressed files and overlooks that a row may have an entry
    for each band, so it would send tables that grow with the corpus whole through the driver.
    """
    return stored(df, job).hint("merge")


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; a shorter text is one shingle."""
    hashes, _ = words.sequences(SHINGLE_WORDS)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= SHINGLE_WORDS:
            yield _distinct(hashes[a:b - SHINGLE_WORDS + 1])
        else:
            part = Words(0, words.data, np.array([0, b - a]), words.start[a:b], words.end[a:b], words.hash[a:b])
            yield part.sequences(max(int(b - a), 1))[0][:1]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set; 0 where no shingle falls into a register."""
    smallest = np.zeros((len(sets), REGISTERS), np.uint64)
    filled = np.zeros((len(sets), REGISTERS), bool)
    for i, values in enumerate(sets):
        index = values >> (np.uint64(64) - _INDEX_BITS)
        first = np.flatnonzero(np.concatenate([[True], index[1:] != index[:-1]])) if len(values) else []
        smallest[i, index[first].astype(int)] = values[first] << _INDEX_BITS
        filled[i, index[first].astype(int)] = True
    zeros = (53 - np.frexp((smallest >> np.uint64(11)).astype(np.float64))[1]).astype(np.uint64)
    after = (smallest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return np.where(filled, (zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS) | after, 0).astype("<u2")


def sketch(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, set_id (digest of the set) and registers."""
    def run(batches):
        for batch in batches:
            for words in words_of(batch.column(1), lower=True):
                sets = list(shingle_sets(words))
                ids = batch.column(0).slice(words.row, len(sets))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([r.tobytes() for r in registers(sets)], pa.binary()),
                ], ["id", "n_shingles", "set_id", "registers"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n_shingles long, set_id binary, registers binary")


def similar_sketches(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the collision-corrected Jaccard estimate of each pair of register rows lies
    within five standard errors of the threshold or above it."""
    used = ((a != 0) | (b != 0)).sum(1)
    equal = ((a == b) & (a != 0)).sum(1)
    ratio = np.maximum(size_a, size_b) / np.minimum(size_a, size_b)
    # Disjoint sets agree on about 0.17 registers per 2**MANTISSA_BITS by chance.
    chance = 0.1699 * 4 * ratio / (1 + ratio) ** 2 * REGISTERS / 2**MANTISSA_BITS
    share = SIMILAR_PERCENT / 100
    return (equal - chance) / used >= share - 5 * np.sqrt(share * (1 - share) / used)


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (id, other) whose full shingle sets are similar enough."""
    def estimate(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                    for c in ("registers", "other_registers"))
            keep = similar_sketches(a, b, batch.column("n_shingles").to_numpy(), batch.column("other_n").to_numpy())
            yield batch.select(["id", "other"]).filter(pa.array(keep))

    def verify(batches):
        for batch in batches:
            sets = [[s for w in words_of(batch.column(c), lower=True) for s in shingle_sets(w)]
                    for c in ("text", "other_text")]
            both = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)], int)
            union = np.array([len(a) + len(b) for a, b in zip(*sets)], int) - both
            yield batch.select(["id", "other"]).filter(pa.array(100 * both >= SIMILAR_PERCENT * union))

    sizes = classes.select("id", "n_shingles", "registers")
    likely = (pairs.join(sizes, "id")
              .join(sizes.toDF("other", "other_n", "other_registers"), "other")
              .where(100 * F.least("n_shingles", "other_n") >= SIMILAR_PERCENT * F.greatest("n_shingles", "other_n"))
              .select("id", "other", "n_shingles", "other_n", "registers", "other_registers")
              .mapInArrow(estimate, "id long, other long"))
    return (likely.join(texts, "id").join(texts.toDF("other", "other_text"), "other")
            .select("id", "other", "text", "other_text").mapInArrow(verify, "id long, other long"))


def _unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members (bucket, id, root, size) of the buckets that hold several components."""
    members = (members.select("bucket", "id").join(roots, "id", "left")
               .select("bucket", "id", F.coalesce("root", "id").alias("root")))
    split = (members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                           F.count("*").alias("size")).where("low < high"))
    return _saved(members.join(split.select("bucket", "size").hint("merge"), "bucket"), "near-open")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members dealt so that each two of a bucket meet in one group (bucket, first, second), which
    no bucket makes larger than two blocks. Groups are sorted within their partition."""
    blocks = F.ceil(F.col("size") / SKETCH_BLOCK).cast("int")
    rows = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    keys = ["bucket", "first", "second"]
    return (rows.withColumns({"first": F.least("block", "with"), "second": F.greatest("block", "with")}).drop("with", "size")
            .repartition(*keys).sortWithinPartitions(*keys))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, dict[str, np.ndarray], int, int]]:
    """Every group of a partition dealt by ``_in_blocks``: a table, its columns, and the group's rows in it."""
    names = ["bucket", "first", "second", "block", "id", "root", "n_shingles"]

    def columns(table: pa.Table) -> dict[str, np.ndarray]:
        found = {c: table[c].to_numpy() for c in names}
        return found | {"registers": np.frombuffer(b"".join(table["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)}

    held: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        if not len(table):
            continue
        values = columns(table)
        cuts = np.flatnonzero(np.any([values[c][1:] != values[c][:-1] for c in names[:3]], axis=0)) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield table, values, start, end
        # The last group may go on in the next batch.
        held = table.slice(cuts[-1] if len(cuts) else 0).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, columns(table), 0, len(table)


def _look_alikes(values: dict[str, np.ndarray], start: int, end: int, part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of a group's first block, the rows of its second one with another ``part`` whose
    sketches look similar. Changes to ``part`` made in between count."""
    block, size, sketches = (values[c][start:end] for c in ("block", "n_shingles", "registers"))
    right = np.flatnonzero(block == values["second"][start])
    # More registers in use ask for more equal ones, so those of one document give a lower
    # bound that drops most pairs before the full estimate.
    columns = np.ascontiguousarray(sketches[right].T)
    used, share = (sketches != 0).sum(1), SIMILAR_PERCENT / 100
    least = share * used - 5 * np.sqrt(share * (1 - share) * used)
    for i in np.flatnonzero(block == values["first"][start]):
        other = np.flatnonzero(part[right] != part[i])
        if not len(other):
            continue
        equal = (columns[:, other] == sketches[i][:, None]).view(np.uint8).sum(0, dtype=np.uint8)
        near = right[other[equal >= least[i]]]
        near = near[100 * np.minimum(size[near], size[i]) >= SIMILAR_PERCENT * np.maximum(size[near], size[i])]
        if len(near):
            near = near[similar_sketches(sketches[i], sketches[near], size[i], size[near])]
        if len(near):
            yield int(i), near


def _last_links(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (id, other) that join the components still apart in ``members`` (see ``_unsettled``).

    Sketches first tell which members look like one of another component. These meet again
    with their full shingle sets. A group's links form a forest, at most one for each member,
    so they never grow with the square of a bucket.
    """
    def alike(batches):
        for _, values, start, end in _groups(batches):
            found = np.zeros(end - start, bool)
            for i, near in _look_alikes(values, start, end, values["root"][start:end]):
                found[i] = True
                found[near] = True
            if found.any():
                yield pa.RecordBatch.from_arrays([pa.array(values[c][start:end][found]) for c in ("bucket", "id")], ["in_bucket", "member"])

    def shingles(batches):
        for batch in batches:
            for words in words_of(batch.column("text"), lower=True):
                sets = [s.tobytes() for s in shingle_sets(words)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(words.row, len(sets)), pa.array(sets, pa.binary())], ["id", "shingles"])

    def forest(batches):
        for table, values, start, end in _groups(batches):
            part, ids, sets = values["root"][start:end].copy(), values["id"][start:end], table["shingles"]
            links = []
            for i, near in _look_alikes(values, start, end, part):
                own = np.frombuffer(sets[int(start + i)].as_py(), np.uint64)
                while len(near):
                    j, near = near[0], near[1:]
                    other = np.frombuffer(sets[int(start + j)].as_py(), np.uint64)
                    both = len(np.intersect1d(own, other, assume_unique=True))
                    if 100 * both >= SIMILAR_PERCENT * (len(own) + len(other) - both):
                        links.append((int(ids[i]), int(ids[j])))
                        part[part == part[j]] = part[i]
                        near = near[part[near] != part[i]]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["id", "other"])

    rows = members.join(classes.select("id", "n_shingles", "registers"), "id")
    close = _saved(_in_blocks(rows).mapInArrow(alike, "in_bucket long, member long").distinct(), "near-alike")
    sets = semi_filter(texts, close.select("member").distinct(), "id").mapInArrow(shingles, "id long, shingles binary")
    rows = rows.join(close, (F.col("bucket") == F.col("in_bucket")) & (F.col("id") == F.col("member")), "left_semi")
    return _in_blocks(rows.join(sets.hint("merge"), "id")).mapInArrow(forest, "id long, other long")


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """Connected components of undirected links (id, other): one row (id, root) for each
    linked id that is not itself the smallest of its component.

    Alternates large-star and small-star steps, which link every node straight to the
    smallest neighbour it knows, until nothing changes.
    """
    edges = _saved(links.where("id != other").select(F.greatest("id", "other").alias("id"),
                                                     F.least("id", "other").alias("root")).distinct(), job)
    sign = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
    seen = sign(edges)
    while True:
        both = edges.union(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        low = both.groupBy("id").agg(F.least("id", F.min("root")).alias("low")).hint("merge")  # a union drops its parts' hints
        edges = both.join(low, "id").where("root > id").select(F.col("root").alias("id"), F.col("low").alias("root")).distinct()
        low = edges.groupBy("id").agg(F.min("root").alias("low")).hint("merge")
        edges = edges.join(low, "id").where("root != low").select(F.col("root").alias("id"), F.col("low").alias("root")).union(low)
        edges = _saved(edges.distinct(), job)
        now = sign(edges)
        if now == seen:
            return edges
        seen = now


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (see ``components``) after adding links (id, other). Only the components that
    a link joins are compared again, so later turns work on few nodes."""
    ends = (links.join(roots.toDF("id", "low"), "id", "left").join(roots.toDF("other", "other_low"), "other", "left")
            .select(F.coalesce("low", "id").alias("id"), F.coalesce("other_low", "other").alias("other")))
    top = components(ends)
    moved = roots.join(top.toDF("root", "top"), "root", "left").select("id", F.coalesce("top", "root").alias("root"))
    return _saved(moved.union(top), "near-roots")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near-duplicate documents: id_col, n_shingles, component_id (smallest id reachable
    over links, itself included) and kept (true for that smallest id).

    Null and empty texts have no shingles and link with nothing. Rows that share an id count
    as one document. A row without an id is never linked; its component_id is null and it is
    kept. Other columns of ``docs`` are ignored.
    """
    sketches = _saved(sketch(docs, id_col, text_col), "near-sketches")
    classes = _saved(sketches.where("n_shingles > 0 and id is not null").groupBy("set_id")
                     .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                          F.first("registers").alias("registers")), "near-classes")
    width = 2 * BAND_REGISTERS
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1)),
                        lambda i: F.struct(i.alias("band"), F.substring("registers", i * width + 1, F.lit(width)).alias("value")))
    entries = (classes.select("id", F.explode(bands).alias("entry"))
               .where(F.col("entry.value") != F.lit(bytes(width)))
               .select(F.xxhash64("entry.band", "entry.value").alias("bucket"), "id"))
    shared = entries.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    members = _saved(entries.join(shared.select("bucket", "hub"), "bucket"), "near-members")
    texts = _saved(semi_filter(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                               members.select("id").distinct(), "id"), "near-texts")

    roots = components(_links(members.where("id != hub").groupBy("id").agg(F.min("hub").alias("other")),
                              classes, texts))
    members = members.select("bucket", "id")
    members = _unsettled(members, roots)
    place = lambda id_, turn: F.xxhash64(id_, F.lit(turn))
    hubs = members.groupBy("bucket").agg(*[F.min_by(F.struct("id", "root"), place("id", k)).alias(f"hub{k}") for k in range(HUBS)])
    pairs = (members.join(hubs, "bucket")
             .groupBy("id").agg(*[F.min_by(F.when(F.col(f"hub{k}.root") != F.col("root"), F.col(f"hub{k}.id")),
                                           F.when(F.col(f"hub{k}.root") != F.col("root"), place(f"hub{k}.id", k))).alias(f"hub{k}")
                                  for k in range(HUBS)])
             .select("id", F.explode(F.array_distinct(F.array(*[f"hub{k}" for k in range(HUBS)]))).alias("other"))
             .where("other is not null"))
    found = _saved(_links(pairs, classes, texts), "near-links")
    if not found.isEmpty():
        roots = _joined(roots, found)
        members = _unsettled(members, roots)
    found = _saved(_last_links(members, classes, texts), "near-links")
    if not found.isEmpty():
        roots = _joined(roots, found)

    of_class = (classes.join(roots, "id", "left")
                .select(F.col("set_id").alias("class_set"), F.coalesce("root", "id").alias("root")))
    return (sketches.join(of_class, (F.col("set_id") == F.col("class_set")) & (F.col("n_shingles") > 0) & F.col("id").isNotNull(), "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("root", "id").alias("component_id"),
                    F.coalesce(F.coalesce("root", "id") == F.col("id"), F.lit(True)).alias("kept")))
