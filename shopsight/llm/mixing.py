"""Mixing sources to target weights with Sainte-Lague apportionment.

Sources share a budget of words by weight, each up to a multiple of what it holds. Budgets
are dealt in blocks of equally many words: each next block goes to the source with the
highest quotient target / (2 * blocks so far + 1), and in the same way to the shards of a
source, which hold a few million words each. A shard takes its documents as often as whole
rounds allow, and the rest as a run of blocks from a seeded place in seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.storage import free_name, stored
from shopsight.llm.words import n_words

WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus, and of a source at most for each of its own.
BUDGET, MOST_REPEATS = 1.5, 2
BLOCK_WORDS = 64
SHARD_WORDS = 4_000_000


def source_targets(sources: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most: float = MOST_REPEATS) -> DataFrame:
    """Add each source's ``weight`` and ``target`` words to a table (source, source_size).

    Sources in code point order, null last, take the weights in turn. What a source may not
    take because of its limit is shared again by weight: with sources in order of limit /
    weight, the share per unit of weight is the highest one found when all before are full.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    whole, before = Window.partitionBy(), Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0))
    left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("share", (budget * F.sum("source_size").over(whole) - full) / left)
    return rows.select("source", "source_size", "weight",
                       F.least(most * F.col("source_size"), F.max("share").over(whole) * F.col("weight")).alias("target"))


def apportion(rows: DataFrame, groups: list[str], target: str, seats: str, order: list[Column], out: str) -> DataFrame:
    """Share the ``seats`` of each group among its rows by Sainte-Lague, as column ``out``.

    Divisors a little above and below the exact one give every row seats it surely gets and
    seats it may get. Only the latter, about two a row, are ranked by quotient.
    """
    group = Window.partitionBy(*groups)
    n, total = F.count("*").over(group), F.sum(target).over(group)
    rounded = lambda h: F.when(total > 0, F.floor(F.col(target) * h / total + 0.5)).otherwise(0).cast("long")
    bounds = (rows.withColumn("sure", rounded(F.greatest(F.col(seats) - n / 2, F.lit(0))))
              .withColumn("possible", rounded(F.col(seats) + n / 2)))
    bounds = bounds.withColumn("open", F.col(seats) - F.sum("sure").over(group))
    asked = bounds.withColumn("seat", F.explode(F.sequence("sure", F.greatest("sure", "possible"))))
    quotient = F.when(F.col("seat") < F.col("possible"), F.col(target) / (2 * F.col("seat") + 1)).otherwise(-1.0)
    rank = F.row_number().over(group.orderBy(quotient.desc(), *order))
    won = (F.col("seat") < F.col("possible")) & (rank <= F.col("open"))
    return (asked.withColumn("won", won.cast("long")).groupBy(*rows.columns)
            .agg((F.first("sure") + F.sum("won")).alias(out)))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights=WEIGHTS, budget: float = BUDGET, block_words: int = BLOCK_WORDS,
                shard_words: int = SHARD_WORDS, seed: int = 1) -> DataFrame:
    """How much of each document the mix takes: id_col, size (words), source_size, target
    (words its source should give), taken (words taken, repeats counted), and the taken words
    as ``rounds`` whole copies plus the words from ``cut_from`` up to ``cut_to`` and from 0 up
    to ``wrap_to``.

    No document is taken more than twice over. Null and empty texts have size 0 and give
    nothing. A null source is a source of its own. The result depends on the rows and the
    seed only; repeated rows are mixed like different documents.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               n_words(F.col(text_col)).alias("size")), "mix-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget)
    sources = sources.withColumn("all_blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    by_name = [F.col("source").asc_nulls_last()]
    sources = apportion(sources, [], "target", "all_blocks", by_name, "source_blocks")
    sources = stored(sources.withColumn("shards", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words)), "mix-sources")

    listed = sources.select(F.col("source").alias("name"), "source_size", "target", "source_blocks", "shards")
    rows = sized.join(listed, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "id"), F.col("shards")))
    cells = rows.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("cell_size"))
    cells = apportion(cells, ["source"], "cell_size", "source_blocks", [F.col("shard")], "blocks")
    words = F.least(F.col("blocks") * block_words, MOST_REPEATS * F.col("cell_size"))
    cell = F.greatest(F.col("cell_size"), F.lit(1))
    cells = cells.select(F.col("source").alias("name"), F.col("shard").alias("part"), "cell_size",
                         F.floor(words / cell).alias("rounds"), F.pmod(words, cell).alias("rest"),
                         (F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(cell / block_words)) * block_words).alias("at"))
    rows = rows.join(cells, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part")))

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("start", end - F.col("size"))
    within = lambda position: F.least(F.greatest(position - F.col("start"), F.lit(0)), F.col("size"))
    stop = F.col("at") + F.col("rest")
    rows = (rows.withColumn("cut_from", within(F.col("at"))).withColumn("cut_to", within(stop))
            .withColumn("wrap_to", within(stop - F.col("cell_size"))))
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target",
                       (F.col("rounds") * F.col("size") + F.col("cut_to") - F.col("cut_from") + F.col("wrap_to")).alias("taken"),
                       "rounds", "cut_from", "cut_to", "wrap_to")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: a document taken twice is
    there twice, and one cut at a block's edge keeps the words inside, white space included.

    Rows that share an id and a size are taken alike.
    """
    part, key, size = (free_name(n, docs) for n in ("mix_part", "mix_id", "mix_size"))
    plan = (mix_sources(docs, id_col, text_col, **options).where("taken > 0").groupBy(id_col, "size")
            .agg(*[F.max(c).alias(c) for c in ("rounds", "cut_from", "cut_to", "wrap_to")]))
    span = lambda a, b: F.struct(a.cast("int").alias("a"), b.cast("int").alias("b"))
    parts = F.concat(F.array_repeat(span(F.lit(0), F.col("size")), F.col("rounds").cast("int")),
                     F.array(span(F.lit(0), F.col("wrap_to")), span(F.col("cut_from"), F.col("cut_to"))))
    plan = plan.select(F.col(id_col).alias(key), F.col("size").alias(size), F.filter(parts, lambda s: s["a"] < s["b"]).alias(part))
    rows = docs.join(plan, F.col(id_col).eqNullSafe(F.col(key)) & (n_words(F.col(text_col)) == F.col(size)))
    rows = rows.withColumn(part, F.explode(part))
    a, b = F.col(part)["a"], F.col(part)["b"]
    # Each piece is a word with the white space before it.
    pieces = F.split(F.col(text_col), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.when((a == 0) & (b == F.col(size)), F.col(text_col)).otherwise(F.array_join(F.slice(pieces, a + 1, b - a), ""))
    return rows.withColumn(text_col, cut).select(*docs.columns)
