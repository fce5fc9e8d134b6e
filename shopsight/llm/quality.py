"""Document quality by weak supervision: rules vote, expectation-maximisation weighs them.

Each rule looks at one measure of a text and votes good, votes bad or abstains. How often a
rule is right on good and on bad documents is estimated from the agreement of the rules over
the whole corpus, without labels. A document is kept if its posterior probability of being
good is at least one half, so one weak bad vote does not remove it, as it would if all rules
had to pass. Everything runs as Spark expressions; only vote patterns, at most 3 to the power
of the number of rules, are gathered for the estimation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.storage import free_name, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

#: Measure -> (good up to, bad from); between the two the rule abstains.
RULES = {
    "symbols_per_word": (0.02, 0.10),
    "upper_share": (0.10, 0.30),
    "repeat_share": (0.15, 0.35),
    "dup_line_share": (0.05, 0.30),
    "shouts_per_word": (0.01, 0.05),
    "words_per_stop": (40.0, 120.0),
    "unlettered_share": (0.08, 0.20),
}


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three words occurring twice or more in the text.

    Windows are compared by 64-bit hash. Equal ones are adjacent after sorting, which keeps
    very long texts from costing more than n log n.
    """
    last = F.size(words) - REPEAT_WINDOW
    windows = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                          lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_WINDOW)]))
    return F.when(last < 1, F.array().cast("array<bigint>")).otherwise(windows)


def _covered(windows: Column) -> Column:
    """Words covered by repeated windows, given the hash of the window from each word on."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.transform(
        F.array(ordered),
        lambda o: F.array_sort(F.transform(
            F.filter(o, lambda x, k: (x["h"] == F.get(o, k + 1)["h"]) | (x["h"] == F.get(o, k - 1)["h"])),
            lambda x: x["i"])))[0]
    step = lambda done, at: F.struct((done["n"] + F.least(F.lit(REPEAT_WINDOW), at - done["last"])).alias("n"), at.alias("last"))
    start = F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last"))
    total = F.aggregate(twice, start, step, lambda done: done["n"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(total)


def measured(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column of text measures, and that column's name."""
    out = free_name("measures", docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.withColumn(out, F.struct(
        F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, SPACES, "")).alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
        F.regexp_count(text, F.lit("\\p{Lu}")).alias("n_upper"),
        F.length(F.regexp_replace(text, "[\\p{L}\\x20\\x09-\\x0D]+", "")).alias("n_unlettered"),
        F.regexp_count(text, F.lit("!!")).alias("n_shouts"),
        F.regexp_count(text, F.lit("[.?!\\u3002]")).alias("n_stops")))
    m = F.col(out)
    hashed = base.withColumn(out, F.struct(
        F.size(m["words"]).cast("long").alias("n_words"), m["word_chars"].cast("long").alias("word_chars"),
        m["n_symbols"].cast("long").alias("n_symbols"),
        (F.size(m["lines"]) - F.size(F.array_distinct(m["lines"]))).cast("long").alias("n_dup_lines"),
        F.size(m["lines"]).alias("n_lines"), m["n_upper"].alias("n_upper"), m["n_unlettered"].alias("n_unlettered"), m["n_shouts"].alias("n_shouts"),
        m["n_stops"].alias("n_stops"), _repeat_words(m["words"]).alias("windows")))
    return hashed.withColumn(out, F.struct(
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_upper", "n_unlettered",
                                "n_shouts", "n_stops")],
        _covered(m["windows"]).cast("long").alias("n_repeat_words"))), out


def votes(m: Column) -> Column:
    """One character per rule: + good, - bad, 0 abstains."""
    words, chars = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
    measures = {
        "symbols_per_word": m["n_symbols"] / words, "upper_share": m["n_upper"] / chars,
        "repeat_share": m["n_repeat_words"] / words,
        "dup_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "shouts_per_word": m["n_shouts"] / words, "words_per_stop": words / F.greatest(m["n_stops"], F.lit(1)),
        "unlettered_share": m["n_unlettered"] / chars,
    }
    return F.concat(*[F.when(measures[k] <= good, "+").when(measures[k] >= bad, "-").otherwise("0")
                      for k, (good, bad) in RULES.items()])


def estimate(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Posterior probability of a good document for each vote pattern.

    ``counts`` holds how many documents cast each pattern. Abstentions carry no evidence.
    Every rule is taken to be better than chance, and starts as one that seldom votes bad on
    a good document; these beliefs weigh as much as a hundredth of the corpus.
    """
    n = len(next(iter(counts), ""))
    belief = 1 + sum(counts.values()) / 100
    false_alarm, hit, good = [0.02] * n, [0.4] * n, 0.8
    posterior: dict[str, float] = {}
    for _ in range(rounds):
        before = dict(posterior)
        for p in counts:
            odds = math.log(good / (1 - good))
            for j, v in enumerate(p):
                if v != "0":
                    odds += math.log(false_alarm[j] / hit[j] if v == "-" else (1 - false_alarm[j]) / (1 - hit[j]))
            posterior[p] = 1 / (1 + math.exp(-max(min(odds, 500), -500)))
        if before and max(abs(posterior[p] - before[p]) for p in counts) < 1e-9:
            break
        total = sum(counts.values())
        good = (sum(c * posterior[p] for p, c in counts.items()) + 0.8 * belief) / (total + belief)
        for j in range(n):
            cast = [(c, posterior[p], p[j] == "-") for p, c in counts.items() if p[j] != "0"]
            false_alarm[j] = ((sum(c * q for c, q, bad in cast if bad) + 0.02 * belief)
                              / (sum(c * q for c, q, _ in cast) + belief))
            hit[j] = ((sum(c * (1 - q) for c, q, bad in cast if bad) + 0.4 * belief)
                      / (sum(c * (1 - q) for c, q, _ in cast) + belief))
            hit[j] = max(hit[j], false_alarm[j])
    return posterior


def scored(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column of measures, ``base_failed``, ``quality`` (posterior
    probability of being good) and ``kept``, and that column's name.

    ``base_failed`` marks texts of fewer than 50 words, null and empty ones among them, and
    texts where over half of the words lie in repeated windows; they are never kept and cast
    no votes. Repeated rows are judged one by one; other columns are passed on.
    """
    rows, out = measured(docs, text_col)
    rows = stored(rows, "quality")
    m = F.col(out)
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    cast = rows.where(~failed).groupBy(votes(m).alias("pattern")).count().collect()
    posterior = estimate({r["pattern"]: r["count"] for r in cast})
    table = F.create_map(*[F.lit(x) for kv in posterior.items() for x in kv]) if posterior else F.create_map(F.lit(""), F.lit(0.0))
    quality = F.when(~failed, F.element_at(table, votes(m)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.withColumn(out, F.struct(
        *[m[c].alias(c) for c in names], failed.alias("base_failed"), quality.alias("quality"),
        F.coalesce(quality >= 0.5, F.lit(False)).alias("kept"))), out


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measures, base_failed, kept and quality."""
    rows, out = scored(docs.select(id_col, text_col), text_col)
    m = F.col(out)
    return rows.select(id_col, *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                         "base_failed", "kept", "quality")])


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents kept, with the columns they came with."""
    rows, out = scored(docs, text_col)
    return rows.where(F.col(out)["kept"]).select(*docs.columns)
