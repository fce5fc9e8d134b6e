"""Licence notices in documents, by similarity of word pairs to licence templates.

Texts are normalised to lower-case words, so line breaks and comment marks don't matter. A notice
is any stretch of words whose set of adjacent word pairs has a Dice coefficient of ``MIN_DICE`` or
more with a template's. The best stretch starts and ends with a pair of the template, so only
places with enough of its pairs close together are compared. Licences of one family differ in few
words, so a notice must also agree with its template in version numbers and in terms such as
"lesser" or "noncommercial". All of it runs as Spark expressions inside the scan of the documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

#: Words that tell licences of one family apart, besides version numbers.
TERMS = ("affero", "lesser", "nc", "nd", "noncommercial", "noderivatives", "noderivs", "sa", "sharealike")

_GNU = ("This {work} is free software{stop} you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        "by the Free Software Foundation{comma} either version {version} of the License, or (at your option) any later version.")
_GNU_SHORT = "This work is licensed under the GNU {name}, version {version}."


def _gnu(name: str, version: str, work: str = "program") -> list[str]:
    """Short and long notice of a GNU licence; those before version 3 put semicolons."""
    stop, comma = (":", ",") if version.startswith("3") else (";", ";")
    return [_GNU_SHORT.format(name=name, version=version), _GNU.format(work=work, stop=stop, comma=comma, name=name, version=version)]


def _creative_commons(code: str, name: str) -> list[str]:
    return [f"Licensed under CC {code} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."]


#: Licence -> usual notices, as their stewards word them.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1.", "Licensed under the Apache Software License, Version 1.1."],
    "GPL-1.0": _gnu("General Public License", "1"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "library"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}


def template_pairs(text: str) -> list[str]:
    """Distinct adjacent word pairs of a template, normalised as documents are."""
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def family_marks(pairs: list[str]) -> tuple[list[str], list[str]]:
    """Words that a notice of the template must hold (numbers and terms), and terms it must not."""
    words = {w for p in pairs for w in p.split()}
    return sorted(w for w in words if w.isdigit() or w in TERMS), [t for t in TERMS if t not in words]


def telling_words(pairs: list[str]) -> set[str]:
    """Words of a template of which every text that is close enough holds at least one.

    A text must share ``MIN_DICE / (2 - MIN_DICE)`` of the template's pairs. Long words, which
    are rarest in other texts, are taken until fewer pairs are left without any of them.
    """
    left, words = set(pairs), set()
    while left and len(left) >= len(pairs) * MIN_DICE / (2 - MIN_DICE):
        word = max((w for p in left for w in p.split()), key=lambda w: (len(w), w))
        words.add(word)
        left = {p for p in left if word not in p.split()}
    return words


def _once(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Replace all columns but id by ``value``. As the output of a generator it is computed
    once a row, however often later expressions refer to it."""
    return rows.select("id", F.explode(F.array(value)).alias(name))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once inside a larger expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _stretches(template: Column) -> Column:
    """For each word pair that can start a notice of the template, the best stretch from there:
    start and end (positions of pairs), license, margin over the least similarity, and dice."""
    size, known = F.size(template.pairs), template.pairs
    least = F.ceil(size * (MIN_DICE / (2 - MIN_DICE)) - 1e-9).cast("int")
    # Twice the most distinct pairs, as pairs may repeat.
    reach = (2 * size / (MIN_DICE / (2 - MIN_DICE))).cast("int")

    def best(start: Column) -> Column:
        near = F.slice("pairs", start + 1, reach)

        def among(distinct: Column) -> Column:
            # How many distinct pairs the stretch has when it ends with each pair of the template.
            sizes = F.filter(F.transform(distinct, lambda p, i: F.when(F.array_contains(known, p), i + 1)), lambda n: n.isNotNull())
            ends = F.transform(sizes, lambda n, i: F.struct(
                (2.0 * (i + 1) - MIN_DICE * (n + size)).alias("margin"), (2 * (i + 1) / (n + size)).alias("dice"), n.alias("n")))
            return _let(F.array_max(ends), lambda e: F.struct(
                start.alias("start"), template.license.alias("license"),
                (start + F.array_position(near, F.get(distinct, e.n - 1)).cast("int") - 1).alias("end"), e.margin.alias("margin"), e.dice.alias("dice")))

        return _let(F.array_distinct(near), among)

    def starts(own: Column) -> Column:
        enough = F.filter(own, lambda at, i: F.get(own, i + least - 1) - at < reach)
        return F.filter(F.transform(enough, best), lambda s: (s.dice >= MIN_DICE) & agrees(s))

    def agrees(stretch: Column) -> Column:
        words = F.concat(F.lit(" "), F.array_join(F.slice("pairs", stretch.start + 1, stretch.end - stretch.start + 1), " "), F.lit(" "))
        holds = lambda w: F.contains(words, F.concat(F.lit(" "), w, F.lit(" ")))
        return F.forall(template.needs, holds) & ~F.exists(template.bars, holds)

    return _let(F.transform(F.filter("hits", lambda h: F.array_contains(known, h.pair)), lambda h: h["at"]), starts)


def _apart(stretches: Column) -> Column:
    """Of stretches that overlap, the one with the widest margin."""
    def add(kept: Column, new: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        return (F.when((F.size(kept) == 0) | (new.start > last.end), F.concat(kept, F.array(new)))
                .when(new.margin > last.margin, F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(new))).otherwise(kept))

    return F.aggregate(F.array_sort(stretches), F.slice(stretches, 1, 0), add)


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Licences whose notices occur in each document: id_col, license, n_notices and dice
    (of the closest notice).

    Notices may stand anywhere in a text. Each counts for the template it fits best, the first
    in alphabetical order on ties. Documents without a notice, null and empty ones among them,
    have no row. Repeated rows add to the same counts.
    """
    known = [(name, template_pairs(t)) for name, texts in sorted(templates.items()) for t in texts]
    fewest = min(len(p) for _, p in known) * MIN_DICE / (2 - MIN_DICE)
    telling = sorted(set().union(*(telling_words(p) for _, p in known)))
    told = reduce(Column.__or__, [F.contains(F.col("text"), F.lit(w)) for w in telling])
    texts = _once(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), F.lower("text"), "text")
    words = F.filter(F.split("text", "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    rows = _once(texts.where(told), words, "words").where(F.size("words") > fewest)
    rows = _once(rows, F.transform(F.slice("words", F.lit(2), F.size("words") - 1), lambda w, i: F.concat(F.get("words", i), F.lit(" "), w)), "pairs")
    every = sorted({p for _, pairs in known for p in pairs})
    hits = F.filter(F.transform("pairs", lambda p, i: F.when(p.isin(every), F.struct(i.alias("at"), p.alias("pair")))), lambda h: h.isNotNull())
    rows = rows.select("id", "pairs", F.explode(F.array(hits)).alias("hits")).where(F.size("hits") >= fewest)
    texts_of = lambda words: F.array(*map(F.lit, words)).cast("array<string>")
    listed = F.array(*[F.struct(F.lit(n).alias("license"), texts_of(p).alias("pairs"), texts_of(needs).alias("needs"), texts_of(bars).alias("bars"))
                       for n, p in known for needs, bars in [family_marks(p)]])
    rows = _once(rows, F.flatten(F.transform(listed, _stretches)), "stretches").where(F.size("stretches") > 0)
    found = rows.select("id", F.explode(_apart(F.col("stretches"))).alias("notice"))
    return (found.groupBy(F.col("id").alias(id_col), F.col("notice.license").alias("license"))
            .agg(F.count("*").alias("n_notices"), F.max("notice.dice").alias("dice")))
