"""Corpus operators against plain Python versions, on small made-up documents with nulls, empty
and long texts, repeated rows, and extra columns named like the operators' own."""

import base64
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shopsight.llm import (decontaminate, licenses, mixing, near_dedup, page_text, pii, quality, substring_dedup,
                           token_files, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words long, id long, kept boolean, part string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)) + "."
    texts: list[str | None] = [prose(rng.randint(60, 200)) for _ in range(30)]
    for i in range(12):  # near copies, from a single changed word to a tenth of them
        words = texts[i % 4].split()
        for _ in range(1 + i * 2):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    passage = prose(60)
    texts += [f"{prose(30)}\n{passage}\t{prose(40)}" for _ in range(5)]
    return texts + [texts[0], texts[0].upper(), None, "", " \n\t ", "one", "one", "one two three four", prose(30_000), "é ü x " * 9]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, [None, "b", "a", "ä"][i % 4], 7, -i, False, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(frame):
    return {r[0]: tuple(r[1:]) for r in frame.collect()}


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _components(texts):
    """Smallest linked id of each text, found by comparing all pairs."""
    sets = {i: _shingles(t) for i, t in texts.items()}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def test_near_duplicates_match_all_pairs(docs, empty):
    assert _by_id(near_dedup.near_duplicates(docs)) == _components({i * 3: t for i, t in enumerate(TEXTS)})
    assert near_dedup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block", [1024, 32])
def test_large_groups_join_by_few_links(spark, monkeypatch, block):
    """200 copies that drift apart word by word, so that each is similar to a few others only,
    among texts that share a passage without being similar."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    words, passage, texts = [word() for _ in range(100)], [word() for _ in range(50)], {}
    for i in range(200):
        words[rng.randrange(100)] = word()
        texts[i] = " ".join(words)
        texts[1000 + i] = " ".join(passage + [word() for _ in range(50)])
    seen, last_links = [], near_dedup._last_links

    def counted(members, *rest):
        links = last_links(members, *rest)
        seen.append((members.count(), links.count()))
        return links

    monkeypatch.setattr(near_dedup, "_last_links", counted)
    monkeypatch.setattr(near_dedup, "SKETCH_BLOCK", block)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert _by_id(near_dedup.near_duplicates(frame)) == _components(texts)
    (members, links), = seen
    assert 0 < links <= members


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "id long, other long")
    assert {tuple(r) for r in near_dedup.components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(100, 90)}


def test_quality_measures_match_plain_counts(docs, empty):
    got = _by_id(quality.quality_report(docs))
    for i, text in enumerate(TEXTS):
        words, seen, dup = WORD.findall(text or ""), set(), 0
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else None
        for line in (text or "").split("\n"):
            if WORD.search(line):
                dup += line in seen
                seen.add(line)
        row = got[i * 3]
        assert row[:4] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup)
        if often is not None:
            assert row[4] == len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
        assert row[5] == (len(words) < 50 or 100 * row[4] > 50 * len(words)) and not (row[5] and row[6])
    assert quality.quality_report(empty).count() == 0
    assert quality.good_documents(docs).columns == docs.columns


def test_quality_estimate_separates_planted_classes():
    clean, shouting = "+++++++", "+-++-+-"
    posterior = quality.estimate({clean: 900, "++0++++": 40, "+++++0-": 5, shouting: 50, "-+++++-": 40})
    assert posterior[clean] > 0.9 and posterior["++0++++"] > 0.9 and posterior[shouting] < 0.1 and posterior["-+++++-"] < 0.5
    assert min(quality.estimate({clean: 100, "+0+++++": 3}).values()) > 0.5


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(docs, empty, tmp_path, name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, want, start = Tokenizer.from_file(path), {}, 0
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want[i * 3] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    manifest = token_files.write_tokens(docs, path, str(tmp_path / "files"), 1)
    assert _by_id(token_files.read_tokens(manifest, str(tmp_path / "files"))) == want
    nothing = token_files.write_tokens(empty, path, str(tmp_path / "none"), 1)
    assert token_files.read_tokens(nothing, str(tmp_path / "none")).count() == 0


def test_warc_round_trip(spark, tmp_path):
    pages = [(1, "http://b.example/x", "same"), (2, "http://a.example/", "same"), (3, None, None), (4, "http://a.example/é y", ""),
             (5, "http://www.a.example:81/?q=1", "ü" * 90_000), (None, "http://c.example", "no id"), (None, "http://c.example", "same"), (2, "http://a.example/", "same")]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, archive string").repartition(3)
    archives = warc.write_archives(frame, str(tmp_path / "warc"))
    rows = warc.capture_history(warc.read_captures(archives, str(tmp_path / "warc"))).collect()
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    last = {}
    for page, _, html in pages[:5]:
        last[html or ""] = max(page, last.get(html or "", 0))
    want = []
    for page, _, html in pages:
        data, final = (html or "").encode(), page and last[html or ""]
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), final if final != page else None))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in rows), key=str) == sorted(want, key=str)


def test_loser_tree_merges_any_runs():
    rng = random.Random(2)
    for k in range(10):
        runs = [sorted((rng.randrange(9), i) for i in range(rng.randrange(7))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_benchmark_items_are_found_with_edits(spark, docs, empty):
    rng = random.Random(4)
    items = [(i, " ".join(TEXTS[i].split()[5:5 + 15 + i])) for i in range(20)]
    bench = spark.createDataFrame([*items, (90, None), (91, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(docs, bench).collect()}
    assert {(i * 3, i) for i in range(20)} <= got
    edited = []
    for i, text in items:  # made-up edits of a tenth of the words
        words = text.split()
        for _ in range(len(words) // 10):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([["new"], [], [words[at], "more"]])
        edited.append((i, "before it " + " ".join(words) + " after it", "s"))
    frame = spark.createDataFrame(edited + [(99, "clean words only", "s")], "doc_id long, text string, item_id string")
    found = {(r[0], r[1]) for r in decontaminate.benchmark_matches(frame, bench).collect()}
    assert len({(i, i) for i, _ in items} & found) >= 18 and 99 not in {d for d, _ in found}
    assert {r.doc_id for r in decontaminate.uncontaminated(frame, bench).collect()} == {99} | {i for i, _ in items} - {d for d, _ in found}
    assert decontaminate.benchmark_matches(empty, bench).count() == 0


def test_benchmark_items_are_found_wherever_their_edits_sit():
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in (5, 12, 50, 51, 300)]
    matcher, texts, want = decontaminate.Matcher(items), [], []
    for n, text in items:
        most = n // 5
        for at in (0, (n - most) // 2, n - most):  # all edits side by side, made up for the test
            words = text.split()
            words[at:at + most] = ["other"] * most
            texts.append("it says " + " ".join(words) + " and more")
            want.append((len(texts) - 1, n, most))
        for part in (text.split()[most:], text.split()[:n - most]):  # cut off by the document's start or end
            texts.append(" ".join(part))
            want.append((len(texts) - 1, n, most))
        texts.append(" ".join(text.split()[most + 1:]))
    assert [(row, item, edits) for row, item, _, _, edits in matcher.find(pa.array(texts))] == want


def test_repeated_passages_match_plain_version(docs, empty):
    first, words = {}, {i * 3: WORD.findall(t or "") for i, t in enumerate(TEXTS)}
    for d, own in words.items():
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i:i + 13]), d)
    want = {}
    for d, own in words.items():
        cut = {i + k for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < d for k in range(13)}
        kept = " ".join(w for i, w in enumerate(own) if i not in cut)
        want[d] = (len(own), len(cut), hashlib.sha256(kept.encode()).hexdigest())
    assert _by_id(substring_dedup.repeated_passages(docs)) == want
    assert substring_dedup.repeated_passages(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    sizes = [len(WORD.findall(t or "")) for t in TEXTS]
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(sizes)) <= 4 * mixing.BLOCK_WORDS
    assert all(0 <= r.taken <= 2 * r["size"] and r["size"] == sizes[r.doc_id // 3] for r in rows)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    taken = {r.doc_id: r.taken for r in rows if r.taken}
    mixed = {}
    for r in mixing.mixed_documents(docs).collect():
        assert r.text in TEXTS[r.doc_id // 3]
        mixed[r.doc_id] = mixed.get(r.doc_id, 0) + len(WORD.findall(r.text))
    assert mixed == taken and mixing.mix_sources(empty).count() == 0


def test_seats_follow_highest_quotients(spark):
    votes = [53, 24, 23, 7, 7, 1, 0]
    rows = spark.createDataFrame([("g", i, float(v), 15) for i, v in enumerate(votes)], "g string, i int, v double, seats int")
    want = [0] * len(votes)
    for _ in range(15):
        want[max(range(len(votes)), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))] += 1
    got = mixing.apportion(rows, ["g"], "v", "seats", [rows.i], "won").orderBy("i").collect()
    assert [r.won for r in got] == want


def test_main_text_leaves_page_furniture_out(spark):
    prose = "This is the text of a story that was written for the readers of it and is long."
    html = f"""<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">{prose}</div><main><h1>Head&amp;line</h1><p>{prose}<p>Short <b>one</b>.<br>Next&nbsp;line
      <script>var x="</p>"</script><div class="comments"><p>{prose}</div></main><aside>{prose}</aside><footer>{prose}</footer>"""
    assert page_text.main_text(html) == f"Head&line\n\n{prose}\n\nShort one. Next line"
    assert page_text.main_text(f"<p>{prose}</p><p><a href=x>{prose}</a></p><p>Bye</p>") == prose
    pages = spark.createDataFrame([(1, None, html), (2, "u", None), (3, "u", "<p>")], "page_id long, url string, html string")
    assert [(r.page_id, r.n_chars) for r in page_text.extract_pages(pages).orderBy("page_id").collect()][1:] == [(2, 0), (3, 0)]


def test_main_text_of_any_language():
    russian = "Вчера в городе открылась большая выставка старых карт, которую музей готовил почти три года."
    chinese = "昨天城里开了一个很大的旧地图展览，博物馆为此准备了将近三年的时间，许多市民前来参观。"
    for prose in (russian, chinese, "This is the text of a story that was written for the readers of it and is long."):
        body = f"<h2><a href=x>Title</a></h2><p>{prose}</p><p>Short</p><p><a href=x>{prose}</a></p><p>End</p>"
        assert page_text.main_text(f"<article>{body}</article>") == f"Title\n\n{prose}\n\nShort\n\nEnd"
        assert page_text.main_text(f"<ul><li><a href=x>Home</a></li></ul><div><p>{prose}</p><p>{prose}</p></div>") == f"{prose}\n\n{prose}"


def test_main_text_inside_named_wrappers():
    prose = "This is the text of a story that was written for the readers of it and is long."
    for names in ('class="layout has-sidebar"', 'id="page" class="no-comments"', 'class="comments-open"', 'class="social-story"'):
        assert page_text.main_text(f"<div {names}><p>{prose}</p></div>") == prose
        assert page_text.main_text(f"<div {names}><article><p>{prose}</p></article></div>") == prose
    assert page_text.main_text(f'<main><div class="sidebar"><p>{prose}</p><article>{prose}</article></div></main>') == prose
    for names in ('class="sidebar-left"', 'class="x comment-list"', 'id="navBar"', 'role="navigation"', 'class="related-posts"'):
        assert page_text.main_text(f"<main><div {names}><p>{prose}</p></div></main>") == ""
    assert page_text.main_text(f'<main><div class="comments"><article>{prose}</article></div></main>') == ""


def test_main_text_keeps_whole_articles():
    prose = "This is the text of a story that was written for the readers of it and is long."
    linked = "See <a href=x>the full report of the committee</a>."
    assert page_text.main_text(f"<form action=x><input><article><p>{prose}</p><p>{linked}</p></article></form>") == (
        f"{prose}\n\nSee the full report of the committee.")
    assert page_text.main_text(f"<form><div><p>{prose}</p></div></form>") == prose
    assert page_text.main_text(f"<p>{prose}</p><form><p>{prose}</p></form>") == prose
    short = ["The shop is open.", "It sells old maps.", "Come and see them.", "Bring a friend."]
    page = "<ul><li><a href=x>Home</a></li></ul>" + "".join(f"<p>{s}</p>" for s in short) + "<p><a href=x>Imprint</a></p>"
    assert page_text.main_text(page) == "\n\n".join(short)


@pytest.mark.parametrize("piece", ["<div><i>word ", "<i>word </b>", "<li><div>word ", "<span>word<p>", "<b><div>word</b>"])
def test_main_text_takes_time_in_proportion(piece):
    def seconds(n):
        start = time.process_time()
        page_text.main_text("<b>" + piece * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(32_000) < 40 * max(seconds(4000), 0.01)


def test_licences_and_close_wordings(spark, docs, empty):
    rows = [(1, "Intro\nReleased under the MIT License.\nmore"), (2, "Licensed under CC-BY-NC 4.0"), (3, "No licence here"), (4, None),
            (5, licenses.TEMPLATES["ISC"][0].replace("and/or distribute", "\nand distribute"))]
    got = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "MIT"), (2, "CC-BY-NC-4.0"), (5, "ISC")}
    assert licenses.license_notices(docs).count() == licenses.license_notices(empty).count() == 0


def test_licences_inside_other_text(spark):
    words = licenses.TEMPLATES["MIT"][2].split()
    wrapped = "\n".join(" * " + " ".join(words[i:i + 9]) for i in range(0, len(words), 9))
    gpl = licenses.TEMPLATES["GPL-3.0"][1]
    rows = [(1, "The photos were taken in May and are Licensed under CC BY 4.0. Please ask before you print them."),
            (2, f"/*\n * Copyright the authors\n *\n{wrapped}\n *\n * The notice shall be included.\n */\nint main() {{}}"),
            (3, "# " + gpl.replace("published", "published\n#") + "\n#\n# See the file for more. " + "Licensed under CC BY-SA 4.0. " * 3)]
    got = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == {(1, "CC-BY-4.0", 1, 1.0), (2, "MIT", 1, 1.0), (3, "GPL-3.0", 1, 1.0), (3, "CC-BY-SA-4.0", 3, 1.0)}


def test_licences_of_one_family_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
           "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    by = "This work is licensed under a Creative Commons {} International License."
    notices = {
        "GPL-2.0": gnu.format("General Public License", "2"), "GPL-1.0": gnu.format("General Public License", "1"),
        "GPL-3.0": gnu.format("General Public License", "3"), "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"),
        "AGPL-3.0": gnu.format("Affero General Public License", "3"), "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
        "CC-BY-ND-4.0": by.format("Attribution-NoDerivatives 4.0"), "Apache-1.1": "Licensed under the Apache License, Version 1.1.",
        "MPL-1.1": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.",
        None: by.format("Attribution 3.0"), "": "Licensed under the Apache License, Version 3.0."}
    rows = [(i, f"Words before. {text} Words after.") for i, text in enumerate(notices.values())]
    got = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(i, name) for i, name in enumerate(notices) if name}


def test_notices_are_found_where_any_stretch_is_close(spark):
    rng, template = random.Random(8), "a b c d e f g h i j k l"
    texts = []
    for _ in range(150):
        words = template.split()
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([["x"], [], [words[at], "y"]])
        texts.append(" ".join(["z"] * rng.randrange(3) + words + ["b", "c"] * rng.randrange(2)))
    known, want = set(licenses.template_pairs(template)), set()
    for i, text in enumerate(texts):
        words = text.split()
        pairs = list(zip(words, words[1:]))
        stretches = [{" ".join(p) for p in pairs[a:b]} for a in range(len(pairs)) for b in range(a + 1, len(pairs) + 1)]
        if any(10 * 2 * len(s & known) >= 8 * (len(s) + len(known)) for s in stretches):
            want.add(i)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in licenses.license_notices(rows, templates={"own": [template]}).collect()} == want
    assert 0 < len(want) < len(texts)


def test_pattern_matches_equal_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices("a1.@-_ 9", k=rng.randrange(25)))
        found = pii.candidates(text)
        assert [m.span() for m in email.finditer(text)] == [c[1:3] for c in found if c[0] == "email"]
        assert [m.span() for m in address.finditer(text)] == [c[1:3] for c in found if c[0] == "ip"]
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_tagger_finds_held_out_credentials(spark):
    """Made-up credentials and addresses between random words."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))

    def text():
        secret = "".join(rng.choices("0123456789abcdef", k=24))
        return " ".join([word() for _ in range(15)] + [f"password={secret}", word(), f"{word()}@{word()}.example.com"] + [word() for _ in range(15)])

    train, test = [text() for _ in range(150)], [text() for _ in range(60)]
    tagger = pii.fit_tagger(train, [pii.labelled_spans(t) for t in train])
    want = {(i, *s) for i, t in enumerate(test) for s in pii.labelled_spans(t) if s[0] == "credential"}
    got = {(i, *s) for i, (_, added) in enumerate(pii.find_spans(test, tagger)) for s in added}
    assert len(want & got) >= 0.8 * len(want)
    rows = [(1, test[0]), (2, None), (3, ""), (4, "ip 10.0.0.1, 300.1.1.1; +1 (555) 010-0199")]
    found = _by_id(pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string"), tagger))
    assert found[1][0] == 1 and found[4][:4] == (0, 1, 0, 1) and found[2] == found[3] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_credentials_without_digits(spark):
    """Made-up passwords of letters only."""
    texts = ['then set password = "correcthorsebattery" and go on', "API_KEY: abcdefghijklmnop"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _by_id(pii.personal_data(rows))
    for i, value in enumerate(("correcthorsebattery", "abcdefghijklmnop")):
        at = texts[i].index(value)
        assert found[i][5] == f"credential:{at}:{at + len(value)}"


def test_tables_that_grow_with_the_corpus_are_not_broadcast(spark, monkeypatch):
    """Each document has an entry for every band, which size estimates of its small sketch leave out."""
    plans, write = [], near_dedup.stored

    def seen(df, job, *args):
        plans.append((job, df._jdf.queryExecution().executedPlan().toString()))
        return write(df, job, *args)

    monkeypatch.setattr(near_dedup, "stored", seen)
    texts = [" ".join(f"w{i // 2}x{j}" for j in range(40)) + f" end{i % 2}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    result = near_dedup.near_duplicates(docs)
    assert {r.doc_id: r.component_id for r in result.collect()} == {i: i // 2 * 2 for i in range(40)}
    assert {"near-members", "near-texts", "near-roots"} & {job for job, _ in plans}
    for _, plan in [*plans, ("result", result._jdf.queryExecution().executedPlan().toString())]:
        assert "BroadcastHashJoin" not in plan
