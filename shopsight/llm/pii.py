"""Personal data in documents: patterns with checks, and a trained character tagger.

Patterns find e-mail and IP addresses, payment cards and phone numbers. The tagger learns from
labelled spans of a bounded sample of documents and adds what the patterns miss, above all
credentials such as passwords and access keys. It reads overlapping windows wherever a text has
digits, an at sign, a word that names credentials, or a long run of letters with capitals inside; each
character takes its tag from the window that shows most around it. Values named as credentials
are added in any case.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.tagger import STRIDE, WINDOW, Tagger, encode

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone", "credential")
#: The tagger learns from at most so many documents with digits or at signs, found among
#: so many documents, and from at most so many windows of them.
LABELLED_DOCS, SAMPLE_DOCS, SAMPLE_WINDOWS = 1000, 10_000, 3000
#: Windows around each labelled span, at random offsets.
WINDOWS_PER_SPAN = 3
#: Least length of a span that the tagger adds, and of one without digits.
MIN_ADDED_CHARS, MIN_ADDED_LETTERS = 6, 12

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Digits are taken possessively and from the start of their run, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NAMED = "(?i:password|passwd|secret|token|api_?key)"
_CREDENTIAL = re.compile(_NAMED + r"""\s?[=:]\s?["']?([A-Za-z0-9+/_-]{12,})|\b(AKIA[0-9A-Z]{16})\b""")
_DIGIT_OR_AT = re.compile(r"[0-9@]")
_TRIGGER = re.compile(r"[0-9@]|[A-Za-z+/_-]{12,}")
_NAMES = re.compile(_NAMED)


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def candidates(text: str) -> list[tuple[str, int, int, bool]]:
    """All pattern matches, leftmost and non-overlapping for each kind, and whether each
    passes its kind's check."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end(), True))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    found += [("ip", m.start(), m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
              for m in _IP.finditer(text)]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        found.append(("card", m.start(), m.end(), 13 <= len(digits) <= 19 and luhn(digits)))
    found += [("phone", m.start(), m.end(), 9 <= len(_digits(m[0])) <= 15) for m in _PHONE.finditer(text)]
    return found


def labelled_spans(text: str) -> list[Span]:
    """Spans to learn from: checked pattern matches and values named as credentials."""
    spans = [c[:3] for c in candidates(text) if c[3]]
    return spans + named_credentials(text)


def has_names(text: str) -> bool:
    """Whether a text has a word that names credentials, or the start of an access key."""
    low = text.lower()
    return any(w in low for w in ("password", "passwd", "secret", "token", "apikey", "api_key", "akia"))


def named_credentials(text: str) -> list[Span]:
    """Values named as credentials, and access keys."""
    return [("credential", *m.span(1 if m[1] else 2)) for m in _CREDENTIAL.finditer(text)] if has_names(text) else []


def training_windows(texts: list[str], spans: list[list[Span]], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Some windows around every labelled span, and one elsewhere for each text."""
    random = np.random.default_rng(seed)
    codes, tags = [], []
    for text, own in zip(texts, spans):
        marks = np.zeros(len(text) + WINDOW, int)
        for kind, a, b in own:
            marks[a:b] = KINDS.index(kind) + 1
        starts = [max(0, a - int(random.integers(0, max(1, WINDOW - min(b - a, WINDOW - 8))))) for _, a, b in own for _ in range(WINDOWS_PER_SPAN)]
        for start in [*starts, int(random.integers(0, max(1, len(text) - WINDOW)))]:
            codes.append(encode(text[start:start + WINDOW]))
            tags.append(marks[start:start + WINDOW])
    return np.array(codes).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


def fit_tagger(texts: list[str], spans: list[list[Span]], windows: int = SAMPLE_WINDOWS) -> Tagger | None:
    """A tagger trained on at most ``windows`` windows; none if there is nothing labelled."""
    codes, tags = training_windows(texts, spans)
    if not tags.any():
        return None
    chosen = np.random.default_rng(2).permutation(len(codes))[:windows]
    tagger = Tagger(len(KINDS))
    tagger.fit(codes[chosen], tags[chosen], epochs=max(6, 15_000 // len(chosen)))
    return tagger


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger sees in whole texts, of any length."""
    places = []
    for i, text in enumerate(texts):
        read = -1
        # Unnamed runs of small letters can't be told from long words.
        near = [m.span() for m in _TRIGGER.finditer(text) if not m[0][1:].islower()]
        if has_names(text):
            near = sorted(near + [m.span() for m in _NAMES.finditer(text)])
        for start, end in near:
            # Windows lie on a fixed grid, so every character is in two of them.
            last = (end - 1) // STRIDE + 1
            places += [(i, g) for g in range(max(start // STRIDE - 1, read + 1, 0), last + 1)]
            read = max(read, last)
    tags: dict[int, dict[int, tuple[int, int]]] = {}
    middle = np.abs(np.arange(WINDOW) - WINDOW // 2)
    for a in range(0, len(places), 512):
        part = places[a:a + 512]
        decoded = tagger.decode(np.array([encode(texts[i][g * STRIDE:g * STRIDE + WINDOW]) for i, g in part]))
        for (i, g), row in zip(part, decoded):
            own = tags.setdefault(i, {})
            for k in range(min(WINDOW, len(texts[i]) - g * STRIDE)):
                at, near = g * STRIDE + k, int(middle[k])
                if at not in own or near < own[at][0]:
                    own[at] = (near, int(row[k]))
    out: list[list[Span]] = [[] for _ in texts]
    for i, own in tags.items():
        tag, start, end = 0, 0, -1
        for at in [*sorted(own), len(texts[i]) + 1]:
            now = own[at][1] if at in own else 0
            if now != tag or at != end:
                if tag:
                    out[i].append((KINDS[tag - 1], start, end))
                tag, start = now, at
            end = at + 1
    return out


def find_spans(text: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the checked pattern matches, and the spans added to them: values named as
    credentials, and what the tagger sees elsewhere. An added span touches no checked match, and
    the tagger's are not mostly one match that failed its check."""
    added = tagged_spans(tagger, text) if tagger else [[] for _ in text]
    out = []
    for t, more in zip(text, added):
        known = candidates(t)
        taken = np.zeros(len(t) + 1, bool)
        for _, a, b, passed in known:
            taken[a:b] |= passed
        failed = [c[1:3] for c in known if not c[3] and c[2] - c[1] > MIN_ADDED_CHARS // 2]
        named = [s for s in named_credentials(t) if not taken[s[1]:s[2]].any()]
        for _, a, b in named:
            taken[a:b] = True
        # Only credentials can do without digits and at signs; short ones, and those in a passage
        # in capitals, are mostly words.
        letters = lambda k, a, b: k == "credential" and b - a >= MIN_ADDED_LETTERS and not (t[max(a - 20, 0):a] + t[b:b + 20]).isupper()
        new = [(k, a, b) for k, a, b in more if b - a >= MIN_ADDED_CHARS
               and (_DIGIT_OR_AT.search(t, a, b) or letters(k, a, b)) and not taken[a:b].any() and not any(2 * (min(b, d) - max(a, c)) > b - a for c, d in failed)]
        out.append((sorted((c[:3] for c in known if c[3]), key=_order), named + new))
    return out


def _order(span: Span) -> tuple[int, int]:
    return KINDS.index(span[0]), span[1]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def sample_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Tagger | None:
    """Fit a tagger on labelled documents among those whose ids have the smallest hashes."""
    ids = docs.select(id_col).where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_DOCS)
    chosen = [r[0] for r in ids.collect()]
    rows = (docs.where(F.col(id_col).isin(chosen) & F.col(text_col).rlike("[0-9@]|" + _NAMED)).select(id_col, text_col)
            .orderBy(F.xxhash64(id_col), id_col, text_col).limit(LABELLED_DOCS).collect())
    texts = [r[1] for r in rows]
    return fit_tagger(texts, [labelled_spans(t) for t in texts])


def personal_data(docs: DataFrame, tagger: Tagger | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of each document: id_col, n_email, n_ip, n_card and n_phone (pattern
    matches), base_sha256 of those spans, and spans (all, with those the tagger added).

    Spans are written kind:start:end in characters, by kind and start. Null and empty texts
    have none. Without a ``tagger`` one is fitted on a sample of the documents themselves.
    """
    tagger = tagger or sample_tagger(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    names = [id_col, *(f"n_{k}" for k in KINDS[:4]), "base_sha256", "spans"]

    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            with_data = np.flatnonzero(pc.match_substring_regex(texts, f"{_TRIGGER.pattern}|{_NAMED}").fill_null(False).to_numpy(zero_copy_only=False))
            found = dict(zip(with_data.tolist(), find_spans(texts.take(pa.array(with_data)).to_pylist(), shared.value)))
            rows = [found.get(i, ([], [])) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), *(pa.array([sum(s[0] == k for s in base) for base, _ in rows], pa.int64()) for k in KINDS[:4]),
                pa.array([hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in rows], pa.string()),
                pa.array([_joined(sorted(base + more, key=_order)) for base, more in rows], pa.string())], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col).alias("searched_text"))
            .mapInArrow(run, f"`{id_col}` {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"))
