"""Main text of web pages by two passes over their text blocks.

Blocks are decided by link density, length and density of stop words, or without stop words if
the page is in a language whose stop words are not listed. Short blocks, such as headings, tell
too little by themselves; in the second pass they take the label of the nearest decided block. On
a page of nothing but short blocks, neighbouring paragraphs are measured together. Inside an
article every block is text unless all its words are links; headings may be links.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks of at least so many words are decided by their stop words.
LONG_WORDS = 12
MIN_STOP_SHARE = 0.15
MAX_LINK_SHARE = 0.4

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it its of on or that the this to was were with which you not but they
au aux avec ce ces dans de des du elle en est et il ils la le les leur ne ou par pas pour que qui sa se son sont sur un une
aber als auch auf aus bei das dem den der die ein eine einer es ich im ist mit nicht sich sie sind und von war wie wird zu zum
al como con del el era ese esta este la las lo los mas no para pero por se ser sin su sus una unos y
""".split())

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED_TAGS = frozenset("""aside audio button canvas dialog footer head iframe menu nav noscript object script select
style svg template textarea title video""".split())
#: Last words of a class, id or role that mark menus, notices, adverts, comments and the like.
DROPPED_NAMES = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted
recommended related share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Of these, names of parts that may hold articles of their own, such as readers' comments.
COMMENT_NAMES = frozenset("comment comments disqus".split())
#: Words at a name's end that tell nothing about what the element holds.
PLAIN_NAMES = frozenset("""bar block body bottom box button buttons icon icons inner item items left link links list post posts right
section slot top""".split())
#: First words of names that tell what else is on the page, as in has-sidebar.
STATE_NAMES = frozenset("has have hide is no not show with without".split())
_NAMES = regex.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = regex.compile(r"\p{L}+")
#: Letters of scripts without spaces between words; two count as one word.
_UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


#: An element dropped for its name may still hold an article that is kept.
KEPT, DROPPED_BUT_ARTICLES, DROPPED = range(3)


@dataclass
class Block:
    article: bool
    heading: bool
    paragraph: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    #: Whether a letter or digit stands outside links.
    plain: bool = False


def dropped_name(name: str) -> str | None:
    """The word of a class, id or role that marks its element as no main text, if any."""
    words = [w.lower() for w in _NAMES.findall(name)]
    while len(words) > 1 and words[-1] in PLAIN_NAMES:
        words.pop()
    return words[-1] if words and words[-1] in DROPPED_NAMES and words[0] not in STATE_NAMES else None


class _Blocks(HTMLParser):
    """Splits a page into text blocks, leaving out parts that are never main text.

    Some sites put the whole page into a form, so an article inside a form is kept; with
    ``forms``, so is everything else in forms.
    """

    def __init__(self, forms: bool = False):
        super().__init__(convert_charrefs=True)
        self.forms, self.form_seen = forms, False
        #: Open elements: tag, whether dropped (KEPT to DROPPED), whether inside an article.
        self.open: list[tuple[str, int, bool]] = [("", KEPT, False)]
        #: Places of each tag among the open elements.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.links = 0
        self.blocks = [Block(False, False)]

    def _new_block(self) -> None:
        tag, _, article = self.open[-1]
        self.blocks.append(Block(article, tag in HEADINGS, tag == "p"))

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            if tag == "hr":
                self._new_block()
            elif tag == "br":
                self.handle_data(" ")
            return
        if tag in BLOCK_TAGS:  # a block ends an open paragraph
            self._close("p", BLOCK_TAGS - {"p"})
        if tag in ("li", "dd", "dt", "td", "th", "tr", "option"):
            self._close(tag, frozenset(("ul", "ol", "dl", "table", "select")) | ({"tr"} if tag in ("td", "th") else set()))
        _, dropped, article = self.open[-1]
        if tag in DROPPED_TAGS or (tag == "header" and not article):
            dropped = DROPPED
        elif tag == "form":
            self.form_seen = True
            dropped = dropped if self.forms else max(dropped, DROPPED_BUT_ARTICLES)
        elif tag in ("article", "main"):
            dropped = KEPT if dropped == DROPPED_BUT_ARTICLES else dropped
        elif tag not in ("html", "body"):
            names = {dropped_name(n) for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()} - {None}
            if names:
                dropped = max(dropped, DROPPED if names & COMMENT_NAMES else DROPPED_BUT_ARTICLES)
        self.links += tag == "a"
        self.places[tag].append(len(self.open))
        self.open.append((tag, dropped, article or tag in ("article", "main")))
        if tag in BLOCK_TAGS:
            self._new_block()

    def _close(self, tag: str, within: frozenset) -> None:
        """Close the last open ``tag``, and all in it, unless an element of ``within`` is open inside."""
        if not self.places[tag]:
            return
        last = self.places[tag][-1]
        if any(self.places[t][-1] > last for t in within if self.places[t]):
            return
        for name, *_ in self.open[last:]:
            self.places[name].pop()
            self.links -= name == "a"
        del self.open[last:]

    def handle_endtag(self, tag):
        self._close(tag, frozenset() if tag in BLOCK_TAGS or tag in DROPPED_TAGS else BLOCK_TAGS)
        if tag in BLOCK_TAGS:
            self._new_block()

    def handle_data(self, data):
        if self.open[-1][1] == KEPT:
            self.blocks[-1].pieces.append(data)
            if self.links:
                self.blocks[-1].linked += len(data.strip())
            elif not self.blocks[-1].plain:
                self.blocks[-1].plain = any(map(str.isalnum, data))


def _size(text: str) -> int:
    """Words of a text; in scripts without spaces, two letters count as one more."""
    return len(_WORD.findall(text)) + len(_UNSPACED.findall(text)) // 2


def _decided(blocks: list[tuple[Block, str]]) -> list[bool | None]:
    """First pass: whether each block is text, or None where it tells too little by itself."""
    linked = [not b.plain if b.article else b.linked > MAX_LINK_SHARE * len(text) for b, text in blocks]
    # Words and stop words of long loose blocks.
    long: dict[int, tuple[int, int]] = {}
    for i, (block, text) in enumerate(blocks):
        if not block.article and not linked[i] and _size(text) >= LONG_WORDS:
            words = _WORD.findall(text.lower())
            long[i] = len(words), sum(w in STOP_WORDS for w in words)
    listed = sum(s for _, s in long.values()) >= MIN_STOP_SHARE * sum(n for n, _ in long.values())
    labels: list[bool | None] = []
    for i, (block, _) in enumerate(blocks):
        if block.article:
            labels.append(block.heading or not linked[i])
        elif linked[i]:
            labels.append(None if block.heading else False)
        else:
            labels.append(True if i in long and (not listed or long[i][1] >= MIN_STOP_SHARE * long[i][0]) else None)
    if True not in labels:
        _join_short(blocks, labels)
    return labels


def _join_short(blocks: list[tuple[Block, str]], labels: list[bool | None]) -> None:
    """Undecided paragraphs that follow each other are text if they are long together."""
    run: list[int] = []
    for i in range(len(blocks) + 1):
        if i < len(blocks) and labels[i] is None and blocks[i][0].paragraph:
            run.append(i)
        elif i == len(blocks) or labels[i] is False:
            if sum(_size(blocks[j][1]) for j in run) >= LONG_WORDS:
                for j in run:
                    labels[j] = True
            run = []


def main_text(html: str | None) -> str:
    """Main text of a page: its blocks joined by an empty line, white space in each as one
    space. Null, empty and text-free pages give an empty text. Time grows in proportion to the
    page, however deeply its elements are nested and whether or not they are closed."""
    text, forms = _main_text(html or "", False)
    return text or (_main_text(html or "", True)[0] if forms else "")


def _main_text(html: str, forms: bool) -> tuple[str, bool]:
    """Main text with or without what stands in forms, and whether the page has a form."""
    parser = _Blocks(forms)
    parser.feed(html)
    parser.close()
    blocks = [(b, text) for b in parser.blocks if (text := " ".join("".join(b.pieces).split()))]
    labels = _decided(blocks)
    # Each undecided block follows the nearest decided loose block, text rather than not on ties.
    decided = [i for i, (b, _) in enumerate(blocks) if not b.article and labels[i] is not None]
    kept, after = [], 0
    for i, (_, text) in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            after += 1
        label = labels[i]
        if label is None:
            sides = [(abs(i - j), not labels[j]) for j in decided[max(after - 1, 0):after + 1]]
            label = bool(sides) and not min(sides)[1]
        if label:
            kept.append(text)
    return "\n\n".join(kept), parser.form_seen


def extract_pages(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the ``keep`` columns, text (main text, empty if none) and n_chars."""
    def run(batches):
        for batch in batches:
            texts = [main_text(h) for h in batch.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], [*keep, "text", "n_chars"])

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(*keep, F.col(html_col).alias("page_html")).mapInArrow(run, f"{kinds}, text string, n_chars long")
