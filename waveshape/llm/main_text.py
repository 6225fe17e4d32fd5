"""The main text of web pages as the best-scoring contiguous region.

A page is read as a sequence of tags and words.  Words score positive and
tags negative; the region with the highest sum is found in one linear scan.
The weights come from pages that mark their article: what is more frequent
inside articles than outside scores higher, and the tags that lie around
articles cost as many words as the marked articles allow.  Adverts, forms,
comments and the like, which may stand in the middle of an article, are told
by their elements and class names and don't take part.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_MARK = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements whose content is never shown as text.
RAW = frozenset("script style noscript template svg iframe object textarea title".split())
#: Elements that hold navigation, notices or input, not the article.
ASIDE = frozenset("nav footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark such content in any element.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice popup modal newsletter subscribe"
    " nav navbar navigation menu breadcrumb breadcrumbs sidebar widget footer related recommended share social"
    " comment comments reply replies disqus".split()
)
#: Words that say such a thing of a container, but may name the topic of a heading or paragraph.
TOPIC_WORDS = frozenset("banner comment consent cookie cookies menu notice related reply social".split())
#: Words that may follow or precede those of an aside in one name, like "share-buttons".
NAME_PARTS = frozenset(
    "area bar block bottom box button buttons center container content field form group header icons inner item items left link links"
    " list main media outer overlay page panel post posts right row section site slot text title top unit wrap wrapper".split()
)
#: Elements that don't break a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements that mark a page's article.
ARTICLE = frozenset(("article", "main"))
#: Elements without content, and so without an end tag.
VOID = frozenset("area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split())
#: Inline elements that end at their own end tag even if blocks inside them are still open.
FORMATTING = frozenset("a b big code em font i s small strike strong tt u".split())
#: Void elements that only carry data, wherever they stand.
DATA = frozenset("base link meta".split())
#: What a page has in place of an element that is left out.
GAP = "gap"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ROWS = frozenset("thead tbody tfoot".split())
_CELLS = frozenset(("td", "th"))
_TABLE = frozenset(("table", "tr", "caption", "colgroup")) | _ROWS | _CELLS
#: Elements at whose start an open paragraph ends.
_ENDS_P = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header hgroup"
    " hr li main menu nav ol p pre search section summary table ul".split()
)
#: Weights of anything that the labelled pages don't show, and of a word that they show only outside articles.
WORD, TAG, OUTSIDE_WORD = 1.0, -0.05, 0.01
#: Words that one unit of a tag's log-odds may cost; the labelled pages decide.
TAG_COSTS = (1.0, 4.0, 16.0, 64.0)

Piece = tuple[str, str, int]


def _names_aside(name: str, topics: bool) -> bool:
    """Whether a class name or id is made of words for an aside: "share-buttons" is, "share-prices" isn't."""
    parts = {part for part in re.split(r"[^a-z]+", name) if part}
    marks = parts & ASIDE_WORDS
    return bool(marks) and parts <= ASIDE_WORDS | NAME_PARTS and (topics or not marks <= TOPIC_WORDS)


@lru_cache(16384)
def _aside(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    if "=" not in attributes or name in ("html", "body", "article", "main"):
        return False
    # The id of a heading repeats its words.
    marks = [value.strip("\"'").lower() for key, value in _MARK.findall(attributes) if name not in HEADINGS or key.lower() != "id"]
    return any(_names_aside(mark, name != "p" and name not in HEADINGS) for value in marks for mark in value.split())


def _ended_by(name: str) -> list[tuple[str, str]]:
    """Elements that end where ``name`` starts, each with the kind of element that shields it."""
    ended = [("p", "#button")] if name in _ENDS_P else []
    if name in ("li", "dt", "dd"):
        ended += [(n, "#item") for n in (("li",) if name == "li" else ("dt", "dd"))]
    elif name in _TABLE and name != "table":
        inner = ["caption", "colgroup", *(_CELLS if name in _CELLS else (*_CELLS, "tr"))]
        ended += [(n, "#table") for n in (inner if name in _CELLS or name == "tr" else (*inner, *_ROWS))]
    elif name in ("option", "optgroup"):
        ended += [(n, "#scope") for n in ("option", name)]
    elif name in ("rt", "rp"):
        ended += [("rt", "#block"), ("rp", "#block")]
    elif name in ("a", "button"):
        ended.append((name, "#block" if name == "a" else "#scope"))
    return ended


@lru_cache(4096)
def _traits(name: str) -> tuple[tuple[str, ...], list[tuple[str, str]], str]:
    """What an element counts as while open, what its start ends, and what shields it from its end tag."""
    block, cell = name not in INLINE, name in _CELLS or name in ("table", "caption")
    kinds = {
        "#block": block, "#item": block and name not in ("address", "div", "p"), "#scope": cell, "#table": name == "table",
        "#button": cell or name == "button", "#list": cell or name in ("ul", "ol"),
    }
    shield = "#table" if name in _TABLE else {"p": "#button", "li": "#list"}.get(name, "#scope" if block else "#block")
    return ("h1" if name in HEADINGS else name, *(k for k, holds in kinds.items() if holds)), _ended_by(name), shield


class _OpenElements:
    """The elements open at a place of a page.

    As in HTML, an element ends at its own end tag, at that of an element
    around it, or where one starts that it can't hold: a paragraph at the next
    block, a list item at the next item, a table cell at the next cell or row.
    """

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(lambda: [-1])

    def innermost(self, name: str, shield: str) -> int:
        """Depth of the last open ``name``, or the number of open elements if a shield lies in between or none is open."""
        at = self.places[name][-1]
        return at if at >= 0 and at >= self.places[shield][-1] else len(self.names)

    def _cut(self, depth: int) -> None:
        while len(self.names) > depth:
            for kind in _traits(self.names.pop())[0]:
                self.places[kind].pop()

    def make_way(self, name: str) -> None:
        """End what can't hold an element that starts."""
        ended = _traits(name)[1]
        if ended:
            self._cut(min(self.innermost(*e) for e in ended))

    def start(self, name: str) -> None:
        for kind in _traits(name)[0]:
            self.places[kind].append(len(self.names))
        self.names.append(name)

    def end(self, name: str) -> None:
        kinds, _, shield = _traits(name)
        self._cut(self.innermost(kinds[0], shield))


def pieces(page: str) -> Iterator[Piece]:
    """``(kind, text, words)`` of a page in order: a tag's name, the text below a block element, or a ``GAP``."""
    at, block = 0, ""
    elements, skip = _OpenElements(), -1  # the depth of an element whose content is left out
    endless: set[str] = set()
    end = len(page)
    while at < end:
        match = _TAG.search(page, at)
        stop = match.start() if match else end
        if stop > at and skip < 0:
            text = page[at:stop]
            yield f"word {block}", text, len(text.split())
        if not match:
            return
        at = match.end()
        closing, name, attributes = match.group(1), (match.group(2) or "").lower(), match.group(3) or ""
        if not name:
            continue
        holds = not closing and name not in VOID and not attributes.endswith("/")
        if holds and name in RAW:
            over = None if name in endless else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            if over:
                at = over.end()
            elif skip < 0:
                at = end
            else:
                endless.add(name)
            if skip < 0:
                yield GAP, "", 0
            continue
        if name in DATA:
            continue
        if closing:
            own = skip >= 0 and name in FORMATTING and name == elements.names[skip] and elements.places[name][-1] == skip
            elements.end(name)
            own = own or len(elements.names) == skip
        else:
            own = False
            elements.make_way(name)
        over = own or len(elements.names) <= skip or name == "body" or (name in ARTICLE and not closing)
        if holds:
            elements.start(name)
        if skip >= 0:
            if not over:
                continue
            skip = -1
            if own:
                continue
        banner = name == "header" and all(elements.places[n][-1] < 0 for n in ARTICLE)
        if holds and (banner or _aside(name, attributes)):
            skip = len(elements.names) - 1
            yield name if name in INLINE else GAP, "", 0
            continue
        if name not in INLINE:
            block = "" if closing else name
        yield ("/" if closing else "") + name, "", 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch.column("html").to_pylist():
            counts = outside
            for kind, _, words in pieces(page):
                if kind == "/article" or kind == "/main":
                    counts = outside
                if kind != GAP:
                    counts[kind] += words if kind.startswith("word") else 1
                if kind in ARTICLE:
                    counts = inside
    kinds = sorted({*inside, *outside})
    yield pa.RecordBatch.from_arrays(
        [pa.array(kinds, pa.string()), *(pa.array([c[k] for k in kinds], pa.int64()) for c in (inside, outside))],
        ["kind", "inside", "outside"],
    )


def _misplaced_words(page: list[Piece], weights: dict[str, float]) -> int:
    """Words of the marked article outside the best region, and other words inside it."""
    start, end = best_region(page, weights)
    inside, wrong = False, 0
    for k, (kind, _, words) in enumerate(page):
        if kind.lstrip("/") in ARTICLE:
            inside = kind in ARTICLE
        wrong += words * (inside != (start <= k < end))
    return wrong


def learn_weights(pages: DataFrame, html_column: str = "html", sample: int = 4000) -> dict[str, float]:
    """Log-odds of each tag, and of words below each element, for lying inside an article.

    Learns from about ``sample`` pages with one marked article, picked by a
    hash of their content, and from the 2,000 most frequent kinds of tags and
    words on them.  Words score from ``OUTSIDE_WORD`` to ``WORD``, tags at most
    ``TAG``.  The log-odds of tags are multiplied by the one of ``TAG_COSTS``
    with which the best regions differ least from the marked articles; of
    equals, by the highest, so that text on the far side of an article's
    border is least likely to be taken in.
    """
    page = F.col(html_column)
    marked = pages.select(page.alias("html")).where(page.rlike(r"(?i)<(article|main)[\s>]"))
    count = marked.count()
    if count > sample:
        marked = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_003)) < 1_000_003 * sample // count)
    counts = (
        marked.mapInArrow(_count, "kind string, inside long, outside long")
        .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .where("inside + outside > 0")
        .orderBy(F.desc(F.col("inside") + F.col("outside")), "kind").limit(2000).collect()
    )
    total_in, total_out = (1 + sum(r[k] for r in counts) for k in ("inside", "outside"))
    odds = {r.kind: math.log((r.inside + 0.5) / total_in) - math.log((r.outside + 0.5) / total_out) for r in counts}
    choices = [
        {k: min(WORD, max(OUTSIDE_WORD, v)) if k.startswith("word") else min(TAG, cost * v) for k, v in odds.items()}
        for cost in TAG_COSTS
    ]

    def misplaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrong = [0] * len(choices)
        for batch in batches:
            for text in batch.column("html").to_pylist():
                read = list(pieces(text))
                for k, weights in enumerate(choices):
                    wrong[k] += _misplaced_words(read, weights)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(choices)), pa.int32()), pa.array(wrong, pa.int64())], ["choice", "wrong"])

    totals = marked.mapInArrow(misplaced, "choice int, wrong long").groupBy("choice").agg(F.sum("wrong").alias("wrong")).collect()
    return choices[min(totals, key=lambda r: (r.wrong, -r.choice)).choice if totals else 0]


def best_region(page: list[Piece], weights: dict[str, float]) -> tuple[int, int]:
    """Bounds of the contiguous pieces with the highest sum of scores; empty if no words."""
    best, bounds = 0.0, (0, 0)
    score, start = 0.0, 0
    for k, (kind, _, words) in enumerate(page):
        score += words * weights.get(kind, WORD) if kind.startswith("word") else weights.get(kind, TAG)
        if score <= 0:
            score, start = 0.0, k + 1
        elif score > best:
            best, bounds = score, (start, k + 1)
    return bounds


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best region, one blank line apart, with white space made single spaces."""
    read = list(pieces(page))
    start, end = best_region(read, weights)
    blocks, open_block = [], []
    for kind, text, _ in read[start:end]:
        if kind.startswith("word"):
            open_block.append(text)
        elif kind.lstrip("/") == "br":
            open_block.append(" ")
        elif kind.lstrip("/") not in INLINE:
            blocks.append(open_block)
            open_block = []
    blocks.append(open_block)
    plain = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n\n".join(block for block in plain if block)


def extract_main_text(
    pages: DataFrame,
    weights: dict[str, float],
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """The main text of every page: the id and URL columns, ``text`` and ``n_chars`` (its code points).

    A page that is null, empty or has no words gives an empty text.  Rows are
    independent: ids may be null or repeat, and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"id {kind}, url string, text string, n_chars long").toDF(
        id_column, url_column, "text", "n_chars"
    )
