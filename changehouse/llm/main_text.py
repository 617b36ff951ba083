"""The main text of web pages, by minimum-cut labelling of their text blocks.

A page is cut into blocks of text at its block-level tags.  A small classifier gives each
block a cost for being called article and one for being called surroundings; these are
the capacities to the two terminals of a graph.  Neighbouring blocks, and blocks close in
the document tree, are tied by smoothness edges, so a short paragraph inside an article
goes with the article.  The minimum cut between the terminals is the cheapest labelling.

Tags and class names mark surroundings such as menus and comments.  A mark on a wrapper
around the page's own text, such as a page-wide form, is ignored.

Scripts, styles, comments and the head have no blocks.  Character references are
decoded and white space inside a block becomes one space.  A null page, or one without
article text, gives an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_OUTSIDE = frozenset("nav footer aside form header menu dialog button head".split())
_INSIDE = frozenset(("article", "main"))
# Words in class, id or role that name the parts around an article.
_OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs footer "
    "header masthead sidebar aside related recommended comment comments respond disqus cookie cookies consent notice newsletter "
    "subscribe signup share sharing social login search popup modal widget copyright legal contentinfo complementary".split()
)
_SPLIT = re.compile(r"[a-z]+")


# Prices are compared as whole numbers, so that equal cuts are recognised.
_EXACT = 1_000_000


@dataclass
class _Element:
    tag: str
    marked: bool
    inside: bool
    depth: int
    up: _Element | None = None
    outside: bool = False
    # Characters of text below it, and those of them that are under no further mark.
    size: int = 0
    free: int = 0


@dataclass
class Block:
    """A run of text between block-level tags, with where it stands."""

    element: _Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def _child(up: _Element, tag: str, attributes: str) -> _Element:
    words = {w for m in _MARKS.finditer(attributes) for w in _SPLIT.findall("".join(filter(None, m.groups())).lower())}
    # Inside an article, its own header holds the title.
    names_outside = tag in _OUTSIDE and not (tag == "header" and up.inside)
    marked = names_outside or bool(words & _OUTSIDE_WORDS and tag not in ("body", "html", "article", "main"))
    return _Element(tag, marked, up.inside or tag in _INSIDE, up.depth + 1, up)


def _ignore_wrappers(heart: _Element, free: int) -> None:
    """Take the marks off what wraps the page's own text, from the outermost wrapper inwards.

    ``free`` is how much text no mark covers.  A mark stays where that text outweighs what
    it covers: comments and teasers can be articles, too.  Without an article below it, a
    wrapper must hold nearly all text, and be a form or have marked parts of its own.
    """
    chain, article = [], False
    while heart.up is not None:
        chain.append((heart, article))
        article = article or heart.tag in _INSIDE
        heart = heart.up
    for at, article in reversed(chain):
        if at.marked:
            wraps = at.size > free if article else at.size > 4 * free and (at.tag == "form" or at.free < at.size)
            if not wraps or at.tag in _OUTSIDE - {"form"}:
                return
            at.marked = False
            free += at.free


def _settle(elements: list[_Element], found: list[Block]) -> None:
    """Decide which elements are surroundings; ``elements`` has parents before children."""
    for block in found:
        size = sum(map(len, block.parts)) - block.linked
        block.element.size += size
        block.element.free += size
    for element in reversed(elements[1:]):
        element.up.size += element.size
        element.up.free += 0 if element.marked else element.free
    articles = [e for e in elements if e.tag == "article"] or [b.element for b in found]
    if articles:
        _ignore_wrappers(max(articles, key=lambda e: e.size), elements[0].free)
    for element in elements[1:]:
        element.outside = element.marked or element.up.outside


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in reading order."""
    here = _Element("", False, False, 0)
    elements, found, current, links = [here], [], None, 0
    for token in _TOKEN.finditer(html):
        tag = token[3]
        if tag is None:
            text = token[0]
            if token[1] is None and (text[0] != "<" or text == "<"):
                if current is None:
                    current = Block(here)
                    found.append(current)
                current.parts.append(text)
                if links:
                    current.linked += len(text)
            continue
        tag, closing = tag.lower(), bool(token[2])
        if tag == "a":
            links = 0 if closing else 1
        if tag in _INLINE:
            if tag == "br" and current is not None:
                current.parts.append(" ")
            continue
        current = None
        if closing:
            at = here
            while at.up is not None and at.tag != tag:
                at = at.up
            if at.up is not None:
                here = at.up
        elif tag not in _VOID:
            # A paragraph ends where the next one starts.
            if tag == here.tag and tag in ("p", "li", "tr", "td", "dd", "dt", "option") and here.up is not None:
                here = here.up
            here = _child(here, tag, token[4])
            elements.append(here)
    found = [b for b in found if b.text]
    _settle(elements, found)
    return found


def _costs(block: Block, plain: bool) -> tuple[float, float]:
    """What it costs to call a block surroundings, and to call it article.

    On a ``plain`` page, without an element that holds the article, text is taken for the
    article unless marks or links speak against it, however short it is.
    """
    size = len("".join(block.parts))
    score = 3.0 if block.element.inside else 1.5 if plain else 0.0
    score += min(size, 400) / 200 - 1.0
    score -= 3.0 * block.linked / max(size, 1)
    if block.element.tag in ("h1", "h2", "h3", "p", "pre", "blockquote"):
        score += 0.8
    if block.element.outside:
        score -= 12.0
    return max(score, 0.0), max(-score, 0.0)


def _tie(a: Block, b: Block) -> float:
    """Smoothness between two neighbours: the closer in the tree, the stronger."""
    if a.element.outside != b.element.outside or a.element.inside != b.element.inside:
        return 0.1
    if a.element.up is b.element.up or a.element is b.element:
        return 1.0
    return 0.5 if abs(a.element.depth - b.element.depth) <= 1 else 0.25


def minimum_cut(costs: list[tuple[float, float]], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source side of the minimum cut; of several, the one that keeps fewest.

    ``costs`` has each node's capacity from the source and to the sink, ``ties`` the
    capacities between nodes, the same both ways.  A cut is a labelling whose price is what it
    severs.  As ties join near neighbours only, the cheapest one is found from node to node:
    all that matters of the past are the labels within reach of a tie.
    """
    reach = max((abs(a - b) for a, b, _ in ties), default=0)
    earlier: list[list[tuple[int, int]]] = [[] for _ in costs]
    for a, b, weight in ties:
        earlier[max(a, b)].append((abs(a - b) - 1, round(weight * _EXACT)))
    best, trail = {0: (0, 0)}, []
    for (keep, drop), tied in zip(costs, earlier, strict=True):
        after: dict[int, tuple[int, int]] = {}
        came: dict[int, tuple[int, int]] = {}
        for labels, (price, kept) in best.items():
            for label, own in enumerate((keep, drop)):
                severed = sum(weight for back, weight in tied if labels >> back & 1 != label)
                state, found = (labels << 1 | label) & (1 << reach) - 1, (price + round(own * _EXACT) + severed, kept + label)
                if state not in after or found < after[state]:
                    after[state], came[state] = found, (labels, label)
        best = after
        trail.append(came)
    state, chosen = min(best, key=best.get), []
    for came in reversed(trail):
        state, label = came[state]
        chosen.append(bool(label))
    return chosen[::-1]


def page_text(html: str | None) -> str:
    """The article's blocks, one a line."""
    found = blocks(html) if html else []
    if not found:
        return ""
    plain = not any(b.element.inside for b in found)
    costs = [_costs(b, plain) for b in found]
    ties = [(i, i + 1, _tie(found[i], found[i + 1])) for i in range(len(found) - 1)]
    # Blocks two apart under one parent also lean on each other.
    ties += [(i, i + 2, 0.3) for i in range(len(found) - 2) if found[i].element.up is found[i + 2].element.up]
    kept = minimum_cut(costs, ties)
    return "\n".join(b.text for b, keep in zip(found, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace or add the column ``text`` with the main text of each row's page."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([page_text(t) for t in texts], dtype=object)

    return pages.withColumn("text", extract(F.col(html)))
