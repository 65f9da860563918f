"""Main text of web pages.

A page is cut into flat blocks of text at every tag that isn't inline. A block is described by its
number of words and share of linked words, by those of its neighbours, and by whether it stands in an
article or in a part such as a menu, footer or comment section. A decision tree, trained on a small table
of labelled blocks, tells the article's blocks from the rest.

Names of elements tell such parts, but some names mislead: a section named "search" can be a chapter, and a
form can wrap the whole page. So an element that holds the article never counts as another part, and where
articles use a name as well, a second tree weighs it against the words and links of the whole element.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_source

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
ASIDE = frozenset("nav footer aside menu dialog".split())
NEVER_ASIDE = ARTICLE | {"html", "body"}

# Words for something else than the article. An element has such a part's name (class, id or role) if the whole name is
# made of these words and words for layout. The doubtful ones also name chapters and boxes of articles.
_SURE = re.compile(
    r"ads?|adsbygoogle|advert\w*|alerts?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|modal|newsletter|"
    r"notices?|popup|promo|repl(?:y|ies)|respond|sidebar|signup|sponsor\w*|subscribe"
)
_DOUBTFUL = re.compile(
    r"banner|breadcrumbs?|masthead|menu|nav|navbar|navigation|related|search|share|sharing|social|toolbar|widgets?"
)
_LAYOUT = re.compile(
    r"area|articles?|bar|block|body|bottom|box|buttons?|column|container|content|form|global|header|icons?|inner|items?|left|links?|list|"
    r"main|media|outer|page|panel|posts?|primary|right|secondary|section|site|slot|stories|text|thread|title|top|unit|wrap|wrapper|[0-9]+(?:x[0-9]+)?|"
)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|select|textarea|button|title|object)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.I | re.S,
)


class Block(NamedTuple):
    """A stretch of text, its words and linked words, and the kind of place it stands in."""

    text: str
    words: int
    linked: int
    in_article: bool
    in_other: bool


@lru_cache(10_000)
def otherness(name: str) -> float:
    """How surely an element called ``name`` holds something else than the article: 1, 0.5 or 0."""
    words = name.lower().replace("_", "-").split("-")
    sure, doubtful = (any(map(kind.fullmatch, words)) for kind in (_SURE, _DOUBTFUL))
    if not (sure or doubtful) or not all(_SURE.fullmatch(w) or _DOUBTFUL.fullmatch(w) or _LAYOUT.fullmatch(w) for w in words):
        return 0.0
    return 1.0 if sure else 0.5


def other_parts(parts: list[tuple[int, float]], texts: list[tuple[int, int, int, int]]) -> list[bool]:
    """Which of ``parts`` are something else than the article, or lie in such a part.

    A part is the number of the one around it (-1 for the page) and its otherness. A text is its words, its
    linked words, its part, and the part around its ``article`` or ``main`` element (-2 without one). The last
    value is for the page itself.
    """

    def within(rows: list[tuple[int, int]]) -> list[int]:
        sums = [0] * (len(parts) + 1)
        for part, n in rows:
            sums[part] += n
        for k in range(len(parts) - 1, -1, -1):
            sums[parts[k][0]] += sums[k]
        return sums

    plain = within([(part, words - linked) for words, linked, part, _ in texts])
    framed = within([(frame, words - linked) for words, linked, _, frame in texts if frame > -2])
    marks = [False] * (len(parts) + 1)
    for k, (outer, other) in enumerate(parts):
        # All articles and most words of the page: this is no comment section.
        holds = framed[k] == framed[-1] > 0 and 2 * plain[k] > plain[-1]
        marks[k] = marks[outer] or (other == 1 and not holds)
    rest = [text for text in texts if not marks[text[2]]]
    words, linked = within([(part, n) for n, _, part, _ in rest]), within([(part, n) for _, n, part, _ in rest])
    for k, (outer, other) in enumerate(parts):
        holds = 2 * (words[k] - linked[k]) > words[-1] - linked[-1]
        doubted = other == 0.5 and not holds and decide(PART_TREE, (words[k], linked[k] / max(words[k], 1)))
        marks[k] = marks[k] or marks[outer] or bool(doubted)
    return marks


def blocks_of(page: str | None) -> list[Block]:
    """The blocks of text of a page in order, with character references decoded and white space joined."""
    page = page or ""
    found: list[tuple[str, int, int, int, int]] = []
    parts: list[tuple[str, bool]] = []
    others: list[tuple[int, float]] = []
    open_tags: list[tuple[str, int, int]] = []  # name, innermost of the others, the one around the article
    links = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(part for part, _ in parts)).split())
        if text:
            linked = sum(len(html.unescape(part).split()) for part, link in parts if link)
            _, other, frame = open_tags[-1] if open_tags else ("", -1, -2)
            found.append((text, len(text.split()), linked, other, frame))
        parts.clear()

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append((page[at : tag.start()], links > 0))
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            links = 0 if tag[2] else 1
        elif name == "br":
            parts.append((" ", False))
        if not name or name in INLINE:
            continue
        end_block()
        links = 0
        if tag[2]:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
            if depth is not None:
                del open_tags[depth:]
        elif name not in VOID and not (name == "p" or tag[4].endswith("/")):
            _, other, frame = open_tags[-1] if open_tags else ("", -1, -2)
            if name in ARTICLE:
                frame = other
            elif name not in NEVER_ASIDE:
                names = [n for value in _NAMED.findall(tag[4]) for n in value.strip("\"'").split()] if tag[4] else []
                mark = 1.0 if name in ASIDE or (name == "header" and frame == -2) else max(map(otherness, names), default=0.0)
                if name == "form":
                    mark = max(mark, 0.5)
                if mark:
                    others.append((other, mark))
                    other = len(others) - 1
            open_tags.append((name, other, frame))
    parts.append((page[at:], links > 0))
    end_block()
    marks = other_parts(others, [text[1:] for text in found])
    return [Block(text, words, linked, frame > -2, marks[other]) for text, words, linked, other, frame in found]


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """For each block: words and linked share of itself, the block before and the one after; its place."""
    own = [(float(b.words), b.linked / b.words) for b in blocks]
    around = [(0.0, 0.0), *own, (0.0, 0.0)]
    return [
        (*around[k + 1], *around[k], *around[k + 2], float(b.in_article), float(b.in_other)) for k, b in enumerate(blocks)
    ]


# Labelled blocks, written by hand from common page layouts: words, linked share, the same of the block before
# and after, in an article, in another part, and whether it belongs to the main text.
LABELLED = [
    (9, 0.0, 0, 0.0, 60, 0.0, 1, 0, 1), (60, 0.0, 9, 0.0, 45, 0.0, 1, 0, 1), (45, 0.1, 60, 0.0, 2, 0.0, 1, 0, 1),
    (2, 0.0, 45, 0.1, 80, 0.0, 1, 0, 1), (80, 0.2, 2, 0.0, 1, 0.0, 1, 0, 1), (1, 0.0, 80, 0.2, 3, 0.0, 1, 0, 1),
    (3, 0.0, 1, 0.0, 12, 0.0, 1, 0, 1), (12, 0.5, 3, 0.0, 0, 0.0, 1, 0, 1), (4, 1.0, 60, 0.0, 70, 0.0, 1, 0, 1),
    (5, 0.0, 1, 1.0, 0, 0.0, 1, 0, 1), (7, 0.0, 20, 0.0, 8, 0.0, 1, 0, 1), (1, 0.0, 0, 0.0, 2, 0.0, 1, 0, 1),
    (4, 1.0, 3, 1.0, 2, 1.0, 1, 0, 1), (1, 0.0, 2, 1.0, 1, 1.0, 1, 0, 1), (3, 0.3, 2, 1.0, 4, 1.0, 1, 0, 1),
    (3, 1.0, 9, 0.0, 2, 1.0, 1, 0, 1), (9, 0.9, 1, 1.0, 8, 1.0, 1, 0, 1), (2, 0.0, 1, 1.0, 0, 0.0, 1, 0, 1),
    (5, 0.0, 3, 1.0, 40, 0.0, 1, 0, 1), (2, 0.0, 8, 1.0, 0, 0.0, 1, 0, 1), (12, 0.2, 5, 0.8, 9, 0.0, 1, 0, 1),
    (6, 0.0, 3, 1.0, 0, 0.0, 1, 0, 1), (7, 0.0, 1, 1.0, 50, 0.0, 1, 0, 1),
    (3, 0.0, 1, 1.0, 20, 0.0, 0, 0, 1), (5, 0.0, 2, 1.0, 18, 0.1, 0, 0, 1), (2, 0.0, 1, 1.0, 35, 0.0, 0, 0, 1),
    (8, 0.0, 1, 1.0, 55, 0.0, 0, 0, 1), (55, 0.0, 8, 0.0, 70, 0.1, 0, 0, 1), (70, 0.1, 55, 0.0, 30, 0.0, 0, 0, 1),
    (30, 0.0, 70, 0.1, 4, 0.0, 0, 0, 1), (22, 0.1, 3, 1.0, 25, 0.0, 0, 0, 1), (120, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (16, 0.0, 40, 0.0, 3, 1.0, 0, 0, 1), (6, 0.0, 30, 0.0, 90, 0.0, 0, 0, 1), (3, 0.0, 64, 0.0, 48, 0.0, 0, 0, 1),
    (25, 0.0, 40, 0.0, 0, 0.0, 0, 0, 1), (18, 0.0, 90, 0.0, 0, 0.0, 0, 0, 1), (35, 0.1, 20, 0.0, 0, 0.0, 0, 0, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (2, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (1, 1.0, 2, 1.0, 9, 0.0, 0, 1, 0),
    (14, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0), (40, 0.0, 5, 0.0, 12, 0.0, 0, 1, 0), (12, 0.2, 40, 0.0, 0, 0.0, 0, 1, 0),
    (25, 0.0, 3, 0.0, 30, 0.0, 1, 1, 0), (3, 0.0, 25, 0.0, 30, 0.0, 1, 1, 0), (70, 0.0, 4, 0.0, 20, 0.0, 1, 1, 0),
    (1, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (3, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (2, 1.0, 60, 0.0, 3, 1.0, 0, 0, 0),
    (9, 0.9, 2, 1.0, 8, 1.0, 0, 0, 0), (18, 0.9, 9, 0.9, 12, 1.0, 0, 0, 0), (4, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0),
    (6, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0), (5, 0.3, 2, 0.0, 3, 0.5, 0, 0, 0), (2, 0.0, 0, 0.0, 1, 1.0, 0, 0, 0),
]

# Labelled elements with a doubtful name: words, linked share, and whether they are something else than the article.
LABELLED_PARTS = [
    (0, 0.0, 1), (1, 0.0, 1), (2, 0.5, 1), (3, 0.0, 1), (5, 1.0, 1), (8, 0.9, 1), (9, 0.0, 1), (12, 0.3, 1), (14, 0.8, 1), (25, 0.9, 1),
    (30, 0.6, 1), (45, 0.7, 1), (60, 0.5, 1), (80, 0.9, 1), (150, 0.6, 1), (400, 0.95, 1),
    (24, 0.0, 0), (30, 0.1, 0), (40, 0.0, 0), (55, 0.2, 0), (80, 0.0, 0), (120, 0.25, 0), (200, 0.1, 0), (350, 0.3, 0), (900, 0.05, 0),
]


def grow(rows: list[tuple[float, ...]]):
    """A decision tree over ``rows`` (features, then a label 0 or 1): a label or ``(feature, cutoff, low, high)``.

    Each cut is the one that leaves the least mixed sides.
    """
    labels = [row[-1] for row in rows]
    if len(set(labels)) == 1:
        return labels[0]

    def mixed(side: list[float]) -> float:
        return sum(side) * (1 - sum(side) / len(side))

    best = None
    for k in range(len(rows[0]) - 1):
        values = sorted({row[k] for row in rows})
        for low, high in zip(values, values[1:]):
            cut = (low + high) / 2
            sides = [row[-1] for row in rows if row[k] <= cut], [row[-1] for row in rows if row[k] > cut]
            left = sum(map(mixed, sides))
            if best is None or left < best[0] - 1e-9:
                best = (left, k, cut)
    if best is None:
        return round(sum(labels) / len(labels))
    _, k, cut = best
    return k, cut, grow([row for row in rows if row[k] <= cut]), grow([row for row in rows if row[k] > cut])


def decide(tree, row: tuple[float, ...]) -> int:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


PART_TREE = grow(LABELLED_PARTS)


def main_text(page: str | None, tree) -> str:
    """The blocks of the article, one per line."""
    blocks = blocks_of(page)
    return "\n".join(block.text for block, row in zip(blocks, features(blocks)) if decide(tree, row))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each row of ``pages`` (``page_id, url, html``).

    A null page counts as empty, and a page without an article gives an empty text. Broken markup is read as
    far as it goes. Repeated rows stay; other columns are not read.
    """
    tree = grow(LABELLED)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, tree) for page in batch], dtype=object)

    texts = pages.select("page_id", "url", extract.asNondeterministic()("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all fetched pages, ready to join the documents."""
    return extracted(read_source(spark, source_dir, "pages"))
