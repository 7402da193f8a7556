"""The main text of web pages, by classification of flat text blocks.

A page is cut into blocks at every tag that starts or ends a paragraph, heading, list
item or the like. Each block is described by its words, the share of them in links, the
same for the blocks before and after it, and by what kind of region it stands in. A
decision tree, trained on the small table of labelled blocks in this module, tells which
blocks belong to the article.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose contents are never text of the page.
HIDDEN = ("script", "style", "noscript", "template", "textarea", "select", "title", "svg", "iframe", "object", "annotation", "annotation-xml", "button")
#: Elements of formulas, which stand within a sentence.
FORMULA = "math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose msub msup msubsup munder mover munderover mmultiscripts mtable mtr mtd"
#: Elements within a block; all others end it.
INLINE = frozenset(FORMULA.split()) | frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same kind ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Elements that hold the article, and those that hold what surrounds it.
ARTICLE, SURROUNDINGS = frozenset(("article", "main")), frozenset(("nav", "header", "footer", "aside", "form", "dialog", "menu"))
#: Words in class, id and role attributes of regions that are not part of an article. Articles
#: in regions of the first kind are comments or teasers. Those of the second also name the
#: layout of what is around the article; "has-sidebar" and the like name nothing else.
_WORD = r"(?i)(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])(%s)(?![a-z])"
OTHERS = re.compile(_WORD % r"ads?|advert\w*|sponsor\w*|promo\w*|comments?|replies|respond|disqus|related|recommended")
LAYOUT = re.compile(_WORD % r"banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|signup|nav\w*|menu|breadcrumbs?|sidebar|side|footer|header|masthead|share|sharing|social|widget|toolbar|login|search")

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)(?:>|$)|([^<]+|<)", re.S)
_NAMES = re.compile(r"(?i)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)")


class Region(NamedTuple):
    """Where an element stands: in an article element (1), a main element (2), an article in
    one (3), or none (0); in surroundings; in a region that its layout words mark, within
    the article if it is in one; and how many such regions there are around it, and around
    its article. ``doubtful`` numbers articles in regions that are named as comments, adverts
    and the like, or in forms: a wrapper of the whole page can be such a region too."""

    article: int = 0
    surroundings: bool = False
    marked: bool = False
    marks: int = 0
    around: int = 0
    doubtful: int = 0
    firm: bool = False

    def within(self, name: str, attributes: str, number: int) -> Region:
        """The region of an element in this one. An article ends the marks around it, as a
        wrapper of the whole page can have such a name; one in an article doesn't."""
        if name in ARTICLE:
            if self.surroundings and not self.firm and not self.article:
                return self._replace(article=1 if name == "article" else 2, surroundings=False, marked=False, around=0, doubtful=number)
            starts = not self.surroundings and self.article in ((0, 2) if name == "article" else (0,))
            return self._replace(article=self.article + (1 if name == "article" else 2), marked=False, around=self.marks) if starts else self
        named = " ".join(_NAMES.findall(attributes)) if name not in ("body", "html") else ""
        firm = name in SURROUNDINGS and name != "form" and not (name == "header" and self.article)
        surroundings = firm or name == "form" or bool(OTHERS.search(named))
        marked = bool(LAYOUT.search(named))
        return self._replace(surroundings=self.surroundings or surroundings, marked=self.marked or marked, marks=self.marks + marked, firm=self.firm or firm)


@dataclass
class Block:
    region: Region
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    @property
    def article(self) -> bool:
        return self.region.article > 0

    @property
    def notice(self) -> bool:
        """Whether it stands in surroundings, within an article or without one."""
        return self.region.surroundings or self.region.marked

    def close(self) -> bool:
        self.text = " ".join(html.unescape("".join(self.parts)).split())
        return bool(self.text)


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order. Tags that are missing, unclosed or cut off are
    taken as browsers take them, as far as it matters here."""
    found: list[Block] = []
    open_tags: list[tuple[str, Region]] = []
    block = Block(Region())
    links, at = 0, 0
    while token := _TOKEN.match(page, at):
        at = token.end()
        ending, name, attributes, text = token.groups()
        if text:
            block.parts.append(text)
            if links:
                block.linked += len(text.split())
            continue
        if not name:
            continue
        name = name.lower()
        if name in HIDDEN and not ending:
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if name == "a":
            links = 0 if ending else 1
        if name not in INLINE:
            if block.close():
                found.append(block)
            links = 0
        elif name not in ("a", "span") or ending:
            continue
        if ending:
            names = [t[0] for t in open_tags]
            if name in names:
                del open_tags[len(names) - 1 - names[::-1].index(name) :]
        elif name not in VOID and name not in INLINE:
            if name in SELF_ENDING and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            whole_page = name == "form" and not found and all(tag in ("html", "body") for tag, _ in open_tags)
            region = open_tags[-1][1] if open_tags else Region()
            open_tags.append((name, region if whole_page else region.within(name, attributes, at)))
        if name not in INLINE:
            block = Block(open_tags[-1][1] if open_tags else Region())
    if block.close():
        found.append(block)
    return _without_side_articles(_without_doubtful_articles(found))


def _without_doubtful_articles(blocks: list[Block]) -> list[Block]:
    """The same blocks. Doubtful articles count as surroundings, unless the page has no other
    article and one of them has more words than all that stands outside of surroundings."""
    sizes: Counter[int] = Counter()
    for block in blocks:
        if not block.notice:
            sizes[block.region.doubtful] += len(block.text.split())
    own = any(b.article and not b.region.doubtful and not b.notice for b in blocks)
    largest = max((d for d in sizes if d), key=lambda d: sizes[d], default=0)
    chosen = largest if not own and sizes[largest] > sizes[0] else 0
    for block in blocks:
        if block.region.doubtful not in (0, chosen):
            block.region = block.region._replace(article=0, surroundings=True)
    return blocks


def _without_side_articles(blocks: list[Block]) -> list[Block]:
    """The same blocks. Articles in more marked regions than others, such as teasers in a
    sidebar, count as surroundings."""
    articles = [b.region for b in blocks if b.article and not b.notice]
    kind = max((r.article for r in articles), default=0)
    least = min((r.around for r in articles if r.article == kind), default=0)
    for block in blocks:
        if block.region.around > least:
            block.region = block.region._replace(marked=True)
    return blocks


FEATURES = ("words", "link density", "words before", "link density before", "words after", "link density after", "in article", "in surroundings", "page has article")


def describe(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` for each block."""
    words = np.array([0, *(len(b.text.split()) for b in blocks), 0], float)
    density = np.array([0, *(b.linked for b in blocks), 0]) / np.maximum(words, 1)
    regions = np.array([(b.article, b.notice, False) for b in blocks], float).reshape(-1, 3)
    regions[:, 2] = any(b.article for b in blocks)
    return np.column_stack((words[1:-1], density[1:-1], words[:-2], density[:-2], words[2:], density[2:], regions))


#: Labelled blocks: ``FEATURES``, then 1 for a block of the article. They were labelled by
#: hand after common layouts: news pages, blogs, shops and forums, with and without an
#: article element.
LABELLED = np.array(
    [
        (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 1, 0),
        (1, 1.0, 1, 1.0, 9, 0.0, 0, 1, 1, 0),
        (6, 0.0, 1, 1.0, 12, 0.0, 0, 1, 1, 0),
        (60, 0.0, 5, 0.0, 40, 0.0, 0, 1, 1, 0),
        (9, 0.0, 80, 0.0, 0, 0.0, 0, 1, 1, 0),
        (12, 0.0, 6, 0.0, 90, 0.0, 1, 0, 1, 1),
        (90, 0.0, 12, 0.0, 40, 0.1, 1, 0, 1, 1),
        (3, 0.0, 90, 0.0, 9, 0.0, 1, 0, 1, 1),
        (1, 0.0, 3, 0.0, 1, 0.0, 1, 0, 1, 1),
        (4, 1.0, 50, 0.0, 60, 0.0, 1, 0, 1, 1),
        (30, 0.3, 50, 0.0, 4, 0.5, 1, 0, 1, 1),
        (7, 0.0, 1, 1.0, 2, 0.0, 1, 0, 1, 1),
        (2, 0.0, 7, 0.0, 3, 0.0, 1, 0, 1, 1),
        (3, 0.0, 2, 0.0, 110, 0.0, 1, 0, 1, 1),
        (1, 1.0, 4, 0.0, 2, 0.0, 1, 0, 1, 1),
        (5, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1, 1),
        (140, 0.0, 3, 1.0, 3, 1.0, 1, 0, 1, 1),
        (16, 0.9, 2, 0.0, 5, 0.0, 1, 0, 1, 1),
        (35, 0.0, 35, 0.0, 35, 0.0, 1, 0, 1, 1),
        (2, 0.0, 120, 0.0, 130, 0.0, 1, 0, 1, 1),
        (6, 0.5, 6, 0.5, 6, 0.5, 1, 0, 1, 1),
        (8, 0.0, 40, 0.0, 30, 0.0, 1, 1, 1, 0),
        (45, 0.0, 3, 0.0, 30, 0.0, 1, 1, 1, 0),
        (3, 1.0, 40, 0.0, 3, 1.0, 1, 1, 1, 0),
        (5, 0.0, 0, 0.0, 2, 1.0, 0, 0, 1, 0),
        (40, 0.1, 5, 0.0, 9, 0.0, 0, 0, 1, 0),
        (4, 0.0, 70, 0.0, 0, 0.0, 0, 0, 1, 0),
        (2, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0, 0),
        (3, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0, 0),
        (15, 0.9, 3, 1.0, 20, 0.8, 0, 0, 0, 0),
        (9, 0.0, 3, 1.0, 70, 0.0, 0, 0, 0, 1),
        (70, 0.0, 9, 0.0, 50, 0.1, 0, 0, 0, 1),
        (50, 0.1, 70, 0.0, 6, 0.0, 0, 0, 0, 1),
        (25, 0.2, 50, 0.0, 3, 1.0, 0, 0, 0, 1),
        (6, 0.0, 60, 0.0, 45, 0.0, 0, 0, 0, 1),
        (4, 0.0, 2, 1.0, 65, 0.0, 0, 0, 0, 1),
        (65, 0.0, 4, 0.0, 65, 0.0, 0, 0, 0, 1),
        (65, 0.0, 65, 0.0, 0, 0.0, 0, 0, 0, 1),
        (30, 0.0, 4, 0.0, 20, 0.0, 0, 0, 0, 1),
        (20, 0.0, 30, 0.0, 3, 0.0, 0, 0, 0, 1),
        (12, 0.0, 65, 0.0, 65, 0.0, 0, 0, 0, 1),
        (120, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0, 1),
        (6, 1.0, 65, 0.0, 65, 0.0, 0, 0, 0, 0),
        (4, 0.0, 65, 0.0, 3, 1.0, 0, 0, 0, 0),
        (2, 0.0, 0, 0.0, 14, 0.0, 0, 0, 0, 1),
        (14, 0.0, 2, 0.0, 0, 0.0, 0, 0, 0, 1),
        (3, 0.0, 3, 1.0, 14, 0.0, 0, 0, 0, 1),
        (3, 0.0, 3, 0.0, 3, 0.0, 0, 0, 0, 0),
        (5, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0, 0),
        (4, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0, 0),
        (20, 0.0, 4, 0.0, 3, 0.0, 0, 1, 0, 0),
        (80, 0.0, 20, 0.0, 60, 0.0, 0, 1, 0, 0),
        (4, 0.0, 80, 0.0, 70, 0.0, 0, 1, 0, 0),
    ]
)

#: A leaf's label, or the feature, the threshold and the trees up to and above it.
Tree = bool | tuple[int, float, "Tree", "Tree"]


def grow(x: np.ndarray, y: np.ndarray) -> Tree:
    """A decision tree by the Gini index, grown until its leaves are pure."""
    if y.all() or not y.any():
        return bool(y[0])
    best = None
    for k in range(x.shape[1]):
        values = np.unique(x[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, k] <= cut
            impurity = sum(s.sum() * y[s].mean() * (1 - y[s].mean()) for s in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, k, float(cut)
    if best is None:
        return bool(y.mean() >= 0.5)
    _, k, cut = best
    low = x[:, k] <= cut
    return k, cut, grow(x[low], y[low]), grow(x[~low], y[~low])


@functools.cache
def trained_tree() -> Tree:
    return grow(LABELLED[:, :-1], LABELLED[:, -1] > 0)


def classify(tree: Tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        k, cut, low, high = tree
        tree = low if row[k] <= cut else high
    return tree


def main_text(page: str | None) -> str:
    blocks = blocks_of(page or "")
    return "\n".join(b.text for b, row in zip(blocks, describe(blocks)) if classify(trained_tree(), row))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages`` (page_id, url,
    html). Character references are decoded, white space within a block is one space, and
    blocks are joined by line ends. A page that is null or has no article gives an empty text."""

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    found = pages.select("page_id", "url", texts(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
