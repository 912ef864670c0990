"""The main text of web pages, by classifying their text blocks.

A page is cut into a flat list of blocks, at every tag that starts a new line
on screen.  A decision tree tells from the words and the share of linked words
of a block and of its neighbours whether it belongs to the article.  It also
sees whether the block lies in an element that is named as the article, or as
something beside it.  Such a name counts only if there is something to stand beside:
an element that holds nearly all running text of the page is taken for a wrapper.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .common import whole_text

_UNREAD = "script|style|title|textarea|noscript|template|svg|select|button|iframe|object|canvas"
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
# an svg element that closes itself has no content to skip
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?!svg\b{_ATTRIBUTES}(?<=/)>)({_UNREAD})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][\w:-]*+)({_ATTRIBUTES})>|</?[a-z!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
#: Tags within a line of text; all others end a block.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup svg time tt u var wbr".split())
#: Elements that never have content, so they aren't waited for to close.
_VOID = set("area base br col embed hr input link meta param source track wbr img p li dt dd tr td th option".split())

_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Parts of class, id and role names of what stands beside an article.
_BESIDE_NAMES = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " copyright disclaimer disqus footer form gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice"
    " pagination pager popup privacy promo promoted promotion recommended related replies respond search share sharing sidebar signup skip"
    " social sponsor sponsored subscribe tags toolbar widget widgets alert dialog reactions responses".split()
)
#: Parts at the end of a name that tell only the form of what it names.
_GENERAL_NAMES = set(
    "area bar block bottom box button buttons col column container content group inner item items left links list outer panel posts"
    " right row section slot text title top unit wrap wrapper".split()
)
_BESIDE_TAGS = {"nav", "footer", "aside", "form", "header", "dialog", "menu"}
_ARTICLE_TAGS = {"article", "main"}

COLUMNS = ["words", "linked", "words before", "linked before", "words after", "linked after", "article", "beside"]
#: Blocks of typical pages: the COLUMNS, then 1 for a part of the article.
EXAMPLES = """
  6 1.0    0 0.0    5 1.0  0 0  0
  1 1.0    1 1.0    1 1.0  0 0  0
  2 1.0    2 1.0    9 0.0  0 0  0
  3 0.8    2 1.0   60 0.0  0 0  0
  8 0.0    1 1.0    9 0.0  0 0  0
  9 0.0    2 1.0    3 0.0  0 0  0
  4 0.0    5 0.9    6 0.9  0 0  0
  7 0.0   80 0.0    0 0.0  0 0  0
 12 0.2   45 0.0    0 0.0  0 0  0
 14 0.7   50 0.0   10 0.8  0 0  0
 25 0.9   30 0.1   20 0.9  0 0  0
 40 0.8    5 0.5    5 0.5  0 0  0
  9 0.0    3 0.5   70 0.0  0 0  1
  7 0.0    6 0.3   35 0.0  0 0  1
  5 0.0   60 0.0   55 0.0  0 0  1
  2 0.0   40 0.0   90 0.0  0 0  1
  4 0.0   60 0.0    5 0.0  0 0  1
  4 0.0   40 0.0    2 1.0  0 0  1
  5 0.0   25 0.0    9 0.1  0 0  1
  3 0.0   50 0.0    4 0.0  0 0  1
  2 0.0    3 0.0    2 0.0  0 0  1
  4 0.0    3 0.0   60 0.0  0 0  1
 20 0.1   30 0.0   25 0.0  0 0  1
 35 0.0    9 0.0   60 0.1  0 0  1
 60 0.0    7 0.0   80 0.0  0 0  1
 90 0.1   50 0.0    8 0.0  0 0  1
120 0.0   10 0.4   12 0.5  0 0  1
 45 0.2   90 0.0   70 0.0  0 0  1
 50 0.0    2 1.0    2 1.0  0 0  1
 60 0.0    1 1.0   50 0.0  0 0  1
 40 0.0   60 0.0    3 1.0  0 0  1
 90 0.0    4 1.0    8 0.0  0 0  1
 10 0.0    8 0.0   60 0.0  1 0  1
  1 0.0   70 0.0    5 0.0  1 0  1
  1 0.0   20 0.0    9 0.0  1 0  1
  3 0.0    1 0.0    1 0.0  1 0  1
  6 0.0    0 0.0    0 0.0  1 0  1
  4 1.0   40 0.0   30 0.0  1 0  1
 12 0.4    3 0.0    8 0.0  1 0  1
 80 0.0   60 0.0   12 0.0  1 0  1
150 0.1    9 0.0   90 0.0  1 0  1
  9 0.0    2 1.0   50 0.0  1 0  1
 12 0.0    5 0.9    8 0.0  1 0  1
 40 0.0    1 1.0    3 0.0  1 0  1
 30 0.0   70 0.0    2 1.0  1 0  1
  2 0.0   45 0.0    6 0.9  1 0  1
 90 0.0   20 0.0    4 0.8  1 0  1
 12 0.0   60 0.0    0 0.0  1 0  1
  9 0.0    4 0.0    2 0.0  1 0  1
 25 0.0   80 0.0    5 0.0  1 0  1
 60 0.0    2 0.0    4 0.0  1 0  1
  7 1.0    5 0.9    6 1.0  1 0  0
  1 1.0    1 1.0    2 1.0  1 0  0
  3 1.0   50 0.0    4 1.0  1 0  0
  5 1.0    4 1.0   60 0.0  1 0  0
  4 1.0    3 1.0    0 0.0  1 0  0
 12 0.9   10 1.0   14 0.9  1 0  0
 30 0.9   12 1.0    9 1.0  1 0  0
  1 1.0    1 1.0    1 1.0  0 1  0
  2 1.0    0 0.0    3 1.0  0 1  0
  9 0.0    1 1.0   11 0.0  0 1  0
 12 0.0   60 0.0    0 0.0  0 1  0
 30 0.0   90 0.0   25 0.0  0 1  0
 70 0.0   40 0.0   50 0.0  0 1  0
120 0.1   80 0.0    9 0.0  0 1  0
  5 0.0   70 0.0   60 0.0  1 1  0
 15 0.3   60 0.0   80 0.0  1 1  0
 40 0.0   50 0.0   45 0.0  1 1  0
 90 0.0   30 0.0   20 0.0  1 1  0
"""


#: Words of a block that count as running text, and the part of a wrapper's text that may stand outside of it.
RUNNING_WORDS, WRAPPED = 10, 0.1


@dataclass
class Block:
    text: str
    words: int
    linked: float
    article: bool
    beside: bool


def _head(name: str) -> str:
    """The part of a name that tells what it names: "comments" of "user-comments-list", "factor" of "form-factor"."""
    parts = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
    while len(parts) > 1 and parts[-1] in _GENERAL_NAMES:
        parts.pop()
    return parts[-1] if parts else ""


def _stands_beside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is named as something other than the article; an article has a header of its own."""
    if tag in _BESIDE_TAGS and not (tag == "header" and in_article):
        return True
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""
    heads = {_head(name) for name in names.split()}
    return tag not in {"body", "html", *_ARTICLE_TAGS} and not heads.isdisjoint(_BESIDE_NAMES - ({"header"} if in_article else set()))


def _wrappers(blocks: list[Block], named: list[int], parents: list[int]) -> set[int]:
    """The elements that are named as beside the article but hold nearly all running text.

    ``named`` has the innermost such element of each block, ``parents`` the one around each; 0 is the page.
    """
    direct = [0] * len(parents)
    for block, element in zip(blocks, named):
        if block.linked < 0.5 and (block.article or block.words >= RUNNING_WORDS):
            direct[element] += block.words
    inside = list(direct)
    for element in range(len(parents) - 1, 0, -1):
        inside[parents[element]] += inside[element]
    found, outside = {0}, direct[0]
    # an element comes after the one around it, and only one in another can hold most of the text
    for element in range(1, len(parents)):
        if parents[element] in found and 2 * inside[element] > inside[0] and outside < WRAPPED * inside[element]:
            found.add(element)
            outside += direct[element]
    return found


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, without empty ones."""
    found: list[Block] = []
    texts: list[str] = []
    linked = 0
    link = False
    open_tags: list[tuple[str, bool, int]] = [("", False, 0)]  # with: in an article, in which element named as beside it
    named: list[int] = []
    parents = [0]

    def close_block() -> None:
        nonlocal linked
        words = html.unescape("".join(texts)).split()
        if words:
            found.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), open_tags[-1][1], False))
            named.append(open_tags[-1][2])
        texts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        texts.append(text)
        if link:
            linked += len(text.split())

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            read(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            link = not m[2]
        if not tag or tag in _INLINE:
            continue
        close_block()
        if m[2]:
            depth = next((d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d][0] == tag), None)
            if depth:
                del open_tags[depth:]
        elif tag not in _VOID and not m[4].endswith("/"):
            _, article, beside = open_tags[-1]
            article = article or tag in _ARTICLE_TAGS
            if _stands_beside(tag, m[4], article):
                parents.append(beside)
                beside = len(parents) - 1
            open_tags.append((tag, article, beside))
    read(page[at:])
    close_block()
    wrappers = _wrappers(found, named, parents)
    for block, element in zip(found, named):
        block.beside = element not in wrappers
    return found


def features(blocks: list[Block]) -> np.ndarray:
    """The COLUMNS of each block."""
    own = np.array([(b.words, b.linked) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    before, after = np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:]
    return np.column_stack([own, before, after, [b.article for b in blocks], [b.beside for b in blocks]])


@dataclass
class Tree:
    """A decision tree: a leaf has a label; other nodes ask whether a column is at most a limit."""

    label: bool = False
    column: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    @classmethod
    def grow(cls, x: np.ndarray, y: np.ndarray) -> Tree:
        """Split by the smallest Gini impurity until all labels of a leaf agree."""
        best = (np.inf, 0, 0.0)
        for column in range(x.shape[1]) if 0 < y.mean() < 1 else ():
            values = np.unique(x[:, column])
            for limit in (values[1:] + values[:-1]) / 2:
                low = x[:, column] <= limit
                impurity = sum(y[s].mean() * (1 - y[s].mean()) * s.sum() for s in (low, ~low))
                best = min(best, (impurity, column, float(limit)))
        if best[0] == np.inf:
            return cls(label=bool(y.mean() > 0.5))
        low = x[:, best[1]] <= best[2]
        return cls(column=best[1], limit=best[2], low=cls.grow(x[low], y[low]), high=cls.grow(x[~low], y[~low]))

    def labels(self, x: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(x), self.label)
        return np.where(x[:, self.column] <= self.limit, self.low.labels(x), self.high.labels(x))


def trained_tree(examples: str = EXAMPLES) -> Tree:
    table = np.array([line.split() for line in examples.strip().splitlines()], float)
    return Tree.grow(table[:, :-1], table[:, -1])


def main_text(page: str, tree: Tree) -> str:
    """The article's blocks, joined by spaces."""
    blocks = blocks_of(page)
    return " ".join(b.text for b, keep in zip(blocks, tree.labels(features(blocks))) if keep)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars of each page (page_id, url, html).

    The text is empty where a page has no article; null html counts as empty.
    """
    tree = trained_tree()

    @F.pandas_udf(StringType())
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, tree) for page in batch], dtype=object)

    found = pages.select("page_id", "url", extract(whole_text("html")).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
