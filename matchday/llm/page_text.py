"""The main text of web pages, without menus, notices and the like.

A page is read as a flat row of text blocks, without building a tree of its
elements. Each block is described by its number of words and its share of
linked words, by those of the blocks beside it, and by what the elements around
it are called. A decision tree, trained on the small pages of `page_samples`,
tells the article's blocks from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.page_samples import LABELLED_PAGES
from matchday.llm.words import slices

#: Elements that begin and end a block of text; all others stand within a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements whose content isn't markup, and never text of the page.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())

#: Elements whose content isn't part of the text around them.
INSETS = frozenset("audio button canvas datalist noscript object select svg template video".split())

#: Elements that an element of the same group ends, if nothing else was begun in between.
SIBLINGS = {name: group for group in ("p", "li", "dt dd", "td th", "tr") for name in group.split()}

#: Elements that hold no part of an article.
ASIDE = frozenset("aside dialog footer menu nav search".split())

#: Words in an element's class, id or role that say the same.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer footer gdpr legal login masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination paywall popup promo promoted promotion recommended related search share "
    "sharing side sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)

#: The same for what readers write; even an article in there is a comment.
READER_NAMES = frozenset("comment comments disqus guestbook replies reply respond".split())

#: Words in an element's class, id or role that promise the article.
MAIN_NAMES = frozenset("article content entry main post story text".split())

#: Where a block stands, by the elements around it.
SET_ASIDE, UNNAMED, NAMED, ARTICLE = range(-1, 3)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))                                   # comment
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)                              # tag
      (?P<attributes>(?>[^>"'=]+|=\s*(?>"[^"]*"|'[^']*')?|["'])*+)>
    |</?[a-z].*                                                       # tag that the page breaks off in
    |<[!?/][^>]*(?:>|\Z)                                              # declaration""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in RAW | INSETS}
_NAMING = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_LINKING = re.compile(r"(?<![\w-])href\s*=", re.IGNORECASE)
_UNSEEN = re.compile(r"display\s*:\s*none|(?<![^\s\"'])hidden(?=\s|/|$)", re.IGNORECASE)
_NAME_PARTS = re.compile(r"(?:has|with|without|no)[-_][\w-]+|[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """Text between two block ends, with single blanks; `linked` counts its words within links."""

    text: str
    words: int
    linked: int
    place: int
    heading: bool


class Surroundings(NamedTuple):
    """What the elements around a text say of it."""

    place: int = UNNAMED
    #: Whether articles in there are set aside, too.
    sealed: bool = False
    #: Whether this is the header of an article, of which only headings count.
    header: bool = False


@cache
def _names(attributes: str) -> frozenset[str]:
    """Words in the class, id and role of an element."""
    given = " ".join(value for _, value in _NAMING.findall(attributes))
    whole = {"article"} if "articlebody" in given.lower() else set()
    return frozenset(whole | {part.lower() for part in _NAME_PARTS.findall(given)})


def _inside(name: str, attributes: str, around: Surroundings) -> Surroundings:
    """The surroundings of what an element holds."""
    names = _names(attributes) if "=" in attributes and name not in ("html", "body") else frozenset()
    if around.sealed or name in ASIDE or names & READER_NAMES:
        return Surroundings(SET_ASIDE, sealed=True)
    if name == "header" or "header" in names:
        return around._replace(header=True) if around.place >= NAMED else Surroundings(SET_ASIDE)
    if name == "form" or names & ASIDE_NAMES or _UNSEEN.search(attributes):
        return Surroundings(SET_ASIDE, sealed=around.place >= NAMED)
    if name in ("article", "main"):
        return Surroundings(ARTICLE)
    return around._replace(place=NAMED) if around.place == UNNAMED and names & MAIN_NAMES else around


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page in their order, each with its words and its place."""
    blocks: list[Block] = []
    begun = [("", Surroundings())]  # elements around the current text
    counts = Counter()
    parts: list[str] = []
    links: list[str] = []
    linked, at, endless = False, 0, set()

    def end_block() -> None:
        words = "".join(parts).split()
        if words:
            name, around = begun[-1]
            place = around.place if name in HEADINGS or not around.header else SET_ASIDE
            blocks.append(Block(" ".join(words), len(words), len("".join(links).split()), place, name in HEADINGS))
        parts.clear()
        links.clear()

    def end_element() -> None:
        counts[begun.pop()[0]] -= 1

    while True:
        tag = _MARKUP.search(page, at)
        text = unescape(page[at : tag.start() if tag else len(page)])
        parts.append(text)
        if linked:
            links.append(text)
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            linked = not tag["end"] and bool(_LINKING.search(tag["attributes"]))
            links.append(" ")
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_block()
            if tag["end"]:
                while counts[name] and begun[-1][0] != name:
                    end_element()
                if counts[name]:
                    end_element()
            elif name != "hr":
                while begun[-1][0] == "p" or begun[-1][0] in SIBLINGS and SIBLINGS[begun[-1][0]] == SIBLINGS.get(name):
                    end_element()
                begun.append((name, _inside(name, tag["attributes"], begun[-1][1])))
                counts[name] += 1
        elif name in _ENDS and not tag["end"] and name not in endless:
            end = None if name == "svg" and tag["attributes"].endswith("/") else _ENDS[name].search(page, at)
            if end:
                at = end.start()
            elif name in RAW:
                break
            else:
                endless.add(name)  # without an end it holds nothing, nor do later ones
    end_block()
    return blocks


# ------------------------------------------------------------------ decision tree
class DecisionTree:
    """Binary tree that splits where the classes part best (by Gini impurity)."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, depth: int):
        self.share = labels.mean()
        self.split: tuple[int, float] | None = None
        if depth and 0 < self.share < 1:
            impurity, column, limit = min(self._splits(features, labels), default=(np.inf, 0, 0.0))
            if impurity < len(labels) * self.share * (1 - self.share):
                self.split = column, limit
                low = features[:, column] <= limit
                self.parts = [DecisionTree(features[side], labels[side], depth - 1) for side in (low, ~low)]

    @staticmethod
    def _splits(features: np.ndarray, labels: np.ndarray) -> Iterator[tuple[float, int, float]]:
        for column, values in enumerate(features.T):
            steps = np.unique(values)
            for limit in (steps[1:] + steps[:-1]) / 2:
                sides = labels[values <= limit], labels[values > limit]
                yield sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), column, float(limit)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Whether each row is rather of class 1."""
        found = np.full(len(features), self.share >= 0.5)
        if self.split:
            low = features[:, self.split[0]] <= self.split[1]
            for side, part in zip((low, ~low), self.parts):
                found[side] = part.predict(features[side])
        return found


def block_features(blocks: list[Block]) -> np.ndarray:
    """Place, words and share of linked words of each block, and words and shares of those beside it.

    Where a page names its article, what lies outside counts as set aside.
    """
    words = np.array([b.words for b in blocks], float)
    shares = np.array([b.linked for b in blocks]) / words
    place = np.array([b.place for b in blocks])
    beside = np.zeros((4, len(blocks)))
    beside[0, 1:], beside[1, 1:] = words[:-1], shares[:-1]
    beside[2, :-1], beside[3, :-1] = words[1:], shares[1:]
    place[place < place.max()] = SET_ASIDE
    return np.column_stack([place, words, shares, *beside, [b.heading for b in blocks]])


def learn_main_blocks(pages: Iterable[str] = LABELLED_PAGES, depth: int = 6) -> DecisionTree:
    """The tree for `block_features`; see `page_samples` for the form of the labelled pages."""
    features, labels = [], []
    for page in pages:
        blocks = text_blocks(re.sub(r"\b([BM])(\d+)\b", lambda m: f"{m[1]} " * int(m[2]), page))
        features.append(block_features(blocks))
        labels += [b.text.startswith("M") for b in blocks]
    return DecisionTree(np.concatenate(features), np.array(labels), depth)


def main_text(page: str, tree: DecisionTree) -> str:
    """The article's blocks, joined by blanks."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    return " ".join(b.text for b, kept in zip(blocks, tree.predict(block_features(blocks))) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, main `text` and its code points `n_chars` of every page, from its `html`.

    A null or empty page, or one without an article, has an empty text. Repeated
    rows are each returned; ids and urls are passed on as they are, null or not.
    """
    tree = learn_main_blocks()

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.array([main_text(page.as_py() or "", tree) for page in batch.column("text")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], names=["page_id", "url", "text"])

    types = dict(pages.dtypes)
    given = pages.select("page_id", "url", F.col("html").alias("text"))
    found = given.mapInArrow(extract, f"page_id {types['page_id']}, url {types['url']}, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
