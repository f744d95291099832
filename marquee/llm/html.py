"""Main text of web pages from flat text blocks.

A page becomes a flat list of text blocks. A decision tree decides for each one
whether it belongs to the article, by its word count and link density, those of
its neighbours, and whether its surroundings are named like a page's frame. The
tree is trained on the small labelled table below.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices

# Elements whose content is never page text. Raw text runs to its end tag or the page's end. The others hide
# something only if their end tag comes before the next element of their name; else just the tag is left out.
_RAW = "script|style|title|textarea|iframe"
_HIDDEN = "noscript|template|svg|select|button|object|math"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    rf"|<(?:svg|math)(?=[\s/>])[^>]*+(?<=/)>|<({_HIDDEN})(?=[\s/>])[^>]*+>(?:[^<]|<(?!/?\2[\s/>]))*+</\2\s*>"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<[/!?]?[a-zA-Z!?/][^>]*+>""", re.S | re.I)
# Elements that stay inside a line of text; every other tag ends the block.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_UNCLOSED = set(_HIDDEN.split("|"))
_FRAME_TAGS = {"nav", "footer", "aside", "menu", "dialog"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words that name a part of a page's frame in any class or id, unless it starts like "has-sidebar".
_FRAME_WORD = re.compile(r"advert\w*|sponsor\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|comments?|replies|disqus|cookies?|consent|popup|modal"
                         r"|newsletter|subscribe|login|copyright|complementary|contentinfo")
_STATE = {"has", "with", "without", "no", "is"}
# Words that do so only alone or beside words of layout: "share-buttons", but not "share-price".
_WEAK_WORDS = set("ad ads banner promo promos promotion header notice alert social share related widget search".split())
_LAYOUT_WORDS = set("""area articles bar block blog body bottom box button buttons column container content fixed form global group icon icons inner item items left
link links list main media message module outer panel post posts primary right row secondary section site slot sticky text toggle tools top unit wrap wrapper zone""".split())
_READERS = re.compile(r"comments?|replies|disqus|related")
# Elements that end where the next of their kind begins, unless a list or table was opened in between.
_ENDED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def frame_words(attributes: str) -> list[str]:
    """The words in an element's class, id and role that say it belongs to the page's frame."""
    found = []
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").split():
            parts = [part.lower() for part in _NAME_PARTS.findall(name)]
            if not parts or parts[0] in _STATE:
                continue
            weak = all(part in _WEAK_WORDS or part in _LAYOUT_WORDS for part in parts)
            found += [part for part in parts if _FRAME_WORD.fullmatch(part) or weak and part in _WEAK_WORDS]
    return found


class Place(NamedTuple):
    """An open element: whether it is or lies in an article, in the frame for good, or
    in a part that an article inside it takes out of the frame again; and the form it is in."""

    tag: str = ""
    article: bool = False
    frame: bool = False
    loose: bool = False
    form: int = 0

    def inner(self, tag: str, attributes: str, forms: int) -> "Place":
        words = frame_words(attributes) if tag not in ("html", "body") else []
        if tag in ("article", "main"):
            readers = tag == "article" and any(part in ("comment", "reply") for part in words)
            return Place(tag, True, readers or self.frame and tag != "main", False, 0)
        readers = any(_READERS.fullmatch(part) for part in words)
        loose = self.loose or bool(words) or tag == "header" and not self.article
        return Place(tag, self.article, self.frame or readers or tag in _FRAME_TAGS, loose, forms if tag == "form" else self.form)


class Block(NamedTuple):
    """White-space-normalised text, its words, the share of them in links, and
    whether it stands in the page's frame or in an article element."""

    text: str
    words: int
    density: float
    frame: int
    article: int


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded.
    Unclosed and stray tags are tolerated."""
    found: list[Block] = []
    forms: list[int] = []
    texts: list[str] = []
    linked: list[str] = []
    places = [Place()]
    open_tags = Counter()
    in_link = False

    def close() -> None:
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            words = text.count(" ") + 1
            in_links = len(html.unescape("".join(linked)).split())
            place = places[-1]
            found.append(Block(text, words, min(1.0, in_links / words), int(place.frame or place.loose), int(place.article)))
            forms.append(place.form)
        texts.clear()
        linked.clear()

    def read(text: str) -> None:
        texts.append(text)
        if in_link:
            linked.append(text)

    def leave() -> str:
        tag = places.pop().tag
        open_tags[tag] -= 1
        return tag

    position = n_forms = 0
    for match in _MARKUP.finditer(page):
        read(page[position:match.start()])
        position = match.end()
        tag = (match[4] or "").lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = not match[3]
                linked.append(" ")
            continue
        if not tag and not match[1] and not match[2]:
            continue  # comments and declarations do not part a text
        close()
        if not tag or tag in _VOID or tag in _UNCLOSED:
            continue
        if match[3]:
            while open_tags[tag] and leave() != tag:
                pass  # elements left open inside this one end with it
        else:
            while places[-1].tag in _ENDED_BY_NEXT.get(tag, ()):
                leave()
            n_forms += tag == "form"
            places.append(places[-1].inner(tag, match[5] or "", n_forms))
            open_tags[tag] += 1
    read(page[position:])
    close()
    # A form belongs to the frame, but one around most of the page is only its wrapper.
    in_form = Counter()
    for block, form in zip(found, forms):
        in_form[form] += block.words
    small = {form for form, words in in_form.items() if form and 2 * words <= sum(in_form.values())}
    return [block._replace(frame=1) if form in small else block for block, form in zip(found, forms)]


def features(page: list[Block]) -> np.ndarray:
    """Per block: words, link density, both of the previous and the next block
    (0 at the page's ends), frame, article, and whether the page has an article element."""
    own = np.array([[block.words, block.density] for block in page], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    place = np.array([[block.frame, block.article] for block in page], float).reshape(-1, 2)
    marked = np.full((len(page), 1), float(place[:, 1].any()) if len(page) else 0.0)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], place, marked])


def _words(count: int) -> str:
    return " ".join(["word"] * count)


def _link(count: int) -> str:
    return f"<a href='/'>{_words(count)}</a>"


# Labelled blocks of seven typical page layouts: markup, and 1 where it is main text.
LABELLED_PAGES = [
    [(f"<nav>{_link(1)}</nav>", 0), (f"<nav>{_link(2)}</nav>", 0), (f"<div class='ad'>{_words(9)}</div>", 0),
     (f"<article><h1>{_words(8)}</h1>", 1), (f"<p>{_words(60)}</p>", 1), (f"<p>{_words(2)}</p>", 1), (f"<p>{_words(25)}</p></article>", 1),
     (f"<footer>{_words(14)}</footer>", 0)],
    [(f"<header>{_words(4)}</header>", 0), (f"<ul class='menu'><li>{_link(1)}</li></ul>", 0), (f"<main><h1>{_words(5)}</h1>", 1),
     (f"<p>{_words(1)}</p>", 1), (f"<p>{_words(40)} {_link(3)}</p>", 1), (f"<div class='share'>{_link(4)}</div>", 0), (f"<p>{_words(12)}</p>", 1),
     (f"<section class='comments'><p>{_words(45)}</p></section></main>", 0), (f"<aside>{_words(30)}</aside>", 0)],
    [(f"<div>{_link(3)}</div>", 0), (f"<div>{_link(2)}</div>", 0), (f"<div>{_words(3)}</div>", 0), (f"<h1>{_words(7)}</h1>", 1),
     (f"<div>{_words(80)}</div>", 1), (f"<div>{_words(35)}</div>", 1), (f"<div>{_words(6)}</div>", 1), (f"<div>{_words(50)}</div>", 1),
     (f"<div>{_link(5)}</div>", 0), (f"<div>{_words(4)}</div>", 0)],
    [(f"<div id='cookie-notice'>{_words(25)}</div>", 0), (f"<h2>{_words(6)}</h2>", 1), (f"<p>{_words(30)}</p>", 1),
     (f"<form>{_words(5)}</form>", 0), (f"<p>{_words(22)}</p>", 1), (f"<div class='sidebar'>{_words(20)}</div>", 0), (f"<div>{_link(8)}</div>", 0)],
    [(f"<div>{_words(3)}</div>", 0), (f"<article><p>{_words(1)}</p></article>", 1), (f"<div>{_words(30)}</div>", 0), (f"<div>{_words(5)}</div>", 0)],
    [(f"<article><h1>{_words(2)}</h1>", 1), *[(f"<p>{_words(n)}</p>", 1) for n in (2, 2, 30, 1, 8, 1, 17, 5, 120, 25, 1, 36, 2, 2, 6, 10, 54, 4, 1, 1, 87, 3, 9, 1)],
     (f"<p>{_link(6)}</p>", 0), (f"<p>{_words(7)} {_link(2)}</p></article>", 1), (f"<div>{_words(11)}</div>", 0), (f"<div>{_words(2)}</div>", 0)],
    [(f"<p>{_words(18)}</p>", 1), (f"<p>{_words(70)}</p>", 1), (f"<p>{_words(3)}</p>", 1), (f"<p>{_words(28)}</p>", 1)],
]


class Tree(NamedTuple):
    """A split (``column`` at most ``cut`` goes left) or, without branches, a leaf."""

    chance: float
    column: int = -1
    cut: float = 0.0
    left: "Tree | None" = None
    right: "Tree | None" = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.left is None:
            return np.full(len(rows), self.chance)
        goes_left = rows[:, self.column] <= self.cut
        result = np.empty(len(rows))
        result[goes_left] = self.left.predict(rows[goes_left])
        result[~goes_left] = self.right.predict(rows[~goes_left])
        return result


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """A decision tree that splits where the Gini impurity falls most."""
    chance = float(labels.mean()) if len(labels) else 0.0
    best = (len(labels) * chance * (1 - chance) - 1e-9, -1, 0.0)
    for column in range(rows.shape[1]) if depth and 0 < chance < 1 else ():
        values = np.unique(rows[:, column])
        for cut in (values[1:] + values[:-1]) / 2:
            left = rows[:, column] <= cut
            impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (left, ~left))
            if impurity < best[0]:
                best = (impurity, column, float(cut))
    if best[1] < 0:
        return Tree(chance)
    left = rows[:, best[1]] <= best[2]
    return Tree(chance, best[1], best[2], grow(rows[left], labels[left], depth - 1), grow(rows[~left], labels[~left], depth - 1))


def train(pages: list[list[tuple[str, int]]] = LABELLED_PAGES) -> Tree:
    rows = np.vstack([features(blocks("".join(markup for markup, _ in page))) for page in pages])
    return grow(rows, np.array([label for page in pages for _, label in page], float))


def main_text(page: str, tree: Tree) -> str:
    """The main blocks in page order, joined by one space; '' when there are none."""
    found = blocks(page)
    chosen = tree.predict(features(found)) >= 0.5 if found else []
    return " ".join(block.text for block, main in zip(found, chosen) if main)


def extract(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row; null html is an empty page."""
    model = tree or train()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(page or "", model) for page in batch.column(2).to_pylist()]
            yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(text) for text in texts], pa.int64())})

    chosen = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return chosen.mapInArrow(read, "page_id long, url string, text string, n_chars long")
