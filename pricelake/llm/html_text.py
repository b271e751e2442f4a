"""The main text of web pages, from flat blocks of text and a small decision tree.

A page is cut into blocks at its block-level tags. Each block is described by how many
words it and its neighbours have, how much of them is linked, whether it stands in an
article or in what pages use for their surroundings, whether it is a heading, and whether
unlinked text follows. A decision tree, grown from a short table of labelled blocks,
keeps or drops each block.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("words", "linked", "words_before", "linked_before", "words_after", "linked_after", "in_article", "in_surroundings", "heading", "text_follows")

# Labelled blocks: the features in order, then 1 for main text. Linked is a share of words.
LABELLED_BLOCKS = [
    # Paragraphs and headings of an article
    (60, 0.0, 45, 0.0, 80, 0.0, 1, 0, 0, 1, 1), (35, 0.1, 9, 0.0, 52, 0.0, 1, 0, 0, 1, 1), (9, 0.0, 6, 0.0, 70, 0.0, 1, 0, 0, 1, 1),
    (1, 0.0, 40, 0.0, 30, 0.0, 1, 0, 0, 1, 1), (3, 0.0, 2, 1.0, 1, 0.0, 1, 0, 0, 1, 1), (120, 0.0, 70, 0.0, 8, 0.0, 1, 0, 0, 1, 1),
    (14, 0.4, 50, 0.0, 33, 0.0, 1, 0, 0, 1, 1), (8, 0.0, 8, 0.0, 0, 0.0, 1, 0, 0, 0, 1), (2, 0.0, 0, 0.0, 5, 0.0, 1, 0, 0, 1, 1),
    (4, 0.0, 61, 0.0, 2, 1.0, 1, 0, 0, 0, 1), (7, 0.0, 1, 1.0, 3, 1.0, 1, 0, 0, 1, 1), (13, 0.0, 2, 1.0, 1, 1.0, 1, 0, 0, 1, 1),
    (2, 0.0, 5, 1.0, 6, 1.0, 1, 0, 0, 0, 1), (10, 0.3, 7, 1.0, 44, 0.0, 1, 0, 0, 1, 1),
    # Headings of an article that link to its page, and single linked lines between its paragraphs
    (5, 1.0, 0, 0.0, 40, 0.0, 1, 0, 1, 1, 1), (7, 1.0, 1, 1.0, 30, 0.0, 1, 0, 1, 1, 1), (9, 1.0, 3, 1.0, 4, 0.0, 1, 0, 1, 1, 1), (2, 1.0, 50, 0.0, 35, 0.1, 1, 0, 1, 1, 1),
    (6, 1.0, 2, 1.0, 3, 1.0, 1, 0, 1, 0, 1), (12, 1.0, 6, 0.0, 70, 0.0, 1, 0, 1, 1, 1),
    (6, 1.0, 2, 1.0, 2, 0.0, 1, 0, 1, 1, 1), (5, 1.0, 1, 1.0, 1, 0.0, 1, 0, 1, 1, 1), (7, 1.0, 0, 0.0, 2, 1.0, 1, 0, 1, 0, 1), (4, 1.0, 3, 1.0, 1, 1.0, 1, 0, 1, 0, 1),
    (4, 1.0, 55, 0.0, 38, 0.0, 1, 0, 0, 1, 1), (6, 1.0, 28, 0.0, 44, 0.0, 1, 0, 0, 1, 1), (9, 1.0, 70, 0.0, 12, 0.0, 1, 0, 0, 1, 1), (3, 1.0, 15, 0.1, 60, 0.0, 1, 0, 0, 1, 1),
    (5, 1.0, 8, 0.0, 6, 0.0, 1, 0, 0, 1, 1), (7, 1.0, 12, 0.0, 20, 0.0, 1, 0, 0, 1, 1), (3, 1.0, 40, 0.0, 9, 0.0, 1, 0, 0, 1, 1), (11, 1.0, 5, 0.0, 90, 0.0, 1, 0, 0, 1, 1),
    # Paragraphs on pages that don't mark their article
    (55, 0.0, 12, 0.0, 61, 0.0, 0, 0, 0, 1, 1), (28, 0.1, 64, 0.0, 40, 0.1, 0, 0, 0, 1, 1), (90, 0.0, 2, 1.0, 44, 0.0, 0, 0, 0, 1, 1),
    (6, 0.0, 38, 0.0, 47, 0.0, 0, 0, 0, 1, 1), (17, 0.0, 25, 0.0, 3, 1.0, 0, 0, 0, 0, 1), (7, 0.0, 3, 1.0, 58, 0.0, 0, 0, 0, 1, 1),
    (22, 0.2, 30, 0.0, 26, 0.0, 0, 0, 0, 1, 1), (12, 0.0, 21, 0.0, 35, 0.0, 0, 0, 0, 1, 1), (16, 0.0, 15, 0.0, 2, 0.0, 0, 0, 0, 1, 1),
    (13, 0.0, 3, 0.0, 4, 1.0, 0, 0, 0, 0, 1), (48, 0.0, 1, 1.0, 3, 1.0, 0, 0, 0, 0, 1), (31, 0.1, 2, 0.0, 2, 0.0, 0, 0, 0, 1, 1),
    (3, 0.0, 16, 0.0, 12, 0.0, 0, 0, 0, 1, 1), (2, 0.0, 18, 0.0, 2, 0.0, 0, 0, 0, 1, 1), (5, 0.0, 42, 0.0, 1, 0.0, 0, 0, 0, 1, 1),
    (4, 0.0, 29, 0.0, 2, 1.0, 0, 0, 0, 0, 1), (1, 0.0, 14, 0.0, 3, 0.0, 0, 0, 0, 1, 1),
    # Link lists and short notes between them
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0, 0, 0), (3, 1.0, 2, 1.0, 4, 1.0, 0, 0, 0, 0, 0), (5, 1.0, 40, 0.0, 3, 1.0, 0, 0, 0, 0, 0),
    (12, 0.9, 6, 1.0, 9, 1.0, 0, 0, 0, 0, 0), (2, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0, 0, 0), (6, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0, 0, 0),
    (4, 0.0, 0, 0.0, 1, 1.0, 0, 0, 0, 0, 0), (30, 0.8, 22, 0.0, 18, 0.7, 0, 0, 0, 1, 0), (5, 0.0, 3, 0.0, 4, 0.0, 0, 0, 0, 1, 0),
    (3, 1.0, 50, 0.0, 2, 1.0, 1, 0, 0, 0, 0), (2, 1.0, 2, 1.0, 2, 1.0, 1, 0, 0, 0, 0), (6, 1.0, 33, 0.0, 5, 1.0, 1, 0, 0, 0, 0),
    # Last links of such lists, and single ones on pages that don't mark their article
    (3, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0, 1, 0), (5, 1.0, 4, 1.0, 0, 0.0, 0, 0, 0, 0, 0), (1, 1.0, 1, 1.0, 9, 0.0, 0, 0, 0, 1, 0), (4, 1.0, 0, 0.0, 50, 0.0, 0, 0, 0, 1, 0),
    (3, 1.0, 20, 0.0, 15, 0.0, 0, 0, 0, 1, 0), (8, 1.0, 7, 1.0, 62, 0.0, 0, 0, 0, 1, 0), (2, 1.0, 33, 0.0, 0, 0.0, 0, 0, 0, 0, 0),
    (4, 1.0, 3, 1.0, 45, 0.0, 1, 0, 0, 1, 1), (2, 1.0, 5, 1.0, 30, 0.0, 1, 0, 0, 1, 1), (7, 1.0, 9, 1.0, 3, 0.0, 1, 0, 0, 1, 1),
    (4, 1.0, 2, 1.0, 80, 0.0, 1, 0, 0, 1, 1), (3, 1.0, 75, 0.0, 2, 1.0, 1, 0, 0, 0, 0), (5, 1.0, 70, 0.0, 55, 0.0, 0, 0, 0, 1, 0), (9, 1.0, 60, 0.0, 95, 0.0, 0, 0, 0, 1, 0),
    # Lists of links between paragraphs of an article, and a linked last line
    (4, 1.0, 50, 0.0, 3, 1.0, 1, 0, 0, 1, 1), (2, 1.0, 4, 1.0, 6, 1.0, 1, 0, 0, 1, 1), (7, 1.0, 3, 1.0, 2, 1.0, 1, 0, 0, 1, 1), (5, 1.0, 9, 1.0, 60, 0.0, 1, 0, 0, 1, 1),
    (3, 1.0, 40, 0.0, 0, 0.0, 1, 0, 0, 0, 1), (6, 1.0, 75, 0.0, 0, 0.0, 1, 0, 0, 0, 1), (4, 1.0, 12, 0.0, 0, 0.0, 1, 0, 0, 0, 1),
    # Such lists at its end
    (4, 1.0, 50, 0.0, 3, 1.0, 1, 0, 0, 0, 0), (2, 1.0, 4, 1.0, 6, 1.0, 1, 0, 0, 0, 0), (7, 1.0, 3, 1.0, 0, 0.0, 1, 0, 0, 0, 0), (5, 1.0, 9, 1.0, 0, 0.0, 1, 0, 0, 0, 0),
    # Headings on pages that don't mark their article
    (2, 0.0, 0, 0.0, 40, 0.0, 0, 0, 1, 1, 1), (6, 0.0, 1, 1.0, 9, 0.0, 0, 0, 1, 1, 1), (4, 0.0, 60, 0.0, 35, 0.0, 0, 0, 1, 1, 1), (9, 0.0, 3, 1.0, 5, 0.0, 0, 0, 1, 1, 1),
    (1, 0.0, 0, 0.0, 4, 0.0, 0, 0, 1, 1, 1), (3, 0.0, 2, 0.0, 12, 0.0, 0, 0, 1, 1, 1),
    # Headings of link lists
    (2, 0.0, 30, 0.0, 3, 1.0, 0, 0, 1, 0, 0), (1, 0.0, 2, 1.0, 1, 1.0, 0, 0, 1, 0, 0), (3, 0.0, 0, 0.0, 2, 1.0, 0, 0, 1, 0, 0),
    # Linked headings of teasers
    (5, 1.0, 2, 1.0, 12, 0.0, 0, 0, 1, 1, 0), (6, 1.0, 14, 0.0, 3, 1.0, 0, 0, 1, 0, 0), (4, 1.0, 0, 0.0, 9, 0.0, 0, 0, 1, 1, 0), (8, 1.0, 18, 0.0, 20, 0.0, 0, 0, 1, 1, 0),
    # Menus, headers, footers, side columns, notices, adverts, forms, comments
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0, 0, 0), (9, 0.0, 1, 1.0, 10, 0.0, 0, 1, 0, 1, 0), (25, 0.0, 60, 0.0, 0, 0.0, 0, 1, 0, 0, 0),
    (40, 0.0, 30, 0.0, 35, 0.0, 0, 1, 0, 1, 0), (70, 0.0, 12, 0.0, 5, 0.5, 0, 1, 0, 1, 0), (6, 0.0, 44, 0.0, 51, 0.0, 0, 1, 0, 1, 0),
    (18, 0.1, 72, 0.0, 80, 0.0, 1, 1, 0, 1, 0), (33, 0.0, 21, 0.0, 40, 0.0, 1, 1, 0, 1, 0), (3, 0.0, 28, 0.0, 19, 0.0, 1, 1, 0, 1, 0),
    (110, 0.0, 90, 0.0, 65, 0.0, 0, 1, 0, 1, 0), (85, 0.0, 4, 0.0, 95, 0.0, 1, 1, 0, 1, 0),
]

# What runs to the end of the page where its end is missing.
_SKIPPED = r"<!--.*?(?:-->|\Z)|<(script|style|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
_TAG = r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)([^<>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^<>\"']*)*)>"
MARKUP = re.compile(rf"{_SKIPPED}|{_TAG}|<[!?][^<>]*>", re.DOTALL | re.IGNORECASE)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HOLDERS = frozenset("div section article main nav header footer aside form ul ol dl table figure dialog details blockquote".split())
# Elements whose content is never text of the page, if they have an end tag.
HIDDEN = frozenset("title noscript template svg iframe select button".split())
SURROUNDINGS = frozenset("nav footer aside dialog".split())
ARTICLES = frozenset(("article", "main"))
NAMED = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*["']?([^"'>]*)""", re.IGNORECASE)
SURROUNDING_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscri\w*|signup|login|search"
    r"|side-?bar|related|recommend\w*|more-from|share|sharing|social|menu|nav|navbar|navigation|breadcrumbs?"
    r"|footer|site-?header|masthead|top-?bar|widget\w*|pagination|complementary|contentinfo|copyright)(?:$|[\s_-])",
    re.IGNORECASE,
)

COMMENT_NAMES = re.compile(r"(?:^|\s)(?:comments?|comment-?(?:list|body|section|area|thread)|\w+-comments?|disqus\w*|repl(?:y|ies)|respond)(?:$|\s)", re.IGNORECASE)
# Names that tell what else is on the page, such as has-sidebar.
STATE_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|with|without|no|is)-\S+", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    words: int
    linked: float
    in_article: int
    in_surroundings: int
    heading: int


def hidden_parts(marks: list[re.Match]) -> dict[int, int]:
    """The last mark of every hidden element, by its first.

    An element without an end tag, or whose holder ends before it, hides nothing.
    """
    parts: dict[int, int] = {}
    held: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    for i, mark in enumerate(marks):
        name = (mark.group(3) or "").lower()
        if name not in HIDDEN and name not in HOLDERS:
            continue
        if not mark.group(2):
            if not (name == "svg" and mark.group(4).endswith("/")):
                held.append((name, i))
                count[name] += 1
        elif count[name]:
            last = ""
            while last != name:
                last, first = held.pop()
                count[last] -= 1
            if name in HIDDEN:
                parts[first] = i
    return parts


class Place(NamedTuple):
    """Where text stands: in an article, in its surroundings for certain, and in containers whose name or kind hints at them."""

    in_article: int = 0
    in_surroundings: int = 0
    hints: tuple[int, ...] = ()


def place_within(place: Place, name: str, attributes: str, number: int, first_article: bool) -> Place:
    """The place inside a container that opens at ``place``."""
    named = STATE_NAMES.sub("", " ".join(NAMED.findall(attributes))) if attributes else ""
    comments = bool(named and COMMENT_NAMES.search(named))
    if name in ARTICLES:
        if first_article and not comments:
            return Place(1)  # an element left open before the article ends here
        return place._replace(in_article=1, in_surroundings=int(place.in_surroundings or comments))
    if name in SURROUNDINGS or comments or name == "header" and not place.in_article:
        return place._replace(in_surroundings=1)
    if name == "form" or named and SURROUNDING_NAMES.search(named):
        return place._replace(hints=(*place.hints, number))
    return place


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without markup; empty blocks are left out.

    A container that only hints at surroundings, by its name or as a form, is taken for
    them unless it holds most of the page's, or the article's, text.
    """
    found: list[tuple[str, int, float, Place, int]] = []
    parts: list[str] = []
    held: list[tuple[str, Place]] = []  # open containers, with the place around them
    count: Counter[str] = Counter()
    place = Place()
    linked_words = heading = 0
    link_from = -1

    def end() -> None:
        nonlocal parts, linked_words, link_from
        if link_from >= 0:
            linked_words += len("".join(parts[link_from:]).split())
            link_from = 0
        words = html.unescape("".join(parts)).split()
        if words:
            found.append((" ".join(words), len(words), min(1.0, linked_words / len(words)), place, heading))
        parts, linked_words = [], 0

    at = 0
    marks = list(MARKUP.finditer(page))
    hidden = hidden_parts(marks)
    for i, mark in enumerate(marks):
        if mark.start() < at:
            continue
        if mark.start() > at:
            parts.append(page[at : mark.start()])
        at = marks[hidden.get(i, i)].end()
        if i in hidden:
            continue
        closing, name, attributes = mark.group(2), mark.group(3), mark.group(4)
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            if link_from >= 0:
                linked_words += len("".join(parts[link_from:]).split())
            link_from = -1 if closing else len(parts)
        elif name == "br":
            parts.append(" ")
        elif name not in INLINE:
            end()
            heading = int(name in HEADINGS and not closing)
            if name in HOLDERS:
                if not closing:
                    inside = place_within(place, name, attributes, i, not any(count[article] for article in ARTICLES))
                    held.append((name, place))
                    count[name] += 1
                    place = inside
                elif count[name]:
                    last = ""
                    while last != name:
                        last, place = held.pop()
                        count[last] -= 1
    if at < len(page):
        parts.append(page[at:])
    end()

    # On a page that marks its article, only what is in there counts as its text.
    marked = any(where.in_article and not where.in_surroundings for *_, where, _ in found)
    words_in: Counter[int] = Counter()
    for _, words, _, where, _ in found:
        if not where.in_surroundings and where.in_article == marked:
            words_in[-1] += words
            for hint in set(where.hints):
                words_in[hint] += words
    most = {hint for hint, words in words_in.items() if 2 * words > words_in[-1]}
    return [
        Block(text, words, linked, where.in_article, int(where.in_surroundings or not most.issuperset(where.hints)), heading)
        for text, words, linked, where, heading in found
    ]


def _features(blocks: list[Block]) -> Iterator[tuple[float, ...]]:
    around = [(0, 0.0), *((b.words, b.linked) for b in blocks), (0, 0.0)]
    last_text = {(b.in_article, b.in_surroundings): i for i, b in enumerate(blocks) if b.linked < 0.8}
    for i, block in enumerate(blocks):
        follows = last_text.get((block.in_article, block.in_surroundings), -1) > i
        yield (block.words, block.linked, *around[i], *around[i + 2], block.in_article, block.in_surroundings, block.heading, int(follows))


class Node(NamedTuple):
    """A question on one feature, or an answer where ``below`` is None."""

    feature: int
    limit: float
    below: "Node | None"
    above: "Node | None"
    keep: bool


def grow_tree(rows: list[tuple[float, ...]], least: int = 2, depth: int = 9) -> Node:
    """A decision tree over ``rows`` (features, then the label), by the purest splits."""

    def impurity(part: list[tuple[float, ...]]) -> float:
        share = sum(row[-1] for row in part) / len(part)
        return len(part) * share * (1 - share)

    keep = 2 * sum(row[-1] for row in rows) >= len(rows)
    best = None
    if depth and impurity(rows) > 0:
        for feature in range(len(rows[0]) - 1):
            values = sorted({row[feature] for row in rows})
            for low, high in zip(values, values[1:]):
                limit = (low + high) / 2
                below, above = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
                if min(len(below), len(above)) >= least and (best is None or impurity(below) + impurity(above) < best[0] - 1e-9):
                    best = impurity(below) + impurity(above), feature, limit, below, above
    if best is None:
        return Node(0, 0.0, None, None, keep)
    _, feature, limit, below, above = best
    return Node(feature, limit, grow_tree(below, least, depth - 1), grow_tree(above, least, depth - 1), keep)


@lru_cache(maxsize=1)
def block_tree() -> Node:
    return grow_tree(LABELLED_BLOCKS)


def main_text(page: str, tree: Node | None = None) -> str:
    """The blocks that ``tree`` keeps, joined by empty lines."""
    root = tree or block_tree()
    blocks = text_blocks(page)
    kept = []
    for block, features in zip(blocks, _features(blocks)):
        node = root
        while node.below is not None:
            node = node.below if features[node.feature] <= node.limit else node.above
        if node.keep:
            kept.append(block.text)
    return "\n\n".join(kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks keep the page's order. A null or empty page has an empty text; damaged markup
    is read as far as it goes. Repeated rows are each returned; other columns are ignored.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    texts = pages.select("page_id", F.col("url").cast("string"), "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
