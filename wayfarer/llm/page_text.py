"""The main text of web pages, found by scoring the tree of elements.

Each paragraph earns points for its length and its commas.  It passes them to
all elements around it, a little less at each level and discounted by the share
of the paragraph that is link text.  The container with the most points is the
tightest one around nearly all of the article; it is kept, with those of its
siblings that aren't mostly links, however short.  Elements that are no article text by
their kind, such as menus, are left out from the start.  Forms and elements with
a name such as ``sidebar`` are left out too, unless they are wrapped around most
of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# A comment or declaration, or a tag with its name and attributes.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:\A|\s)hidden(?:\s|=|\Z)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

# Elements whose content is no markup, and ones without content.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
LEFT_OUT = RAW | {"head", "nav", "header", "footer", "aside", "button", "select", "dialog", "menu"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Opening one of these ends an open paragraph or item of the same kind.
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

# Words in a class, id or role that name something else than the article.
OTHER_PARTS = re.compile(
    r"(?:\A|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus"
    r"|footer|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|responses|share|sharing"
    r"|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:\Z|[\s_-])",
    re.I,
)

# Elements that hold a text and are no containers, and containers that say they
# hold the article, with how much more their points count.
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "figcaption", "caption"}
ARTICLES = {"article", "main"}
ARTICLE_BONUS = 1.3

LEVEL_SHARE = 0.9
SIBLING_SHARE = 0.2


class Element:
    """An element of the page; ``blocks`` are its texts and block elements in order.

    ``own`` are the points of its own texts, ``whole`` those of all texts in it,
    and ``points`` the same with less for each level.  ``size`` and ``linked``
    are the characters in it and those that are link text.
    """

    __slots__ = ("name", "parent", "blocks", "own", "whole", "points", "skipped", "doubtful", "has_article", "size", "linked")

    def __init__(self, name: str, parent: Element | None, skipped: bool, doubtful: bool = False) -> None:
        self.name, self.parent, self.skipped, self.doubtful = name, parent, skipped, doubtful
        self.blocks: list[Element | str] = []
        self.own = self.whole = self.points = 0.0
        self.size = self.linked = 0
        self.has_article = name in ARTICLES and not skipped


def _is_left_out(name: str, attributes: str) -> bool:
    if name in LEFT_OUT:
        return True
    return name not in ("html", "body", "article", "main") and bool(HIDDEN.search(attributes))


def _is_doubtful(name: str, attributes: str) -> bool:
    """Whether an element is no article text, unless most of the page is in it."""
    if name == "form":
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    return any(OTHER_PARTS.search(a or b or c) for a, b, c in NAMES.findall(attributes))


def _add_up(elements: list[Element]) -> None:
    """Pass points upwards, without doubtful elements; parents come before their children.

    Where an element says that it is the article, only what is around it can
    be most of the page, not a long discussion beside or in it.
    """
    for e in reversed(elements):
        e.whole += e.own
        if e.parent:
            e.parent.whole += e.whole
            e.parent.has_article |= e.has_article and e.whole > 0
    root = elements[0]
    for e in elements[1:]:
        most = 2 * e.whole > root.whole and (e.has_article or not root.has_article)
        e.skipped |= e.parent.skipped or (e.doubtful and not most)
    for e in reversed(elements):
        if e.skipped:
            e.blocks.clear()
            continue
        e.points += e.own
        if e.parent:
            e.parent.points += LEVEL_SHARE * e.points
            e.parent.size += e.size
            e.parent.linked += e.linked


def _tree(html: str) -> list[Element]:
    """The block elements of a page in order, with points passed upwards."""
    root = here = Element("", None, False)
    elements = [root]
    text: list[str] = []
    linked = links = at = 0

    def end_block() -> None:
        nonlocal linked
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block and not here.skipped:
            here.blocks.append(block)
            here.size += len(block)
            here.linked += min(linked, len(block))
            here.own += (1 + block.count(",") + min(len(block) / 100, 3)) * (1 - min(1.0, linked / len(block)))
        linked = 0

    while found := TAG.search(html, at):
        piece, at = html[at : found.start()], found.end()
        text.append(piece)
        linked += len(piece) if links else 0
        name = (found[2] or "").lower()
        if not name:
            continue
        closing = bool(found[1])
        if name == "a":
            links = max(0, links + (-1 if closing else 1))
        doubtful = not closing and _is_doubtful(name, found[3])
        if name in INLINE and not (here.name == name if closing else doubtful or _is_left_out(name, found[3])):
            continue
        if name == "br":
            text.append(" ")
            continue
        end_block()
        if closing:
            above = here
            while above and above.name != name:
                above = above.parent
            if above and above.parent:
                here, links = above.parent, 0
        elif name not in VOID:
            if name in ENDS_ITSELF and here.name == name:
                here = here.parent
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif not found[3].endswith("/"):
                child = Element(name, here, here.skipped or _is_left_out(name, found[3]), doubtful)
                here.blocks.append(child)
                elements.append(child)
                here = child
    text.append(html[at:])
    end_block()
    _add_up(elements)
    return elements


def _texts(element: Element) -> Iterator[str]:
    """The texts in and below an element, in page order."""
    waiting: list[Element | str] = [element]
    while waiting:
        block = waiting.pop()
        if isinstance(block, str):
            yield block
        else:
            waiting += reversed(block.blocks)


def main_text(html: str) -> str:
    """The article's blocks, joined by one space; empty if the page has no text."""
    containers = [e for e in _tree(html) if e.name not in PARAGRAPHS]
    best = max(containers, key=lambda e: e.points * (ARTICLE_BONUS if e.name in ARTICLES else 1))
    kept = [e for e in best.parent.blocks if e is best or _belongs_to(e, best)] if best.parent else [best]
    return " ".join(text for element in kept for text in _texts(element))


def _belongs_to(sibling: Element | str, best: Element) -> bool:
    """Whether a sibling of the best container is part of the article.

    One that isn't mostly links is, such as a short introduction.  If the best
    container says that it holds the whole article, only large ones beside it are.
    """
    if isinstance(sibling, str) or sibling.skipped:
        return False
    if best.name not in ARTICLES:
        return sibling.points >= 0.5 if sibling.name in PARAGRAPHS else 2 * sibling.linked < sibling.size
    return sibling.points >= SIBLING_SHARE * best.points > 0


def extract_texts(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text`` and ``n_chars``, its code points.  Null is empty."""
    others = {c: kind for c, kind in pages.dtypes if c != "html"}

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*others, "text", "n_chars"],
            )

    schema = "".join(f"`{c}` {kind}, " for c, kind in others.items())
    return pages.mapInArrow(extracted, f"{schema}text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return extract_texts(pages.select("page_id", "url", "html"))
