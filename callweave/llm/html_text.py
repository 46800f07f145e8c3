"""Main text of web pages by tag-path ratios.

A page becomes a sequence of text blocks, each with the path of tags from the
root. Text length and punctuation are summed per path; their ratios to the
number of blocks are fused, smoothed along the page and compared with a
threshold. The blocks above it are content. If most of it stands in <article>
or <main> elements, those that hold content are the article. Otherwise the
article is every part of the page with content, and what stands between these
parts. The heading before it belongs to it. Menus, adverts, forms, comments and
the like are left out. A class name alone removes nothing that holds most of
the page's text: pages often name what surrounds an article on a wrapper of it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.common import packed, prepare, read_table, unpacked

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+)>"
    r"|<[!?/a-z][^<>]*>?",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small"
    " span strike strong sub sup td th time tt u var wbr".split()
)
# Elements that an opening tag closes when its author left out their end tag.
_CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_ARTICLE = frozenset(("article", "main"))
# Elements that are parts of a text and never hold all of it.
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_PARTS = _INLINE | _HEADINGS | {"p", "li", "blockquote"}
# Elements that surround an article, whatever they hold.
_AROUND = frozenset("nav footer aside button menu dialog head".split())
_FORMS = frozenset(("form", "fieldset"))
# Words in class, id or role that mark what surrounds an article.
_AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary"
    " consent contentinfo cookie cookies footer form gdpr header login masthead menu menubar modal nav navbar"
    " navigation newsletter notice notices pagination popup promo promotion related search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies".split())
# Words of names that tell how a page is set up, such as has-sidebar and comments-open.
_SETTING_WORDS = frozenset("has no with without enabled disabled open closed".split())
_WORD_BREAKS = re.compile(r"[^a-z0-9]+|(?<=[a-z])(?=[A-Z])")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

# Share of the mean fused ratio that a content block must reach.
THRESHOLD = 0.5
SMOOTHING = np.array([0.25, 0.5, 0.25])


@dataclass(slots=True)
class Element:
    number: int  # in page order, so parents have smaller numbers than their children
    name: str
    parent: Element | None
    around: bool  # for certain, by itself or through its parent
    named: bool  # as a form, or by a word in its names
    path: int


@dataclass(slots=True)
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _marks(name: str, attributes: str, parent: Element) -> tuple[bool, bool]:
    """Whether an element surrounds the article for certain, and whether its names say so."""
    in_article = parent.name in _ARTICLE or parent.name == "header"
    if parent.around or name in _AROUND or name == "header" and not in_article:
        return True, False
    if name in ("html", "body") or not attributes:
        return False, name in _FORMS
    words: set[str] = set()
    for found in _NAMES.findall(attributes):
        for label in "".join(found).split():
            parts = {w.lower() for w in _WORD_BREAKS.split(label)}
            if parts.isdisjoint(_SETTING_WORDS):
                words |= parts
    if in_article or name in _ARTICLE:
        words.discard("header")
    return not words.isdisjoint(_COMMENT_WORDS), name in _FORMS or not words.isdisjoint(_AROUND_WORDS)


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order; end tags that are missing or astray do no harm."""
    root = Element(0, "", None, False, False, 0)
    paths: dict[tuple[int, str], int] = {}
    opened: Counter[str] = Counter()
    top, links, blocks, at = root, 0, [Block(root)], 0

    def close(names: tuple[str, ...], element: Element) -> Element:
        if any(opened[n] for n in names):
            while element.name not in names:
                opened[element.name] -= 1
                element = element.parent
            opened[element.name] -= 1
            element = element.parent
        return element

    def add(raw: str) -> None:
        if raw:
            block = blocks[-1]
            if not block.parts:
                block.element = top
            text = unescape(raw)
            block.parts.append(text)
            if links:
                block.linked += len(text.strip())

    for tag in _MARKUP.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in ("br", "td", "th"):
            add(" ")
        if name not in _INLINE and blocks[-1].parts:
            blocks.append(Block(top))
        if tag[2]:
            top = close((name,), top)
        elif name not in _VOID:
            if name not in _INLINE and opened["p"]:
                top = close(("p",), top)
            elif name in _CLOSED_BY and top.name in _CLOSED_BY[name]:
                top = close(_CLOSED_BY[name], top)
            path = paths.setdefault((top.path, name), len(paths) + 1)
            top = Element(tag.end(), name, top, *_marks(name, tag[4], top), path)
            opened[name] += 1
        links = opened["a"]
    add(html[at:])
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in blocks if b.text]


def without_surroundings(blocks: list[Block]) -> list[Block]:
    """The blocks that may belong to the article.

    What only its names mark is left out, unless it holds most of the page's
    text and an article or a title besides.
    """
    elements: dict[int, Element] = {}
    weight: Counter[int] = Counter()
    blocks = [b for b in blocks if not b.element.around]
    for block in blocks:
        weight[block.element.number] += len(block.text) - block.linked
        element = block.element
        while element is not None and element.number not in elements:
            elements[element.number] = element
            element = element.parent
    titled: set[int] = set()
    for number in sorted(elements, reverse=True):  # children before their parents
        element = elements[number]
        if element.name in _ARTICLE or element.name in ("h1", "h2"):
            titled.add(number)
        if element.parent is not None:
            weight[element.parent.number] += weight[number]
            if number in titled:
                titled.add(element.parent.number)
    left_out: set[int] = set()
    for number in sorted(elements):
        element = elements[number]
        wraps_article = 2 * weight[number] > weight[0] and number in titled
        if element.named and not wraps_article or element.parent is not None and element.parent.number in left_out:
            left_out.add(number)
    return [b for b in blocks if b.element.number not in left_out]


def path_scores(blocks: list[Block]) -> np.ndarray:
    """The fused, smoothed ratio of each block: text and punctuation per block of its path."""
    count, length, marks = Counter(), Counter(), Counter()
    for b in blocks:
        count[b.element.path] += 1
        length[b.element.path] += len(b.text) - b.linked
        marks[b.element.path] += len(_PUNCTUATION.findall(b.text))
    fused = np.array([length[p] / count[p] * (1 + marks[p] / count[p]) for p in (b.element.path for b in blocks)])
    return np.convolve(np.pad(fused, 1, mode="edge"), SMOOTHING, mode="valid")


def _holder(content: list[Block], share: float) -> Element:
    """The innermost element that holds more than ``share`` of the content's text."""
    weight: Counter[int] = Counter()
    total, waiting, held = 0, [], {}

    def hand_up(element: Element, chars: int) -> None:
        if element.number not in held:
            held[element.number] = element
            heappush(waiting, -element.number)
        weight[element.number] += chars

    for block in content:
        hand_up(block.element, len(block.text))
        total += len(block.text)
    while True:  # ends at the root, which holds everything
        holder = held[-heappop(waiting)]
        if holder.parent is None or weight[holder.number] > share * total and holder.name not in _PARTS:
            return holder
        hand_up(holder.parent, weight[holder.number])


def _branches(blocks: list[Block], holder: Element) -> list[int | None]:
    """For each block the child of ``holder`` that it stands in, or ``holder`` itself; None outside of it."""
    known: dict[int, int | None] = {holder.number: holder.number}

    def branch(element: Element | None) -> int | None:
        chain = []
        while element is not None and element.number not in known:
            chain.append(element.number)
            element = element.parent
        found = None if element is None else known[element.number]
        if element is holder and chain:
            found = chain[-1]
        known.update(dict.fromkeys(chain, found))
        return found

    return [branch(b.element) for b in blocks]


def _is_heading(block: Block) -> bool:
    element = block.element
    while element.name in _INLINE:
        element = element.parent
    return element.name in _HEADINGS


def _title_start(blocks: list[Block], first: int) -> int:
    """Where an article starts whose text starts at ``first``: at the heading before it, unless links lie between."""
    at = first
    while at > 0 and not _is_heading(blocks[at]) and (at == first or blocks[at].linked < len(blocks[at].text)):
        at -= 1
    if not _is_heading(blocks[at]):
        return first
    while at > 0 and _is_heading(blocks[at - 1]):
        at -= 1
    return at


def _articles(blocks: list[Block]) -> list[int | None]:
    """For each block the number of the innermost <article> or <main> around it."""
    known: dict[int, int | None] = {0: None}

    def article(element: Element) -> int | None:
        chain = []
        while element.number not in known and element.name not in _ARTICLE:
            chain.append(element.number)
            element = element.parent
        found = known[element.number] if element.number in known else element.number
        known.update(dict.fromkeys([*chain, element.number], found))
        return found

    return [article(b.element) for b in blocks]


def main_text(html: str) -> str:
    """The article of a page: its blocks joined by an empty line; empty if the page has no text of its own."""
    blocks = without_surroundings(blocks_of(html))
    if not blocks:
        return ""
    scores = path_scores(blocks)
    passed = scores >= THRESHOLD * scores.mean()
    content = [block for block, p in zip(blocks, passed) if p]
    total = sum(len(b.text) for b in content)
    articles = _articles(blocks)
    telling = {a for a, p in zip(articles, passed) if p and a is not None}
    if 2 * sum(len(b.text) for b, a, p in zip(blocks, articles, passed) if p and a is not None) > total:
        inside = [k for k, a in enumerate(articles) if a in telling]
        inside = [*range(_title_start(blocks, inside[0]), inside[0]), *inside]
    else:
        most = [k for k, branch in enumerate(_branches(blocks, _holder(content, 0.5))) if branch is not None]
        branches = _branches(blocks, _holder(content, 1 - 0.5 / total))
        telling = {branch for branch, p in zip(branches, passed) if p}
        parts = [k for k, branch in enumerate(branches) if branch in telling] + most
        inside = range(_title_start(blocks, min(parts)), max(parts) + 1)
    return "\n\n".join(blocks[k].text for k in inside)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` plus ``text``, the main text of the whole html.

    Null and empty pages have an empty text. A column named ``text`` is replaced.
    """
    prepare(pages.sparkSession)

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        def texts() -> Iterator[str]:
            for page in pages:
                yield main_text((page.as_py() or b"").decode("utf-8", "replace")).encode("utf-8", "replace").decode()

        return pa.array(texts(), pa.string())

    rows = packed(pages).withColumn("found", text(F.col("row")[html_col].cast("binary")))
    return unpacked(rows, pages.columns, text=F.col("found"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
