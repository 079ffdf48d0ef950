"""Main text of web pages by tag-path ratios.

A page is read into text blocks, each with the path of tags from the root to its block
element. Paths are scored by the length and punctuation of the text per block, the scores
are smoothed over the paths of one container, and the containers that hold high-scoring
paths are the content. Navigation, notices, comments and other parts that name themselves
by tag, class or role never take part.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tableflow.llm.texts import add_text_columns

# Elements whose content is not markup, and elements that never hold article text.
RAW = {"script", "style", "textarea", "iframe", "noscript", "template", "svg", "title"}
MUTED = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "head", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details",
    "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2",
    "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend", "li", "main", "menu", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ROOTS = {"article", "main"}
# How much more the paths inside them count.
MARKED = 50
# Words in class, id or role that name parts beside the article; the second set also occurs
# on the article's own parts and counts outside it only.
NAMES_OF_NOISE = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "cookie", "cookies", "disqus", "dropdown", "gdpr", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "overlay", "pager", "pagination",
    "popup", "promo", "promotion", "related", "replies", "respond", "search", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "notice",
}
NAMES_OUTSIDE = {"footer", "header", "masthead", "alert", "contentinfo", "complementary", "widget"}
_EXEMPT = {"has", "with", "no", "without"}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)", re.S)
_VALUE_OR_BRACKET = re.compile(r"""=\s*(["'])|[<>]""")
_BRACKET = re.compile("[<>]")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?]")
_HOLDS_PARAGRAPHS = BLOCKS - HEADINGS - {"p"}
# Open elements that end when one of these tags starts, and where the search for them stops.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPE = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}


def _is_noise(tag: str, attributes: str, in_root: bool) -> bool:
    if tag in MUTED or (tag == "header" and not in_root):
        return True
    if tag in ("html", "body") or "=" not in attributes:
        return False
    names = {
        part.lower()
        for values in _NAMED.findall(attributes)
        for part in _NAME_PARTS.findall("".join(values))
    }
    if names & _EXEMPT:
        return False
    return bool(names & (NAMES_OF_NOISE if in_root or tag in ROOTS else NAMES_OF_NOISE | NAMES_OUTSIDE))


def _tag_end(page: str, start: int) -> int:
    """Place of the > that ends a tag whose name ends at ``start``; -1 if it is no tag.

    Quoted values may hold angle brackets. Where a quote is left open, or another tag begins
    before the end, the first > counts, whatever stands in quotes.
    """
    at = start
    while found := _VALUE_OR_BRACKET.search(page, at):
        if found[0] == ">":
            return found.start()
        at = page.find(found[1], found.end()) + 1 if found[1] else 0
        if not at:
            break
    plain = _BRACKET.search(page, start)
    return plain.start() if plain and plain[0] == ">" else -1


class Paths:
    """Tag paths by number. Path 0 is empty, and a path's parent has a smaller number."""

    def __init__(self):
        self.tags, self.parents = [""], [0]
        # The path up to the outermost marked root, where there is one.
        self.marked: list[int | None] = [None]
        self._numbers: dict[tuple[int, str], int] = {}

    def below(self, parent: int, tag: str) -> int:
        number = self._numbers.setdefault((parent, tag), len(self.tags))
        if number == len(self.tags):
            self.tags.append(tag)
            self.parents.append(parent)
            marked = self.marked[parent]
            self.marked.append(number if marked is None and tag in ROOTS else marked)
        return number


@dataclass
class _Element:
    """An open element: whether it lies in noise and in a marked root, and its path."""

    tag: str
    noise: bool
    in_root: bool
    path: int
    cut: int | None  # where inline noise begins among the pieces of the block


def text_blocks(page: str) -> tuple[Paths, list[tuple[int, str]]]:
    """Tag path and text of every block outside noise, in page order.

    Character references are decoded and white space inside a block is one space. Missing end
    tags are supplied as browsers do for paragraphs, list items and table cells.
    """
    paths, blocks = Paths(), []
    stack = [_Element("", False, False, 0, None)]
    still_open: Counter[str] = Counter()
    pieces: list[str] = []

    def flush() -> None:
        if pieces:
            top = len(stack) - 1
            while top and stack[top].tag not in BLOCKS:
                top -= 1
            inline = stack[top + 1 :]
            cut = next((e.cut for e in inline if e.cut is not None), None)
            text = " ".join(html.unescape("".join(pieces[:cut])).split())
            pieces.clear()
            for element in inline:
                element.cut = element.cut and 0
            if text and not stack[top].noise:
                blocks.append((stack[top].path, text))

    def close(tags: set[str], stop: set[str]) -> None:
        if not any(still_open[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            element = stack[i]
            if element.tag in tags:
                if element.tag in BLOCKS:
                    flush()
                elif element.cut is not None:
                    del pieces[element.cut :]
                still_open.subtract(e.tag for e in stack[i:])
                del stack[i:]
                return
            if element.tag in stop:
                return

    at = 0
    while match := _MARKUP.search(page, at):
        pieces.append(page[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        end = _tag_end(page, at)
        if end < 0:
            pieces.append(match[0])
            continue
        tag, attributes, at = match[2].lower(), page[at:end], end + 1
        if match[1]:
            close({tag}, set() if tag in BLOCKS else BLOCKS)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "br" or tag in ("td", "th"):
            pieces.append(" ")
        if tag in BLOCKS:
            close({"p"}, _HOLDS_PARAGRAPHS)
            flush()
        if tag in _CLOSES:
            close(_CLOSES[tag], _SCOPE[tag])
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS:
            continue
        around = stack[-1]
        noise, cut = around.noise, None
        if not noise and _is_noise(tag, attributes, around.in_root):
            noise = True
            cut = None if tag in BLOCKS else len(pieces)
        path = paths.below(around.path, tag)
        stack.append(_Element(tag, noise, around.in_root or tag in ROOTS, path, cut))
        still_open[tag] += 1
    pieces.append(page[at:])
    flush()
    return paths, blocks


def _content_roots(paths: Paths, blocks: list[tuple[int, str]]) -> set[int]:
    """Containers whose paths hold long, punctuated text."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text in blocks:
        length[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        count[path] += 1
    own = {p: math.log1p(length[p] / count[p]) * (1 + math.log1p(marks[p] / count[p])) for p in count}
    around: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for path, score in own.items():
        total = around[paths.parents[path]]
        total[0] += score * length[path]
        total[1] += length[path]
    fused = {}
    for path, score in own.items():
        total = around[paths.parents[path]]
        fused[path] = (score + total[0] / total[1]) / 2 * (1 if paths.marked[path] is None else MARKED)
    limit = 0.5 * max(fused.values())
    return {
        paths.parents[path] if paths.marked[path] is None else paths.marked[path]
        for path, score in fused.items()
        if score >= limit
    }


def main_text(page: str) -> str:
    """The article of a page, its blocks joined by line breaks; empty if there is none.

    Paths inside an element that the page marks as its article or main part far outweigh
    others, and all text of that part is kept, as are top headings of pages without marks.
    """
    paths, blocks = text_blocks(page)
    roots = _content_roots(paths, blocks) if blocks else set()
    marked = any(paths.tags[root] in ROOTS for root in roots)
    inside = [0 in roots]
    for path in range(1, len(paths.tags)):
        inside.append(path in roots or inside[paths.parents[path]])
    return "\n".join(
        text for path, text in blocks if inside[path] or (not marked and paths.tags[path] == "h1")
    )


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), page: str = "html") -> DataFrame:
    """Columns ``keep`` of every page with text, its whole main text.

    A null page and one without an article have an empty text.
    """

    def extract(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(p or "") for p in part.column(page).to_pylist()], pa.string())]

    return add_text_columns(pages, page, keep, "text string", extract)
