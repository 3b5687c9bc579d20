"""The main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks.  What speaks for a block (an article around it,
long sentences) or against it (menus, footers, adverts, forms or comments around it,
many links) is the price of the opposite label, and becomes the capacity of its edge
from the content source or to the boilerplate sink.  Neighbouring blocks are joined by
edges that are stronger the nearer they lie in the document tree, so are blocks of one
parent: giving them different labels costs the edge.  The labels with the lowest total
price are the minimum cut, found by maximum flow.

Names in class and id attributes only hint at what an element is.  Many of them put one
price on the element as a whole, paid if any of its text stays, so enough text outweighs
it; and an element that holds most of the text around it is the article's frame,
whatever it is called.

Defined results: null or empty HTML, and a page without content, give an empty text;
missing end tags close with their parents, and an open head where the body starts; a
formula is the text of its symbols; nothing else is dropped or cut off.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Parts of a formula.
MATH = frozenset(
    "math maction annotation annotation-xml menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Elements that stand in the line of a text; all others end a block.
INLINE = MATH | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text of the page.
SILENT = frozenset("title script style template noscript svg annotation annotation-xml iframe object canvas audio video select button textarea".split())
#: Elements that can stand in a head; any other starts the body.
IN_HEAD = frozenset("title base basefont bgsound link meta noframes noscript script style template".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: How containers speak for the text in them: 2 and 1 for content, -1 and -3 for boilerplate.
#: In a container of -3 only a main element is content again.
TAG_ROLES = {"article": 2, "main": 2, "header": -1, "nav": -3, "footer": -3, "aside": -3, "menu": -3, "dialog": -3}
ARIA_ROLES = {"main": 2, "article": 2, "navigation": -3, "banner": -1, "contentinfo": -3, "complementary": -3, "search": -3, "dialog": -3, "alertdialog": -3}
FORMS = frozenset(("form", "fieldset"))
#: Words in class and id attributes.  Comments and recommendations are often articles themselves.
READER_NAMES = frozenset("comment comments commentlist reply replies respond disqus discussion related recommended recommendations".split())
CONTENT_NAMES = frozenset("article content post entry story text main body".split())
#: Words that rarely name anything but boilerplate: every block of such an element pays.
FIRM_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion nav navbar breadcrumb breadcrumbs sidebar footer "
    "cookie cookies consent gdpr notice alert popup modal newsletter subscribe subscription signup login pagination pager copyright disclaimer".split()
)
#: Words that also stand in the names of frames and sections: the element pays once.
LOOSE_NAMES = {word: 7.0 for word in "banner navigation menu side foot overlay share sharing social toolbar widget widgets skip search form".split()} | {
    word: 3.0 for word in "header masthead topbar tags tag meta byline".split()
}
_FIRM = 13.0
#: Words that the text of a firmly named element needs to pass for the frame of a page.
_FRAME_WORDS = 60

#: Names that tell what a page has or is about, not what the element is: has-sidebar, tag-promotion.
_ABOUT = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S+", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = re.compile(r"""[.!?…。؟।]["'”»)\]]*(?:\s|$)""")
_CONTEXT = {2: 4.0, 1: 1.5, 0: 0.0, -1: -3.0, -3: -9.0}


@dataclass
class _Mark:
    """An element whose name or tag puts a price on its text, or (without a price) a page, article or main element."""

    price: float
    around: _Mark | None = None
    tag: str = ""
    letters: int = 0
    words: int = 0

    def frames(self) -> float:
        """The share that this element has in the text of the article or page around it."""
        outer = self.scope()
        return self.letters / outer.letters if outer.letters else 0.0

    def scope(self) -> _Mark:
        outer = self.around
        while outer.price:
            outer = outer.around
        return outer

    def is_frame(self) -> bool:
        """Whether a firmly priced element is but the frame of a page; in an article, a form is always a form."""
        return self.words >= _FRAME_WORDS and self.frames() > 0.5 and not (self.tag in FORMS and self.scope().around)


class _Blocks(HTMLParser):
    """Splits a page into blocks, with the price of each label and the edges between them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, role of the text in it, number of its nearest block element, nearest mark.
        self.stack: list[tuple[str, int, int, _Mark]] = []
        self.outside = (0, 0, _Mark(0.0))
        self.elements = self.silent = self.links = self.linked = self.lowest = self.last_depth = 0
        self.parts: list[str] = []
        self.texts: list[str] = []
        self.leaning: list[float] = []
        self.marks: list[_Mark] = []
        self.edges: list[tuple[int, int, float]] = []
        self.last_of: dict[int, int] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.stack and self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self.handle_endtag("head")
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            # A paragraph or list item ends where the next one, or any block in a paragraph, starts.
            open_tag = next((t for t, *_ in reversed(self.stack) if t not in INLINE), "")
            if open_tag == "p" or open_tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                self.handle_endtag(open_tag)
        if tag in VOID:
            return
        role, element, mark = self.stack[-1][1:] if self.stack else self.outside
        if tag not in INLINE:
            self.elements += 1
            element = self.elements
            role, mark = self._role(tag, attrs, role, mark)
        self.stack.append((tag, role, element, mark))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # In HTML, a slash at the end of a start tag means nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        depth = len(self.stack) - 1
        while depth >= 0 and self.stack[depth][0] != tag:
            if tag in INLINE and self.stack[depth][0] not in INLINE:
                return
            depth -= 1
        if depth < 0:
            return
        for closed, *_ in self.stack[depth:]:
            self.silent -= closed in SILENT
            self.links -= closed == "a"
        del self.stack[depth:]
        self.lowest = min(self.lowest, depth)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    def _role(self, tag: str, attrs: list[tuple[str, str | None]], around: int, mark: _Mark) -> tuple[int, _Mark]:
        if tag in ("html", "body"):
            return around, mark
        given = dict(attrs)
        aria = (given.get("role") or "").lower()
        own = TAG_ROLES.get(tag, 0), ARIA_ROLES.get(aria, 0)
        if "main" in (tag, aria):
            return 2, _Mark(0.0, mark)
        if around == -3 or min(own) == -3:
            return -3, mark
        if max(own) == 2:
            return 2, _Mark(0.0, mark)
        names = {w.lower() for key in ("class", "id") for w in _NAME_WORD.findall(_ABOUT.sub("", given.get(key) or ""))}
        if names & READER_NAMES:
            return -3, mark
        price = _FIRM if tag in FORMS or names & FIRM_NAMES else max((LOOSE_NAMES.get(w, 0.0) for w in names), default=0.0)
        if price:
            mark = _Mark(price, mark, tag)
        if around == 0:
            around = min(own) or int(bool(names & CONTENT_NAMES))
        return around, mark

    def end_block(self) -> None:
        """Close the block so far, if it has text."""
        text = " ".join("".join(self.parts).split())
        linked, self.parts, self.linked = self.linked, [], 0
        if not text:
            return
        tag, role, element, mark = self.stack[-1] if self.stack else ("", *self.outside)
        words = text.count(" ") + 1
        leaning = _CONTEXT[role] + min(words / 15, 2.0) - 4.0 * min(linked / len(text), 1.0)
        if tag in HEADINGS:
            leaning += 1.0
        else:
            leaning += 0.5 if tag == "p" or _SENTENCE_END.search(text) else -0.5
        number, depth = len(self.texts), len(self.stack)
        if number:
            apart = self.last_depth + depth - 2 * min(self.lowest, self.last_depth, depth)
            self.edges.append((number - 1, number, 3.0 / (1 + apart)))
            sibling = self.last_of.get(element, number - 1)
            if sibling != number - 1:
                self.edges.append((sibling, number, 0.5))
        self.last_of[element] = number
        self.texts.append(text)
        self.leaning.append(leaning)
        self.marks.append(mark)
        self.lowest = self.last_depth = depth
        while mark:
            mark.letters += max(len(text) - linked, 0)
            mark.words += words
            mark = mark.around

    def content(self) -> list[str]:
        """The blocks on the content side of the minimum cut."""
        leaning, ties = list(self.leaning), []
        numbers: dict[int, int] = {}
        for block, mark in enumerate(self.marks):
            while mark.price:
                if mark.price < _FIRM:
                    if id(mark) not in numbers:
                        numbers[id(mark)] = len(leaning)
                        leaning.append(-mark.price * (1 - mark.frames()))
                    ties.append((block, numbers[id(mark)], mark.price))
                elif not mark.is_frame():
                    leaning[block] -= mark.price
                mark = mark.around
        return [text for text, kept in zip(self.texts, minimum_cut(leaning, self.edges, ties), strict=False) if kept]


def minimum_cut(leaning: list[float], edges: list[tuple[int, int, float]], ties: Iterable[tuple[int, int, float]] = ()) -> list[bool]:
    """Which nodes stay with the source.

    A node with a positive ``leaning`` is tied to the source by it, one with a
    negative to the sink.  An edge costs its weight if its ends are parted, a tie only
    if its first end stays and its second doesn't.  Flow is pushed along shortest paths from one node at a
    time; what a node still reaches when no path is left stays with the source and
    needn't be searched again.
    """
    n = len(leaning)
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    for a, b, weight in ties:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b].setdefault(a, 0.0)
    to_sink = [max(-x, 0.0) for x in leaning]
    kept = [False] * n
    for start in range(n):
        left = max(leaning[start], 0.0)
        while left > 1e-9 and not kept[start]:
            came = {start: start}
            queue = [start]
            end = None
            for node in queue:
                if to_sink[node] > 1e-9:
                    end = node
                    break
                for other, free in room[node].items():
                    if free > 1e-9 and other not in came and not kept[other]:
                        came[other] = node
                        queue.append(other)
            if end is None:
                for node in queue:
                    kept[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path, strict=False))
            flow = min([left, to_sink[end], *(room[a][b] for a, b in steps)])
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
            to_sink[end] -= flow
            left -= flow
    return kept


def main_text(html: str | None) -> str:
    """The content blocks of a page in their order, with an empty line between them."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    return "\n\n".join(page.content())


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Every row without its HTML as struct ``row``, with ``text``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    others = [F.col(f"`{c}`") for c in pages.columns if c != html]
    rows = pages.select(F.struct(*others).alias("row"), F.col(html).alias("html"))
    return rows.mapInArrow(extract, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())]))
