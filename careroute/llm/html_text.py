"""Main text of web pages by the distribution of text over lines.

Markup is stripped into lines, one per block element, and text lengths are summed over sliding
windows of lines.  The article begins with the first window that surges and ends with the last one
before the sums dive for good.  All lines between are kept, short ones too, but for menus,
adverts and other furniture, which count as empty.  Time is linear in the length of a page, also if
its markup is broken.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.llm.common import prepare

TAG = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][^\s/>]*)|[!?/])")
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: How far a quoted ">" may be from the end of its attribute.
LONGEST_QUOTE = 4096
#: Lines in a window, and the share of the largest window's text at which sums surge and dive.
WINDOW, SURGE = 3, 0.1

#: Elements whose content is not markup or never shown as text.
RAW = {"script", "style", "title", "noscript", "template", "iframe", "textarea", "svg", "object"}
#: Elements that hold page furniture.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "header"}
#: Words in class, id or role that mark page furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "cookie", "cookies",
    "consent", "notice", "alert", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs",
    "footer", "header", "masthead", "comment", "comments", "disqus", "replies", "social", "share", "sharing",
    "related", "newsletter", "subscribe", "signup", "popup", "modal", "pagination", "copyright", "search",
    "complementary", "contentinfo",
}
#: Furniture words that never name a container of the article, alone or within a longer label.
ASIDES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsored", "cookie", "cookies", "consent", "comment", "comments", "disqus", "replies",
}
#: Elements and single words that are no part of a text even if they hold most of a page.
NEVER_TEXT = ASIDES | {"nav", "menu", "footer", "button", "select", "dialog"}
#: Leading words that turn a furniture word into a layout remark, as in "has-sidebar".
REMARKS = {"has", "with", "no", "without", "is"}
#: Elements that don't end a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
WHOLE = {"html", "body", "main"}
#: Elements whose start ends an open paragraph.
BLOCKS = {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main",
    "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul",
}
CELLS = {"td", "th", "caption"}
TABLE_PARTS = CELLS | {"tr", "thead", "tbody", "tfoot", "table"}
#: By element: the open ones that its start ends, and those beyond which it ends none.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir", "table"} | CELLS),
    "dd": ({"dd", "dt"}, {"dl", "table"} | CELLS),
    "dt": ({"dd", "dt"}, {"dl", "table"} | CELLS),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"thead", "tbody", "tfoot", "table"}),
}


class Line(NamedTuple):
    text: str
    #: The innermost furniture element around, -1 if there is none.
    furniture: int
    #: "main", "article" or "".
    place: str
    heading: bool
    #: Whether nothing but links is in the line, and how many there are.
    links: int


class Opened:
    """The open elements, with the places of each name, so that no search walks the stack."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(list)

    def push(self, name: str) -> None:
        self.places[name].append(len(self.names))
        self.names.append(name)

    def cut(self, keep: int) -> None:
        while len(self.names) > keep:
            self.places[self.names.pop()].pop()

    def last(self, names: set[str]) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)

    def staying(self, name: str, closing: bool) -> int:
        """How many elements stay open at a tag, as end tags may be left out."""
        if closing:
            ends = {name}
            if name in INLINE:
                limits = BLOCKS | TABLE_PARTS
            else:
                limits = {"table"} if name in TABLE_PARTS else CELLS | {"table"}
                limits = limits | ({"ul", "ol"} if name == "li" else BLOCKS if name == "p" else set())
            limits = limits - ends
        elif name in SIBLINGS:
            ends, limits = SIBLINGS[name]
        elif name in BLOCKS:
            ends, limits = {"p"}, (BLOCKS | TABLE_PARTS | {"button"}) - {"p"}
        else:
            return len(self.names)
        end = self.last(ends)
        if end > self.last(limits):
            return end
        if not closing and name in SIBLINGS and name in BLOCKS and self.names and self.names[-1] == "p":
            return len(self.names) - 1
        return len(self.names)


def furniture_word(name: str, attributes: str, in_article: bool) -> str:
    """What marks an element as page furniture, "" if nothing does."""
    if name in FURNITURE and not (name == "header" and in_article):
        return name
    if name in WHOLE or not attributes:
        return ""
    for m in LABELS.finditer(attributes):
        for label in (m[1] or m[2] or m[3] or "").lower().split():
            words = re.split(r"[-_]+", label)
            marks = [w for w in words if w in FURNITURE_WORDS]
            if words[0] not in REMARKS and marks and not (in_article and "header" in words):
                # A longer label, as in "layout-sidebar-right", may name what the element has beside it.
                return next((w for w in marks if w in ASIDES), marks[0] if len(words) == 1 else "part")
    return ""


def tag_end(page: str, start: int) -> int:
    """The place of the ">" that ends the tag at ``start``, not one in quotes; -1 if there is none."""
    end = page.find(">", start)
    rest = QUOTED.sub("", page[start:end]) if end >= 0 else ""
    quote = min((c for c in "\"'" if c in rest), key=rest.find, default="")
    if quote and rest[: rest.find(quote)].rstrip().endswith("="):
        closed = page.find(quote, end, end + LONGEST_QUOTE)
        later = page.find(">", closed) if closed >= 0 else -1
        return later if later >= 0 else end
    return end


class Page:
    """A page taken apart into ``lines``, with the furniture elements that hold them."""

    def __init__(self, page: str):
        self.lines: list[Line] = []
        #: By furniture element: the one around it, and whether it may turn out to hold the text.
        self.around: list[int] = []
        self.open_minded: list[bool] = []
        self.parts: list[str] = []
        self.heading, self.links, self.plain = False, 0, False
        self.read(page)

    def end_line(self, furniture: int, inside: dict[str, int]) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            place = "main" if inside["main"] else "article" if inside["article"] else ""
            self.lines.append(Line(text, furniture, place, self.heading, 0 if self.plain else self.links))
        self.parts.clear()
        self.heading, self.links, self.plain = False, 0, False

    def read(self, page: str) -> None:
        opened, inside, at = Opened(), {"main": 0, "article": 0}, 0
        within: list[tuple[int, int, dict]] = []  # furniture around: place in ``opened``, number, ``inside`` before
        in_link = False

        def add(text: str) -> None:
            self.parts.append(text)
            if not in_link and any(c.isalnum() for c in text):
                self.plain = True

        while m := TAG.search(page, at):
            add(page[at : m.start()])
            if m[1]:
                end = page.find("-->", m.end())
                at = end + 3 if end >= 0 else len(page)
                continue
            end = tag_end(page, m.end())
            if end < 0:
                at = m.start()
                break
            at, name, closing, attributes = end + 1, (m[3] or "").lower(), bool(m[2]), page[m.end() : end]
            if not name:
                continue
            if name in RAW and not closing:
                raw_end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = raw_end.end() if raw_end else len(page)
                continue
            if name == "br":
                self.parts.append(" ")
                continue
            keep = opened.staying(name, closing)
            ended = bool(within) and keep <= within[-1][0]
            word = "" if closing or name in VOID else furniture_word(name, attributes, inside["article"] > 0)
            if name not in INLINE or word or ended:
                self.end_line(within[-1][1] if within else -1, inside)
            opened.cut(keep)
            while within and keep <= within[-1][0]:
                inside = within.pop()[2]
            if name == "a":
                in_link = not closing
                self.links += in_link
            elif name == "h1" and not closing:
                self.heading = True
            if word:
                within.append((len(opened.names), len(self.around), dict(inside)))
                self.around.append(within[-2][1] if len(within) > 1 else -1)
                self.open_minded.append(word not in NEVER_TEXT)
            if name in inside:
                inside[name] = max(0, inside[name] + (-1 if closing else 1))
            if not closing and name not in VOID and (name not in INLINE or word or opened.places.get(name)):
                opened.push(name)
        add(page[at:])
        self.end_line(within[-1][1] if within else -1, inside)

    def without_furniture(self) -> list[Line]:
        """All lines but those of furniture.

        A container that holds nearly all the text left on a page is no furniture, whatever it is
        called.  Furniture inside it still is."""
        banned = [not keep for keep in self.open_minded]
        for k, up in enumerate(self.around):  # outer elements come first
            banned[k] = banned[k] or (up >= 0 and banned[up])
        held = [0] * len(banned)
        free = 0
        for line in self.lines:
            if line.furniture < 0:
                free += len(line.text)
            elif not banned[line.furniture]:
                held[line.furniture] += len(line.text)
        for k in range(len(held) - 1, -1, -1):
            if self.around[k] >= 0:
                held[self.around[k]] += held[k]
        total = free + sum(h for k, h in enumerate(held) if self.around[k] < 0)
        kept = [False] * len(banned)
        for k, up in enumerate(self.around):
            kept[k] = not banned[k] and (up < 0 or kept[up]) and 4 * held[k] > 3 * total
        return [x for x in self.lines if x.furniture < 0 or kept[x.furniture]]


def without_menus(lines: list[Line]) -> list[Line]:
    """Drop lines of three or more links and nothing else, and three or more lines of one link each."""
    kept, run = [], []
    for line in [*lines, None]:
        if line and line.links:
            run.append(line)
            continue
        if sum(x.links for x in run) < 3:
            kept += run
        run = []
        if line:
            kept.append(line)
    return kept


def between_surge_and_dive(lines: list[Line], stated: bool) -> list[Line]:
    """The lines from the first window that surges to the last one before sums dive for good.

    In an article that the page itself marks (``stated``), any text is a surge.  Otherwise a main
    heading above the surge is where the article begins."""
    sums, total = [], 0
    for k, line in enumerate(lines):
        total += len(line.text) - (len(lines[k - WINDOW].text) if k >= WINDOW else 0)
        sums.append(total)
    least = 1 if stated else SURGE * max(sums, default=0)
    high = [k for k, s in enumerate(sums) if s >= least]
    if not high:
        return []
    # Sums are named by the last line of their window.
    headings = [] if stated else [k for k in range(high[0]) if lines[k].heading]
    return lines[headings[-1] if headings else max(0, high[0] - WINDOW + 1) : high[-1] + 1]


def main_text(page: str | None) -> str:
    """The article's blocks with an empty line between them; empty if there is none.

    A page that marks its article with ``main`` or ``article`` elements has no text outside them."""
    lines = Page(page or "").without_furniture()
    place = next((p for p in ("main", "article") if any(x.place == p for x in lines)), "")
    lines = [x for x in lines if x.place == place] if place else without_menus(lines)
    return "\n\n".join(x.text for x in between_surge_and_dive(lines, bool(place)))


def extract_text(pages: DataFrame, source: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``: the main text of each page.

    A null or empty page gives an empty text, an empty table an empty one, and repeated rows get
    equal texts.  A column named ``out`` is replaced.  Pages of any length are read whole."""
    prepare(pages.sparkSession)

    @F.pandas_udf("string")
    def text_of(page: pd.Series) -> pd.Series:
        return page.map(main_text)

    return pages.withColumn(out, text_of(F.col(source)))
