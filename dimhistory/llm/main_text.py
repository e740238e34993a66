"""Main text of web pages by the distribution of text over blocks of lines.

A page is stripped to lines, one per block element, each weighing as much as its text outside links.
The weights of a few lines in a row are summed at every line.  Where that sum leaves zero, text surges;
where it falls back to zero, text dives.  The stretch between a surge and its dive that holds the most
text is the main text, and everything in it is kept.

Markup tells two more things.  Parts that are never main text (menus, page headers, footers, sidebars,
notices, adverts, forms, scripts, styles, reader comments) are left out before the sums are made, and
the edges of ``article`` and ``main`` elements count as empty lines, so that text beside them stands apart.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines summed at each place.
WINDOW = 3

#: Elements whose text is never main text.
LEFT_OUT = {
    "head", "title", "script", "style", "noscript", "template", "nav", "aside", "footer", "form", "button", "select", "textarea",
    "menu", "dialog", "iframe", "object", "svg", "canvas", "audio", "video",
}
#: Names in a class, an id or a role that mark such a part; those of the second set count outside an article only.
LEFT_OUT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice", "popup",
    "modal", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "comment", "comments", "respond", "disqus",
    "share", "social", "related", "newsletter", "subscribe", "complementary", "contentinfo", "search", "alert", "alertdialog",
}
OUTSIDE_NAMES = {"header", "masthead", "top", "bottom"}
NAMES = re.compile(r"[a-z]+")
OPENED = re.compile(r"<[a-zA-Z/!?]")

#: Elements that begin and end a line.
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
    "tfoot", "th", "thead", "tr", "ul",
}
WITHOUT_END = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CONTAINERS = {"article": 2, "main": 1}


class Line(NamedTuple):
    text: str
    weight: int
    inside: int  # 2 in an article, 1 in the main part of a page, else 0


EMPTY = Line("", 0, 0)


class Stripper(HTMLParser):
    """Turns markup into lines."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.linked = 0
        self.links = 0
        self.open = {"article": 0, "main": 0}
        self.skipped, self.depth = "", 0

    def inside(self) -> int:
        return max((rank for tag, rank in CONTAINERS.items() if self.open[tag]), default=0)

    def end_line(self) -> None:
        if words := " ".join("".join(self.text).split()):
            inside = self.inside()
            self.lines.append(Line(words, len(words) if inside else max(0, len(words) - self.linked), inside))
        self.text, self.linked = [], 0

    def gap(self) -> None:
        self.end_line()
        self.lines += [EMPTY] * WINDOW

    def left_out(self, tag: str, attributes: list) -> bool:
        if tag in LEFT_OUT or (tag == "header" and not self.open["article"]):
            return True
        if tag in ("html", "body", "main") or tag in WITHOUT_END:
            return False
        marks = " ".join(value or "" for name, value in attributes if name in ("class", "id", "role")).lower()
        names = set(NAMES.findall(marks))
        return not names.isdisjoint(LEFT_OUT_NAMES) or (not self.inside() and not names.isdisjoint(OUTSIDE_NAMES))

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self.skipped:
            self.depth += tag == self.skipped
        elif self.left_out(tag, attributes):
            self.end_line() if self.inside() else self.gap()
            self.skipped, self.depth = tag, 1
        elif tag in CONTAINERS:
            self.gap()
            self.open[tag] += 1
        elif tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links += 1

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth:
                self.skipped = ""
        elif tag in CONTAINERS:
            self.gap()
            self.open[tag] = max(0, self.open[tag] - 1)
        elif tag in BLOCKS:
            self.end_line()
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def parse_html_declaration(self, i: int) -> int:
        # marked sections do not exist in HTML; like every unknown declaration they end at the next '>'
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)


def stretches(lines: list[Line]) -> list[tuple[int, int]]:
    """(first, last + 1) of the lines between each surge of text and its dive."""
    total = [0, *accumulate(line.weight for line in lines)]
    found, first, last = [], None, 0
    for i, line in enumerate(lines):
        if line.weight:
            first, last = (i if first is None else first), i + 1
        if first is not None and total[min(i + 1 + WINDOW, len(lines))] == total[i + 1]:
            found.append((first, last))
            first = None
    return found


def complete(html: str) -> str:
    """``html`` without a comment or tag that begins but never ends; neither holds text."""
    comment = html.find("<!--", html.rfind("-->") + 1)
    html = html[:comment] if comment >= 0 else html
    tag = OPENED.search(html, html.rfind(">") + 1)
    return html[: tag.start()] if tag else html


def page_text(html: str) -> str:
    """The main text of one page, a line per block."""
    page = Stripper()
    page.feed(complete(html))
    page.close()
    page.end_line()
    lines = page.lines
    between = stretches(lines)
    if not between:
        return ""
    first, last = max(between, key=lambda s: (lines[s[0]].inside, sum(line.weight for line in lines[slice(*s)]), -s[0]))
    return "\n".join(line.text for line in lines[first:last] if line.text)


def main_text(html: Column) -> Column:
    """The main text of a page; empty for NULL, empty and text-free pages.

    Character references are decoded, white space inside a block is one space, blocks are joined by a
    line break in page order.  Nothing between the surge and the dive is dropped, however short or long.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(page) if page else "" for page in pages], dtype=object)

    # nondeterministic to the optimiser, so that the text and its length come from one pass
    return extract.asNondeterministic()(html)
