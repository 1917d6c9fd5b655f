"""The main text of web pages, found by scoring the containers of a page.

Every block of text earns points for its length and its commas, less the share
of it that is links.  It passes them up to the containers around it, less with
each level.  The container with the most points is the article, and siblings
that read like running text belong to it.

Elements that never hold the article, such as menus, forms and reader comments,
are told by their tag, role, class or id before the scoring and earn nothing."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CONTAINERS = {"html", "body", "main", "article", "section", "div", "center", "td", "header"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = CONTAINERS | HEADINGS | {
    "address", "aside", "blockquote", "caption", "dd", "details", "dialog", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "hr", "li", "menu", "nav", "ol", "p", "pre", "search", "summary", "table", "tbody",
    "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose text no reader sees as part of the page's text.
SILENT = {"audio", "button", "canvas", "datalist", "iframe", "noscript", "object", "script", "select", "style", "svg",
          "template", "textarea", "title", "video"}
# Start tags that end an open element of the first set, unless one of the second lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}

FURNITURE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav", "search"}
FURNITURE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar",
                   "navigation", "search", "toolbar"}
# Words in a class or id that mark page furniture, and those that mark comments.
FURNITURE = re.compile(
    r"ads?|adv|adverts?|advertis\w+|adsense|banner|breadcrumbs?|consent|cookies?|footer|gdpr|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|notification|overlay|pager|pagination|popup|promo|promotion|recommended|related|share"
    r"|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget")
COMMENTS = re.compile(r"comments?|commentlist|disqus|replies|respond")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
COMMAS = re.compile("[,،、，]").findall

# What a container keeps of the points that it passes on to the one around it.
PASSED_UP = 0.75
# Length in characters from which a block earns no more for its length.
LONG_BLOCK = 300
# Share of links from which a block or a list is a menu.
MOSTLY_LINKS = 0.5
# Siblings of the article need this share of its points, if they are containers.
SIBLING_SHARE = 0.1


class Element:
    """``barred`` elements never hold the article.  ``named`` ones have a name of
    page furniture, which a wrapper around the article can have, too.
    ``holder`` is the nearest container around."""

    __slots__ = ("tag", "parent", "barred", "named", "out", "points", "chars", "linked", "links", "kept", "holder",
                 "in_article", "in_header")

    def __init__(self, tag: str, parent: Element | None, barred: bool = False, named: bool = False):
        self.tag, self.parent, self.barred, self.named, self.out = tag, parent, barred, named, False
        self.points, self.chars, self.linked, self.links, self.kept = 0.0, 0, 0, 0, False
        self.holder = parent if parent is None or parent.tag in CONTAINERS else parent.holder
        self.in_article = parent is not None and (parent.in_article or parent.tag in ARTICLE)
        self.in_header = parent is not None and (parent.in_header or parent.tag == "header")


def _element(tag: str, parent: Element, attrs: dict[str, str | None]) -> Element:
    if tag in ("body", "main"):
        return Element(tag, parent)
    words = {w.lower() for name in ("class", "id") for w in WORDS(attrs.get(name) or "")}
    if tag == "article":
        return Element(tag, parent, "comment" in words)
    hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(
        re.search(r"display\s*:\s*none", attrs.get("style") or ""))
    if "header" in words and tag in ("div", "section"):
        tag = "header"
    return Element(tag, parent, hidden or tag in FURNITURE_TAGS or any(map(COMMENTS.fullmatch, words)),
                   any(map(FURNITURE.fullmatch, words)) or (attrs.get("role") or "") in FURNITURE_ROLES)


class Page(HTMLParser):
    """The elements of a page and its blocks of text, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", None)]
        self.blocks: list[tuple[Element, str, int]] = []
        self.open: list[tuple[str, Element]] = []
        self.counts: Counter = Counter()
        self.silent = self.linked = 0
        self.text: list[str] = []

    @property
    def here(self) -> Element:
        return self.open[-1][1] if self.open else self.elements[0]

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.here, text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def pop(self) -> str:
        tag = self.open[-1][0]
        if tag in BLOCKS:
            self.end_block()
        self.open.pop()
        self.counts[tag] -= 1
        self.silent -= tag in SILENT
        return tag

    def end_implied(self, tag: str) -> None:
        if tag in BLOCKS and self.counts["p"]:
            while self.pop() != "p":
                pass
        ended, kept = ENDS.get(tag, ((), ()))
        if any(self.counts[t] for t in ended):
            nearest = next(t for t, _ in reversed(self.open) if t in ended or t in kept)
            if nearest in ended:
                while self.pop() != nearest:
                    pass

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID and tag != "hr":
            return
        self.end_implied(tag)
        element = self.here
        if tag in BLOCKS:
            self.end_block()
            if tag in ("hr", "html"):
                return
            element = _element(tag, element, dict(attrs))
            self.elements.append(element)
        elif tag == "a":
            element.links += 1
        self.open.append((tag, element))
        self.counts[tag] += 1
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if not self.counts[tag]:
            return
        if tag not in BLOCKS:
            # The end of an inline element doesn't close the blocks inside it.
            inner = next(t for t, _ in reversed(self.open) if t == tag or t in BLOCKS)
            if inner != tag:
                return
        while self.pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            if self.counts["a"]:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        while self.open:
            self.pop()
        self.end_block()


def _bar_furniture(page: Page) -> None:
    """Settle ``out`` for every element, the outer ones first.

    A header outside of the article is the site's; one inside has the headline."""
    def settle() -> bool:
        for element in page.elements[1:]:
            element.out = (element.parent.out or element.barred or element.named
                           or element.tag == "header" and not element.in_article)
        return any(e.tag in ARTICLE and not e.out for e in page.elements)

    if not settle():
        # The article, if there is one, lies in a wrapper with a misleading name.
        for element in page.elements:
            while element.tag in ARTICLE and (element := element.parent) is not None:
                element.named = False
        settle()


def _score(page: Page) -> None:
    """Add up the points, text and links of every element."""
    for element, text, linked in page.blocks:
        element.chars += len(text)
        element.linked += linked
        around = element.holder if element.tag == "td" or element.tag not in CONTAINERS else element
        if not element.out:
            length = min(len(text), LONG_BLOCK) / 100
            around.points += (1 + len(COMMAS(text)) + length) * (1 - linked / len(text))
    for element in reversed(page.elements[1:]):  # the inner ones first
        around = element.parent
        around.chars += element.chars
        around.linked += element.linked
        around.links += element.links
        around.points += element.points * PASSED_UP


def _is_menu(element: Element) -> bool:
    """A box of links, or a list or table of several links and little else."""
    return element.linked > MOSTLY_LINKS * element.chars and (
        element.tag in ("div", "section") or element.tag in ("ul", "ol", "dl", "table") and element.links > 2)


def _reads_like(element: Element, best: Element) -> bool:
    """Whether a sibling of the best container belongs to the article."""
    return element.linked <= MOSTLY_LINKS / 2 * element.chars and (
        element.tag not in CONTAINERS or element.points >= SIBLING_SHARE * best.points)


def extract(html: str | None) -> str:
    """The article of a page, its blocks joined by single spaces.

    Null, an empty page and one without running text give an empty text."""
    page = Page()
    page.feed(html or "")
    page.close()
    _bar_furniture(page)
    _score(page)
    best = max((e for e in page.elements if e.tag in CONTAINERS and not e.out), key=lambda e: e.points)
    while best.in_article and best.tag not in ARTICLE:
        best = best.parent
    for element in page.elements:
        around = element.parent
        if element is best:
            element.kept = True
        elif element.out or _is_menu(element):
            continue
        elif around is not None:
            element.kept = around.kept or (around is best.parent and best.tag not in ARTICLE and _reads_like(element, best))
    return " ".join(text for element, text, _ in page.blocks if element.kept and (
        element.tag in HEADINGS or element.tag != "header" and not element.in_header))


def main_text(html: Column) -> Column:
    """The main text of each page of an HTML column; never null."""
    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pages.map(extract)

    return of(html)
