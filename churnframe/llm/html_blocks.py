"""Cutting a web page into text blocks with their tag paths."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements whose text is never shown as text of the page.
SILENT = {"head", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
} | (SILENT - {"head"})
# Elements that end an open one of the same kind, and how far that reaches.
REPEATS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
SPACE = re.compile(r"\s+")


# Words in element, class, id and role names that mark parts around the article, and the article itself.
AROUND = {
    "nav", "navigation", "menu", "breadcrumb", "breadcrumbs", "footer", "contentinfo", "header", "banner", "masthead", "aside", "sidebar", "complementary",
    "widget", "related", "ad", "ads", "advert", "advertisement", "promo", "sponsored", "cookie", "cookies", "consent", "notice", "alert", "popup", "modal",
    "form", "search", "login", "subscribe", "newsletter", "comment", "comments", "comment-list", "replies", "disqus", "share", "social",
}
CENTRE = {"article", "main", "content", "post", "entry", "entry-content", "post-content", "article-body", "story", "text"}
# Outer elements that a block remembers, from the top and from the inside.
TOP, INNER = 4, 8


@dataclass
class Block:
    """Text between two block-level tags.

    ``path`` names its outer elements from the top, without the middle of very deep ones;
    ``linked`` counts its characters in links; ``named`` is 1 where names mark it as part of
    the article, 0 as part of what stands around, None where they tell nothing.
    """

    path: tuple[str, ...]
    text: str
    linked: int
    named: int | None = None


class _Cutter(HTMLParser):
    """Holds the open elements, and for each kind where it is open, so no tag has to search for its partner."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int | None]] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.outer: list[str] = []
        self.silent = self.links = self.linked = 0
        self.held: list[str] = []
        self.blocks: list[Block] = []

    def parse_marked_section(self, i, report=1):
        """Outside of XML, a section in square brackets is a comment up to the next ``>``, whatever its name."""
        return self.parse_bogus_comment(i, 0)

    def flush(self) -> None:
        if self.held:
            text = SPACE.sub(" ", "".join(self.held)).strip()
            if text:
                path = self.outer if len(self.outer) <= TOP + INNER else self.outer[:TOP] + self.outer[-INNER:]
                self.blocks.append(Block(tuple(path), text, min(self.linked, len(text)), self.open[-1][1] if self.open else None))
            self.held, self.linked = [], 0

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, _ = self.open.pop()
            self.places[tag].pop()
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            if tag not in INLINE:
                self.outer.pop()

    def nearest(self, tag: str, stop: set[str] = frozenset()) -> int:
        """Where the innermost open ``tag`` is, or -1 if there is none inside the elements that ``stop`` the search."""
        at = self.places[tag][-1] if self.places[tag] else -1
        return -1 if any(self.places[s] and self.places[s][-1] > at for s in stop) else at

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
            if tag == "body" and self.silent:
                self.close_to(max(0, self.nearest("head")))
            # An open paragraph ends at the next block.
            at = self.nearest(tag, REPEATS[tag]) if tag in REPEATS else self.nearest("p", {"div", "td", "li", "article", "section", "body"})
            if at >= 0:
                self.close_to(at)
        elif tag == "br":
            self.held.append(" ")
        if tag not in VOID:
            given = dict(attrs)
            words = [tag, *(given.get("class") or "").lower().split(), *(given.get("id") or "").lower().split(), *(given.get("role") or "").lower().split()]
            named = self.open[-1][1] if self.open else None
            if tag not in INLINE:
                named = 0 if AROUND.intersection(words) else 1 if CENTRE.intersection(words) else named
                self.outer.append(" ".join(words))
            self.places[tag].append(len(self.open))
            self.open.append((tag, named))
            self.silent += tag in SILENT
            self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        at = self.nearest(tag)
        if at >= 0:
            self.close_to(at)

    def handle_data(self, data):
        if not self.silent:
            self.held.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order: character references decoded, white space runs as one space, ends trimmed."""
    cutter = _Cutter()
    cutter.feed(html)
    cutter.close()
    cutter.flush()
    return cutter.blocks
