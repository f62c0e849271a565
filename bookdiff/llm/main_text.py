"""The main text of web pages, by scoring the containers of their paragraphs.

Every paragraph passes points to the elements around it, for its length and its
commas; the nearest gets most. An element's points are discounted by the share of
its text that is links. The best element and those beside it that score well or
hold paragraphs with few links are kept, without what their markup names as menus,
notices, adverts, comments and the like. Forms go too, unless they hold most of the
page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

OPENING = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|!--|[!?/])")
# The rest of a tag. A ">" inside a quoted value does not end it; a quote opens a value only after "=".
ATTRIBUTES = re.compile(r"""((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""")
# Elements whose content is not markup; none of it is text of the page.
RAW = {"script", "style", "title", "textarea", "iframe"}
# Elements that hold no text of the page, up to their end if they have one.
SKIPPED = {"noscript", "template", "object"}
DRAWINGS = {"svg", "math"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BOILERPLATE = {"nav", "footer", "aside", "button", "select", "datalist", "dialog", "menu"}
# Elements that name the fields of a form.
CAPTIONS = {"label", "legend"}
# Elements that end a line of text where they start and end.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul",
}
PARAGRAPHS = {"p", "pre", "li", "dd", "dt", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "figcaption"}
MAIN = {"article", "main"}
# Words in class, id and role that name something other than the article.
UNWANTED = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "commentlist", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "recommended",
    "related", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
    "widget",
}
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|\Z)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
READERS = {"comment", "commentlist", "comments", "disqus", "respond"}
# How many elements around a paragraph get points.
REACH = 5


class _Page:
    """The elements of a page and the lines of text in them."""

    def __init__(self) -> None:
        self.tag, self.first, self.last = [""], [0], [0]
        self.parent = [-1]  # the next block around an element
        self.dropped = [False]
        self.open, self.blocks = [0], [0]
        self.names: Counter[str] = Counter()
        self.lines: list[tuple[int, str, int]] = []  # element, text, letters in links
        self.in_form: list[bool] = []  # for each line
        self.doubtful: list[tuple[int, bool]] = []  # elements with an unwanted name, and whether it is that of comments
        self.endless: set[str] = set()
        self.text: list[str] = []
        self.linked = 0

    def add(self, text: str) -> None:
        if not self.dropped[self.open[-1]]:
            self.text.append(text)
            if self.names["a"]:
                self.linked += len(text)

    def end_line(self) -> None:
        if self.text:
            text = "".join(self.text)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                self.lines.append((self.blocks[-1], text, min(self.linked, len(text))))
                self.in_form.append(self.names["form"] > 0)
            self.text, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            # A block ends an open drawing.
            while self.names["svg"] or self.names["math"]:
                self._pop()
            self.end_line()
            self._close_implied(tag)
        elif tag == "br":
            self.add(" ")
        if tag in VOID or attributes.endswith("/") and tag in DRAWINGS:
            return
        above = self.open[-1]
        self.tag.append(tag)
        self.parent.append(self.blocks[-1])
        self.first.append(len(self.lines))
        self.last.append(-1)
        names = self._unwanted_names(tag, attributes)
        self.dropped.append(self.dropped[above] or self._unwanted(tag, attributes) or bool(names) and tag not in BLOCKS)
        self.open.append(len(self.tag) - 1)
        if names and not self.dropped[-1]:
            self.doubtful.append((self.open[-1], bool(names & READERS)))
        if tag in BLOCKS:
            self.blocks.append(self.open[-1])
        self.names[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if self.names[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        node = self.open.pop()
        self.last[node] = len(self.lines)
        self.names[self.tag[node]] -= 1
        if self.blocks[-1] == node:
            self.blocks.pop()
        return self.tag[node]

    def _close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, and an item or cell the one before it."""
        ended = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
        closed = {"p"} | ended.get(tag, set())
        while self.tag[self.blocks[-1]] in closed:
            block = self.blocks[-1]
            while self.blocks[-1] == block:
                self._pop()

    def _unwanted(self, tag: str, attributes: str) -> bool:
        if tag in BOILERPLATE or tag in DRAWINGS or tag == "header" and not (self.names["article"] or self.names["main"]):
            return True
        if tag in CAPTIONS and self.names["form"]:
            return True
        return tag not in MAIN and tag not in ("html", "body") and bool(HIDDEN.search(attributes))

    def _unwanted_names(self, tag: str, attributes: str) -> set[str]:
        """What the element's class, id and role call it besides the article."""
        if not attributes or tag in MAIN or tag in ("html", "body"):
            return set()
        found = set()
        for groups in HINTS.findall(attributes):
            for name in "".join(groups).split():
                words = [w.lower() for w in NAME.findall(name)]
                for before, word in zip(["", *words], words):
                    # "with-sidebar" and the like describe what an element holds besides, "text-widget" any part of a page.
                    if word in UNWANTED and before not in ("with", "has", "no") and not (word == "widget" and before):
                        found.add(word)
        return found

    def finish(self) -> None:
        self.end_line()
        while len(self.open) > 1:
            self._pop()
        self.last[0] = len(self.lines)
        self._drop(self._doubtful_lines())
        # Forms go with all they hold, unless that is most of the text, as where one wraps the whole page.
        sizes = self._unlinked()
        if 2 * sum(size for size, form in zip(sizes, self.in_form) if form) < sum(sizes):
            self._drop(self.in_form)

    def _unlinked(self) -> list[int]:
        return [len(text) - linked for _, text, linked in self.lines]

    def _doubtful_lines(self) -> list[bool]:
        """Which lines lie in elements whose names tell them apart from the article.

        A name can mislead, so an element that holds most of the text left stays, or nearly
        all of it if a marked article lies elsewhere. That of comments does only if it
        holds the page's heading or nothing comes before it.
        """
        size = [0, *accumulate(self._unlinked())]
        headings = [self.first[n] for n, tag in enumerate(self.tag) if tag == "h1"]
        marked = [(self.first[n], self.last[n]) for n, tag in enumerate(self.tag) if tag in MAIN and size[self.last[n]] > size[self.first[n]]]
        dropped = [False] * len(self.lines)
        left = size[-1]
        # From small to large, so that the parts of an element are settled before it is.
        for node, readers in sorted(self.doubtful, key=lambda d: (size[self.last[d[0]]] - size[self.first[d[0]]], -d[0])):
            first, last = self.first[node], self.last[node]
            inside = sum(size[i + 1] - size[i] for i in range(first, last) if not dropped[i])
            before = any(size[i + 1] > size[i] and not dropped[i] for i in range(first))
            elsewhere = any(b <= first or a >= last for a, b in marked)
            if inside < (0.9 if elsewhere else 0.5) * left or readers and before and not any(first <= h < last for h in headings):
                dropped[first:last] = [True] * (last - first)
                left -= inside
        return dropped

    def _drop(self, lines: list[bool]) -> None:
        if any(lines):
            place = [0, *accumulate(not gone for gone in lines)]
            self.first, self.last = [place[i] for i in self.first], [place[i] for i in self.last]
            self.lines = [line for line, gone in zip(self.lines, lines) if not gone]
            self.in_form = [form for form, gone in zip(self.in_form, lines) if not gone]


def _read(page: str) -> _Page:
    read, at = _Page(), 0
    while m := OPENING.search(page, at):
        read.add(page[at : m.start()])
        if not (tag := (m[2] or "").lower()):
            end = page.find(*(("-->", m.end()) if m[0] == "<!--" else (">", m.end())))
            at = len(page) if end < 0 else end + (3 if m[0] == "<!--" else 1)
            continue
        if not (rest := ATTRIBUTES.match(page, m.end())):
            at = len(page)
            break
        attributes, at = rest[1], rest.end()
        if m[1]:
            read.end(tag)
        elif tag in RAW or tag in SKIPPED and tag not in read.endless:
            stop = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            if stop:
                at = stop.end()
            elif tag in RAW:
                at = len(page)
            else:
                read.endless.add(tag)  # it has no end, so it is not searched for again
        else:
            read.start(tag, attributes)
    read.add(page[at:])
    read.finish()
    return read


def extract_text(page: str) -> str:
    """The lines of the main text, joined by an empty line."""
    read = _read(page)
    if not read.lines:
        return ""
    points: Counter[int] = Counter()
    size: Counter[int] = Counter()
    links: Counter[int] = Counter()
    for own, text, linked in read.lines:
        node = read.parent[own] if read.tag[own] in PARAGRAPHS and own else own
        worth = 1 + text.count(",") + len(text) / 100
        for distance in range(REACH):
            if node < 0:
                break
            points[node] += worth / (distance + 1)
            size[node] += len(text)
            links[node] += linked
            node = read.parent[node]
    score = {n: p * (1 - links[n] / size[n]) for n, p in points.items()}
    # A mark counts where it holds most of the page's text: teasers of other pages are marked, too.
    unlinked = [0, *accumulate(len(text) - linked for _, text, linked in read.lines)]
    most = unlinked[-1] // 2 + 1 if unlinked[-1] else 0
    whole = [n for n in score if read.tag[n] in MAIN and unlinked[read.last[n]] - unlinked[read.first[n]] >= most]
    best = max(whole or score, key=lambda n: (score[n], -n))
    # The marked element around each one, itself included.
    story = [-1]
    for node, parent in enumerate(read.parent[1:], 1):
        story.append(node if read.tag[node] in MAIN else story[parent])
    if story[best] in score:
        best = story[best]
    marked = read.tag[best] in MAIN
    # An element around nothing else stands for the best one, so that what lies beside it is seen.
    while not marked and (above := read.parent[best]) > 0 and above in score and read.tag[above] not in ("body", "html"):
        if (read.first[above], read.last[above]) != (read.first[best], read.last[best]):
            break
        best = above
    kept = [best]
    for node, parent in enumerate(read.parent):
        if parent == read.parent[best] and node not in (0, best) and read.tag[node] in BLOCKS:
            good = node in score and (not marked or read.tag[node] in MAIN) and score[node] >= 0.2 * score[best]
            if not good and not marked:
                # Paragraphs of the same story belong to it however short they are, unless they are mostly links.
                own = read.lines[read.first[node] : read.last[node]]
                real = any(read.tag[n] in PARAGRAPHS and story[n] == story[best] for n, _, _ in own)
                good = (real or read.tag[node] in PARAGRAPHS) and sum(n for _, _, n in own) <= 0.25 * sum(len(t) for _, t, _ in own)
            if good:
                kept.append(node)
    # A layout in rows: other rows may go on with the story in the same kind of column.
    row = read.parent[best]
    if not marked and row > 0 and read.tag[row] not in ("body", "html"):
        rows = {n for n, parent in enumerate(read.parent) if parent == read.parent[row] and n != row and read.tag[n] == read.tag[row]}
        kept += [n for n in score if read.parent[n] in rows and read.tag[n] == read.tag[best] and score[n] >= 0.2 * score[best]]
    lines = sorted({i for n in kept for i in range(read.first[n], read.last[n])})
    return "\n\n".join(read.lines[i][1] for i in lines)


def main_text(page: Column | str) -> Column:
    """The main text of each whole HTML page; empty for null, empty and text-free pages.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by an empty line.
    """

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([extract_text(p.as_py() or "") for p in pages], pa.string())

    return of(page)
