"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block of text. Lines of menus, forms, notices and the
like count as empty. The text lengths of `WINDOW` consecutive lines are summed at every line:
the sums surge where a part of the article begins and dive to zero where it ends. All stretches
between a surge and its dive are the article, since adverts and the like can split it.

An article or main element is a hint: text outside it counts less and must be much longer than all
text in such elements, links inside it count as text, and a short stretch stays with a surge in
the same element.

Forms are no article text, unless one wraps the page: it holds parts of the page's structure, or
all text there is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
#: A sum of so many characters is a surge; on pages with little text, so large a share of the highest sum.
SURGE, SHARE = 80, 0.2
#: How many characters outside an article element count as one inside it.
OUTSIDE = 4
#: How many times as long as all text in article elements a stretch outside must be.
LONGER = 8
#: Elements that never hold article text.
SKIPPED = frozenset("""head title script style noscript template nav header footer aside button select option textarea label
    menu dialog iframe object embed svg canvas audio video map""".split())
#: Elements that go on with the line they stand in.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rb rp rt s samp small span
    strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words of class names, ids and roles that mark an element as something else than the article.
MARKS = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog disqus footer gdpr header login menu modal nav navbar navigation newsletter notice notices
    pager pagination popup promo related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
#: Words that take such a mark back, as in "no-sidebar" or "article-header".
CONTENT = frozenset("article body content entry has main no post story text with without".split())
ROOTS = frozenset(["article", "main"])
#: Elements that a form holds only if it wraps the page.
STRUCTURE = ROOTS | {"nav", "footer"}


def _is_marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            for name in value.lower().split():
                words = set(re.split(r"[^a-z]+", re.sub(r"\d+", "", name)))
                if words & MARKS and not words & CONTENT:
                    return True
        elif key == "hidden" or key == "aria-hidden" and value == "true":
            return True
    return False


class _Lines(HTMLParser):
    """Collects (text, length without links, number of its article element or 0) for each line; gaps are None."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int] | None] = []
        self.open: list[tuple[str, bool]] = []  # elements and whether they begin a skipped part
        self.skipping = self.links = self.articles = self.element = 0
        self.forms: list[tuple[int, int]] = []  # for each open form: elements around it, first line
        self.formed: list[tuple[str, int, int] | None] = []  # lines of closed forms
        self.parts: list[str] = []
        self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, max(0, len(text) - self.linked), self.element if self.articles else 0))
        self.parts, self.linked = [], 0

    def gap(self) -> None:
        self.end_line()
        self.lines.append(None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            while self.open:
                self.close_element()
        if tag not in INLINE:
            self.end_line()
            if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
                self.close_element()
        if tag in VOID:
            return
        skipped = tag in SKIPPED or tag not in ("html", "body") and _is_marked(tag, attrs)
        if (skipped or tag == "form") and not self.skipping:
            self.gap()
            if not skipped:
                self.forms.append((len(self.open), len(self.lines)))
        if tag in STRUCTURE:
            self.forms.clear()
        self.open.append((tag, skipped))
        self.skipping += skipped
        self.links += tag == "a"
        if tag in ROOTS and not self.skipping:
            if not self.articles:
                self.lines += [None] * WINDOW
                self.element += 1
            self.articles += 1

    def close_element(self) -> None:
        tag, skipped = self.open.pop()
        if self.forms and self.forms[-1][0] == len(self.open):
            self.end_line()
            first = self.forms.pop()[1]
            self.formed += self.lines[first:]
            del self.lines[first:]
        if tag in ROOTS and not self.skipping:
            self.end_line()
            self.articles -= 1
            if not self.articles:
                self.lines += [None] * WINDOW
        self.skipping -= skipped
        self.links -= tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if any(name == tag for name, _ in self.open):
            while self.open[-1][0] != tag:
                self.close_element()
            self.close_element()

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    while parser.open:
        parser.close_element()
    lines = parser.lines
    if not any(lines) and sum(line[1] for line in parser.formed if line) >= SURGE:
        lines = parser.formed
    lengths = np.array([(len(line[0]) if line[2] else line[1]) if line else 0 for line in lines], np.int64)
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return ""
    elements = np.array([line[2] if line else 0 for line in lines])
    weights = np.where(elements > 0, OUTSIDE, 1) if elements.any() else OUTSIDE
    sums = np.convolve(lengths * weights, np.ones(WINDOW, np.int64))[WINDOW - 1:]  # of a line and those after it
    edges = np.diff(np.concatenate([[0], sums > 0, [0]]).astype(np.int8))
    starts, dives = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sizes, first = np.add.reduceat(lengths, starts), filled[np.searchsorted(filled, starts)]
    element = elements[first]
    surges = np.maximum.reduceat(sums, starts) >= min(SURGE * OUTSIDE, SHARE * sums.max())
    surges &= (element > 0) | (sizes > LONGER * sizes[element > 0].sum())
    out: list[tuple[str, int, int] | None] = []
    last = None
    for k in np.flatnonzero(surges | (element > 0) & np.isin(element, element[surges])):
        if last is not None and element[last] == element[k]:
            between = [line for line in lines[dives[last]:first[k]] if line]
            # A few links or words between two parts belong to them; a longer list is a menu.
            if sum(len(line[0]) for line in between) < min(sizes[last], sizes[k]):
                out += between
        out += lines[first[k]:dives[k]]
        last = k
    return " ".join(line[0] for line in out if line)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All columns of `pages` but `html_col`, with the main text in `text_col`, which replaces a
    column of that name. Null and empty pages, and pages without text, give an empty text."""
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], texts], names=[*kept, text_col])
    schema = pages.select(*kept, F.lit("").alias(text_col)).schema
    return pages.select(*kept, html_col).mapInArrow(run, schema)
