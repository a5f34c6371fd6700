"""Visible text of web pages, laid out as a browser would."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, functions as F

# Elements whose content is never shown.
UNSEEN = {"audio", "canvas", "datalist", "head", "iframe", "noscript", "object", "script", "style", "svg", "template", "title", "video"}
# Elements that can stand in a head; all others, and text, end it.
IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# Elements without content or end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Blocks by the number of blank lines that set them off.
BLOCKS = dict.fromkeys("address article aside body center dd details dialog div dt fieldset figcaption footer form header html legend li main nav optgroup option search section summary tr".split(), 0) | \
    dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 1)
# Parts of a table that end at the next cell, row or group of rows.
CELLS = {"caption", "colgroup", "td", "th"}
ROWS = CELLS | {"tr"}
GROUPS = ROWS | {"thead", "tbody", "tfoot"}
# A start tag ends these open elements, as far up as one of the others.
IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "option": ({"option"}, {"select"}), "tr": (ROWS, {"table"})} | \
    dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})) | dict.fromkeys(("td", "th"), (CELLS, {"tr", "table"})) | \
    dict.fromkeys(("thead", "tbody", "tfoot"), (GROUPS, {"table"}))
# Elements of a drawing whose content is shown, and those that only define shapes for later use.
LABELS = {"text", "foreignobject"}
DEFINITIONS = {"clippath", "defs", "marker", "mask", "pattern", "symbol"}
UNSHOWN_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.I)
# A tag or comment begins here.
MARKUP = re.compile("<[a-zA-Z/!?]")
MAX_COLUMNS = 1000  # that a cell can span
# White space that collapses into one space; single spaces are left alone.
SPACE = re.compile(r"(?:[\t\n\r\f]| (?=[ \t\n\r\f]))[ \t\n\r\f]*")


class Flow:
    """Lines of text in one column: a page or a table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.spaced = True  # white space at the start of a line is not shown
        self.blank = 0

    def words(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        if self.spaced:
            text = text.removeprefix(" ")
        if text:
            self.show(text)
            self.spaced = text.endswith(" ")

    def show(self, text: str) -> None:
        self.set_off()
        self.line.append(text)
        self.spaced = False

    def set_off(self) -> None:
        """Put the blank lines that are due before what comes next."""
        if self.lines:
            self.lines += [""] * self.blank
        self.blank = 0

    def end_line(self, always: bool = False) -> None:
        if self.line or always:
            self.lines.append("".join(self.line).rstrip(" "))
        self.line, self.spaced = [], True

    def block(self, blank: int) -> None:
        self.end_line()
        self.blank = max(self.blank, blank)

    def text(self) -> list[str]:
        self.end_line()
        return self.lines


class Cell(NamedTuple):
    """A table cell, with the columns and rows it covers; no rows mean all that are left."""

    flow: Flow
    columns: int
    rows: int


def span(value: str | None) -> int:
    return int(value) if value and re.fullmatch("[0-9]{1,5}", value) else 1


class Page(HTMLParser):
    """Builds the tree of open elements and lays out text as it comes."""

    def __init__(self) -> None:
        super().__init__()
        self.open: list[tuple[str, int]] = []  # name, and by how much it adds to hidden
        self.count: Counter[str] = Counter()  # of open elements by name
        self.hidden = 0
        self.veiled = [0]  # by how much hidden counts invisible elements, around each open one
        self.flows = [Flow()]
        self.tables: list[list[list[Cell]]] = []
        self.lists: list[int | None] = []  # the next number, or None for bullets

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        ends, within = IMPLIED_ENDS.get(tag, (set(), set()))
        if tag in BLOCKS and tag != "tr":
            ends, within = ends | {"p"}, within | {"td", "th", "button"}
        for name, _ in reversed(self.open) if any(self.count[name] for name in ends) else ():
            if name in within:
                break
            if name in ends:
                self.handle_endtag(name)
                if not any(self.count[name] for name in ends):
                    break
        values = dict(attrs)
        style = values.get("style") or ""
        hides = (tag in UNSEEN) + ("hidden" in values or bool(UNSHOWN_STYLE.search(style)))
        if tag == "svg" or self.count["svg"]:
            hides = self.hides_in_drawing(tag, values, hides)
            style = f"visibility:{values.get('visibility', '')};{style}"
        veiled = self.veiled[-1]
        if seen := VISIBILITY.findall(style):  # unlike other ways to hide, one that an inner element can undo
            veiled = int(seen[-1].lower() != "visible")
            hides += veiled - self.veiled[-1]
        if tag not in EMPTY:
            self.open.append((tag, hides))
            self.veiled.append(veiled)
            self.count[tag] += 1
            self.hidden += hides
        if self.hidden or hides > 0:
            return
        flow = self.flows[-1]
        if hides < 0:
            flow.words(" ")
        if tag == "br":
            flow.end_line(always=True)
        elif tag == "img":
            flow.words(values.get("alt") or "")
        elif tag == "table":
            flow.block(1)
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(Flow())
            self.tables[-1][-1].append(Cell(self.flows[-1], min(span(values.get("colspan")) or 1, MAX_COLUMNS), span(values.get("rowspan"))))
        elif tag in BLOCKS:
            nested = tag in ("ul", "ol", "menu") and self.lists
            flow.block(0 if nested else BLOCKS[tag])
            if tag in ("ul", "ol", "menu"):
                start = values.get("start") or "1"
                self.lists.append((int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1) if tag == "ol" else None)
            elif tag == "li":
                self.mark_item(flow)

    def hides_in_drawing(self, tag: str, values: dict[str, str | None], hides: int) -> int:
        """One more if the drawing hides the element, one less if it is a label, or a drawing within another."""
        hides += tag in DEFINITIONS or bool(UNSHOWN_STYLE.search(f"display:{values.get('display', '')}"))
        if self.count["svg"] and (tag == "svg" or tag in LABELS):
            hides -= next(name for name, _ in reversed(self.open) if name == "svg" or name in LABELS) == "svg"
        return hides

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def mark_item(self, flow: Flow) -> None:
        number = self.lists[-1] if self.lists else None
        if number is not None:
            self.lists[-1] = number + 1
        flow.words("\N{NO-BREAK SPACE}" * 2 * (len(self.lists) - 1) + ("- " if number is None else f"{number}. "))

    def handle_endtag(self, tag: str) -> None:
        if not self.count[tag]:
            if tag == "p":
                self.flows[-1].block(1)
            return
        while True:
            name, hid = self.open.pop()
            self.veiled.pop()
            self.count[name] -= 1
            seen = not self.hidden
            if seen and hid < 0:
                self.flows[-1].words(" ")
            self.hidden -= hid
            if seen:
                self.leave(name)
            if name == tag:
                return

    def end(self) -> None:
        """Read what is left and close all open elements."""
        self.close()
        while self.open:
            self.handle_endtag(self.open[-1][0])

    def leave(self, tag: str) -> None:
        if tag in ("td", "th") and len(self.flows) > 1:
            self.flows.pop()
        elif tag == "table" and self.tables:
            if lines := aligned(self.tables.pop()):
                self.flows[-1].end_line()
                self.flows[-1].set_off()
                self.flows[-1].lines += lines
            self.flows[-1].block(1)
        elif tag in BLOCKS:
            if tag in ("ul", "ol", "menu") and self.lists:
                self.lists.pop()
            self.flows[-1].block(0 if self.lists else BLOCKS[tag])

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self.end_head()
        if self.hidden:
            return
        if self.count["pre"] or self.count["textarea"]:
            first, *others = data.split("\n")
            self.keep(first)
            for line in others:
                self.flows[-1].end_line(always=True)
                self.keep(line)
        else:
            self.flows[-1].words(data)

    def keep(self, text: str) -> None:
        if text:
            self.flows[-1].show(text)


def aligned(rows: list[list[Cell]]) -> list[str]:
    """The lines of a table, its columns padded to the width of their longest line."""
    placed: list[list[tuple[int, int, list[str]]]] = []  # per row: first and last column of each cell, and its lines
    covered: dict[int, int] = {}  # rows that a cell above still covers, by column
    for row in filter(None, rows):
        column, cells, below = 0, [], {c: n - 1 for c, n in covered.items() if n > 1}
        for cell in row:
            while column in covered:
                column += 1
            last = column + cell.columns - 1
            cells.append((column, last, cell.flow.text()))
            if cell.rows != 1:
                below.update(dict.fromkeys(range(column, last + 1), cell.rows - 1 if cell.rows else len(rows)))
            column = last + 1
        placed.append(cells)
        covered = below
    widths: Counter[int] = Counter()
    for wide in (False, True):  # a cell over several columns only widens its last
        for first, last, text in (cell for cells in placed for cell in cells if (cell[1] > cell[0]) == wide):
            before = sum(widths[c] + 2 for c in range(first, last))
            widths[last] = max([widths[last], *(len(line) - before for line in text)])
    starts = [0]
    for column in range(max((cells[-1][1] for cells in placed), default=0)):
        starts.append(starts[-1] + widths[column] + 2)
    lines = []
    for cells in placed:
        for i in range(max(len(text) for _, _, text in cells)):
            line = ""
            for first, _, text in cells:
                if i < len(text):
                    line = line.ljust(starts[first]) + text[i]
            lines.append(line.rstrip(" "))
    return lines


def page_text(html: str | None) -> str:
    """All text that a page shows, one line per line of the layout."""
    html = html or ""
    # A tag that the page ends in is not shown, nor is anything after it.
    unfinished = MARKUP.search(html, html.rfind(">") + 1)
    page = Page()
    page.feed(html[:unfinished.start()] if unfinished else html)
    page.end()
    return "\n".join(page.flows[0].text()).replace("\N{NO-BREAK SPACE}", " ").strip("\n")


def visible_text(html: Column) -> Column:
    """The visible text of each page of a column.

    Blocks start new lines, with a blank one about paragraphs, headings, lists and
    tables; list items carry bullets or numbers, and table cells stand in columns,
    also where others span rows or columns. Scripts, styles, the head and elements hidden
    by attribute or inline style don't show; of inline drawings, the labels do. Missing
    end tags are implied as in browsers. Null and empty pages give an empty text; text
    without any markup comes back with its spaces collapsed.
    """
    @F.pandas_udf("string")
    def render(pages: pd.Series) -> pd.Series:
        return pages.map(page_text)

    return render(html)
