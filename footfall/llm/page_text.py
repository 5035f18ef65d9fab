"""Visible text of web pages, laid out the way a page shows it.

The page's elements are opened and closed as a browser would, including end tags
that authors leave out, and every element is laid out when it closes: paragraphs
and headings are set off by empty lines, list items get their bullet or number
and an indent, table cells are padded into columns, and preformatted text keeps
its line breaks. Everything a page shows is kept; scripts, styles, the page head
and hidden elements are not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist defs desc metadata symbol".split())
IN_HEAD = frozenset("title meta link style script base template noscript".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside nav header footer main address form fieldset li dt dd figcaption details summary caption center hr".split()
)
# Blocks that only begin and end a line.
EDGED = BLOCKS - SPACED - {"li", "dd"}
# A start tag ends an open element of the second column, looked for up to an element of the third.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")
_BREAK = object()


@dataclass
class _Block:
    lines: list[str]
    spaced: bool


_EDGE = _Block([], False)


@dataclass
class _Element:
    """An open element. ``gone`` means not laid out at all; what is only ``unseen`` keeps its place and may hold visible elements."""

    tag: str
    gone: bool
    unseen: bool
    keeps_breaks: bool
    parts: list
    number: int = 1
    span: int = 1
    # Of a table: for each row its cells, each a list of lines.
    rows: list[list[list[str]]] = field(default_factory=list)
    in_row: bool = False


def _flow(parts: list, keeps_breaks: bool = False) -> list[str]:
    """Lines of a sequence of text pieces, line breaks and laid-out blocks."""
    lines: list[str] = []
    inline: list[str] = []
    gap = False

    def end_line(forced: bool = False) -> None:
        nonlocal gap
        text = "".join(inline)
        inline.clear()
        found = text.strip("\n").split("\n") if keeps_breaks and text.strip() else [_BLANKS.sub(" ", text).strip(" ")]
        if found != [""] or forced:
            if gap and lines:
                lines.append("")
            lines.extend(found)
            gap = False

    for part in parts:
        if isinstance(part, str):
            inline.append(part)
        elif part is _BREAK:
            end_line(forced=True)
        else:
            end_line()
            if part.lines:
                if (gap or part.spaced) and lines:
                    lines.append("")
                lines.extend(part.lines)
            gap = part.spaced or (gap and not part.lines)
    end_line()
    return lines


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    """Table rows whose cells start in the same columns; a row is as high as its highest cell."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *map(len, cell or [""]))
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            lines.append("  ".join((cell[k] if k < len(cell) else "").ljust(w) for cell, w in zip(row, widths)).rstrip())
    return lines


class _Page(HTMLParser):
    """Open elements, innermost last.

    An element that is no box of its own writes straight into the list of the one
    around it, so nothing is copied from level to level of a deeply nested page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, False, False, [])]
        self.tables: list[_Element] = []
        self.count: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close()
        if tag in ENDS:
            self._end(*ENDS[tag])
        elif tag in BLOCKS:
            self._end({"p"}, {"td", "th", "li", "div", "table", "button", "blockquote"})
        if tag in ("td", "th") and self.tables and not self.tables[-1].in_row:
            self.handle_starttag("tr", [])
        above = self.open[-1]
        if tag in VOID:
            if tag in ("br", "hr"):
                above.parts.append(_BREAK if tag == "br" else _Block([], True))
            return
        given = dict(attrs)
        style = given.get("style") or ""
        gone = above.gone or tag in UNSEEN or "hidden" in given or bool(_NOT_SHOWN.search(style))
        visibility = _VISIBILITY.findall(style)
        unseen = visibility[-1].lower() in ("hidden", "collapse") if visibility else above.unseen
        cell = tag in ("td", "th") and bool(self.tables)
        own = gone or cell or tag in SPACED or tag in ("li", "dd")
        if tag in EDGED and not gone:
            above.parts.append(_EDGE)
        new = _Element(tag, gone, unseen, above.keeps_breaks or tag == "pre", [] if own else above.parts)
        if tag == "ol" and re.fullmatch(r"\d{1,9}", given.get("start") or ""):
            new.number = int(given["start"])
        if cell and re.fullmatch(r"\d{1,3}", given.get("colspan") or ""):
            new.span = max(1, int(given["colspan"]))
        if tag == "table":
            self.tables.append(new)
        elif tag == "tr" and self.tables:
            self.tables[-1].in_row = True
            self.tables[-1].rows.append([])
        self.open.append(new)
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, {"table"} if tag in ("p", "li", "td", "th", "tr", "div", "span", "a", "b", "i") else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            # Text has no place in a head, so the page has begun.
            self._close()
        if not (self.open[-1].gone or self.open[-1].unseen):
            self.open[-1].parts.append(data)

    def _end(self, tags: set[str], limits: set[str]) -> None:
        """Close the innermost element of ``tags`` and all within it, unless one of ``limits`` comes first."""
        if not any(self.count[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self._close()
                return
            if self.open[depth].tag in limits:
                return

    def _close(self) -> None:
        """Lay the innermost element out and hand the result to the one around it."""
        done, above = self.open.pop(), self.open[-1]
        self.count[done.tag] -= 1
        if done.tag == "table":
            self.tables.pop()
        elif done.tag == "tr" and self.tables:
            self.tables[-1].in_row = False
        if done.gone:
            return
        if done.tag in ("td", "th"):
            if done.parts is not above.parts:
                self.tables[-1].rows[-1] += [_flow(done.parts), *[[]] * (done.span - 1)]
        elif done.tag == "table":
            above.parts.append(_Block(_flow(done.parts) + _aligned(done.rows), True))
        elif done.tag == "li":
            mark = "- "
            if above.tag == "ol":
                mark, above.number = f"{above.number}. ", above.number + 1
            if lines := _flow(done.parts) or [""] * (not done.unseen):
                above.parts.append(_Block([(mark if i == 0 else " " * len(mark) if line else "") + line for i, line in enumerate(lines)], False))
        elif done.tag in ("dd", "blockquote"):
            above.parts.append(_Block(["    " + line if line else "" for line in _flow(done.parts)], done.tag in SPACED))
        elif done.tag in EDGED:
            above.parts.append(_EDGE)
        elif done.tag in SPACED:
            inner_list = done.tag in ("ul", "ol") and self.count["li"] > 0
            above.parts.append(_Block(_flow(done.parts, done.keeps_breaks), not inner_list))
        elif done.tag == "option":
            above.parts.append(_BREAK)

    def lines(self) -> list[str]:
        while len(self.open) > 1:
            self._close()
        return _flow(self.open[0].parts)


def visible_text(html: str | None) -> str:
    """Laid-out text of one page; empty for a null or empty page."""
    page = _Page()
    page.feed(html or "")
    page.close()
    return "\n".join(page.lines())


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col`` and ``text``.

    A null page and one without visible text give an empty text. Repeated rows
    stay repeated; other columns are not looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(x.as_py()) for x in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], [id_col, "text"])

    return pages.select(id_col, html_col).mapInArrow(run, f"`{id_col}` {pages.schema[id_col].dataType.simpleString()}, text string")
