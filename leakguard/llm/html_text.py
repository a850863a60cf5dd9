"""Visible text of web pages, laid out as a browser would.

A page is read into a tree of elements: tags that authors leave out are
implied, elements that are not displayed are skipped, and what remains is
written as blocks, list items with their markers, and table rows whose cells
line up.  Work and memory are linear in the length of a page, however its tags nest.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"iframe", "noembed", "noframes", "noscript", "script", "style", "textarea", "title", "xmp"}
NOT_DISPLAYED = {
    "audio", "canvas", "datalist", "head", "iframe", "noembed", "noframes", "noscript", "object",
    "rp", "script", "style", "svg", "template", "title", "video",
}
# Blocks set apart by an empty line, and those that only begin a new one.
SPACED = {"blockquote", "dl", "fieldset", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre", "table", "ul"}
BLOCKS = SPACED | {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt",
    "figcaption", "footer", "form", "header", "hgroup", "legend", "li", "main", "menu", "nav", "option",
    "section", "summary", "tr",
}
# A start tag ends the open elements named first, up to an element named second.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **{part: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
}
TABLE_PARTS = {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}
INDENTED = {"ul", "ol", "menu", "blockquote", "dd"}
PARAGRAPH = ({"p"}, {"td", "th", "caption", "button", "table"})

TAG = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*+))")
ATTRIBUTE = re.compile(r"""[\s/]*+([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)))?+""")
SPAN = re.compile(r"\s*0*([0-9]{0,5})")
SPACES = re.compile(r"[ \t\n\r\f]+")
UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\s*(?:!important\s*)?(?:;|$)", re.I)
MOST_SPAN = 1000  # as browsers have it
MOST_INDENT = 40  # text nested deeper begins here, or white space could grow with the square of a page
WRAPS = 80  # a line longer than this runs over several in a cell
# A table's columns line up wherever they begin if its full grid is at most so many times its text, else up to MOST_ALIGNED.
MOST_PADDING = 8
MOST_ALIGNED = 400


def tokens(page: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """("text" | "start" | "end", text or tag name, attributes) in page order."""
    at = 0
    while found := TAG.search(page, at):
        if found.start() > at:
            yield "text", unescape(page[at : found.start()]), {}
        comment, other, slash, name = found.groups()
        if comment or other:
            mark = "-->" if comment else ">"
            end = page.find(mark, found.end())
            at = len(page) if end < 0 else end + len(mark)
            continue
        name, at, attributes = name.lower(), found.end(), {}
        while at < len(page) and page[at] != ">":
            if pair := ATTRIBUTE.match(page, at):
                attributes.setdefault(pair[1].lower(), unescape(pair[2] or pair[3] or pair[4] or ""))
            at = pair.end() if pair else at + 1
        at += 1
        yield ("end" if slash else "start"), name, attributes
        if name in RAW and not slash:  # everything up to its end tag is text
            close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            end = close.start() if close else len(page)
            yield "text", unescape(page[at:end]) if name in ("textarea", "title") else page[at:end], {}
            at = end
    if at < len(page):
        yield "text", unescape(page[at:]), {}


@dataclass
class Inset:
    """Two or more lines that stand within others: ``lead`` is before the first of them, ``indent`` spaces before the rest."""

    lead: str
    indent: int
    lines: list[str | Inset]


class Flow:
    """Lines of text that run from top to bottom: a page or a table cell."""

    def __init__(self) -> None:
        self.lines: list[str | Inset] = []
        self.line: list[str] = []
        self.indent, self.marker, self.apart = 0, "", False
        self.has_blocks = False

    def write(self, text: str, preserve: bool = False) -> None:
        if preserve:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self.line.append(first)
            for part in rest:
                self.end_line(keep_empty=True)
                self.line.append(part)
            return
        text = SPACES.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1:] == " "):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, keep_empty: bool = False) -> None:
        text, self.line = "".join(self.line).rstrip(" "), []
        if text or keep_empty:
            self.add(text)

    def add(self, content: str | list[str | Inset]) -> None:
        if self.apart and self.lines:
            self.lines.append("")
        indent = min(self.indent, MOST_INDENT)
        lead = self.marker.rjust(indent)
        self.lines.append((lead + content).rstrip(" ") if isinstance(content, str) else Inset(lead, indent, content))
        self.apart, self.marker = False, ""

    def block(self, spaced: bool) -> None:
        """End the current block; the next one is ``spaced`` from it by an empty line."""
        self.end_line()
        self.apart = self.apart or spaced
        self.has_blocks = True

    def content(self) -> str | list[str | Inset]:
        return self.lines[0] if len(self.lines) == 1 and isinstance(self.lines[0], str) else self.lines


def written(lines: list[str | Inset]) -> Iterator[str]:
    """The lines from top to bottom, those of insets in their place."""
    stack, lead = [(iter(lines), 0)], None
    while stack:
        inside, indent = stack[-1]
        item = next(inside, None)
        if item is None:
            stack.pop()
            continue
        before = " " * indent if lead is None else lead
        if isinstance(item, str):
            yield (before + item).rstrip(" ")
            lead = None
        else:
            lead = before + item.lead
            stack.append((iter(item.lines), min(indent + item.indent, MOST_INDENT)))


Row = list[tuple[int, Flow]]  # columns spanned by each cell, and the cell


def stands_side_by_side(row: Row) -> bool:
    """Cells of one line each do, and cells of short lines with only line breaks between them; others are read one by one."""
    several = [cell for _, cell in row if cell.lines and not isinstance(cell.content(), str)]
    if any(cell.has_blocks for cell in several):
        return False
    return not several or all(len(line) <= WRAPS for _, cell in row for line in cell.lines)


def table_lines(rows: list[Row]) -> list[str | Inset]:
    """Rows whose cells stand side by side are aligned by column; the cells of others follow one another."""
    aligned = [stands_side_by_side(row) for row in rows]
    widths: Counter[int] = Counter()
    height = text = 0
    for row in itertools.compress(rows, aligned):
        column = 0
        for span, cell in row:
            if span == 1 and cell.lines:
                widths[column] = max(widths[column], *map(len, cell.lines))
            text += sum(map(len, cell.lines))
            column += span
        height += max((len(cell.lines) for _, cell in row), default=0)
    starts, left = {}, 0
    for column in sorted(widths):
        starts[column] = left
        left += widths[column] + 2
    furthest = left if left * height <= MOST_PADDING * text else MOST_ALIGNED
    lines: list[str | Inset] = []
    for row, is_aligned in zip(rows, aligned, strict=True):
        if is_aligned:
            lines += aligned_lines(row, starts, furthest)
            continue
        for _, cell in row:
            if cell.lines:
                content = cell.content()
                lines.append(content if isinstance(content, str) else Inset("", 0, content))
    return lines


def aligned_lines(row: Row, starts: dict[int, int], furthest: int) -> list[str]:
    parts: list[list[str]] = []
    lengths: list[int] = []
    column = 0
    for span, cell in row:
        for k, line in enumerate(cell.lines):
            if k == len(parts):
                parts.append([])
                lengths.append(0)
            if line:
                pad = max(2 if lengths[k] else 0, min(starts.get(column, 0), furthest) - lengths[k])
                parts[k] += [" " * pad, line]
                lengths[k] += pad + len(line)
        column += span
    return ["".join(part) for part in parts]


@dataclass
class Element:
    tag: str
    hides: bool
    span: int = 1
    items: int | None = None  # the last item's number, in an ordered list


class Renderer:
    """The open elements of a page, from the root down, and the text they have produced so far."""

    def __init__(self) -> None:
        self.flows = [Flow()]
        self.tables: list[list[Row]] = []
        self.path: list[Element] = []
        self.open: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open in the path
        self.hidden = 0

    def nearest(self, tags: set[str]) -> int:
        """Depth of the innermost open element of ``tags``, -1 if there is none."""
        return max((self.open[tag][-1] for tag in tags if self.open[tag]), default=-1)

    def close(self, ended: set[str], scope: set[str]) -> None:
        """End the innermost open element of ``ended``, with all in it, unless one of ``scope`` is nearer."""
        depth = self.nearest(ended)
        if depth > self.nearest(scope):
            while len(self.path) > depth:
                self.pop()

    def text(self, text: str) -> None:
        if not self.hidden:
            self.flows[-1].write(text, preserve=bool(self.open["pre"] or self.open["textarea"]))

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCKS:
            self.close(*PARAGRAPH)
        if tag in ENDS:
            self.close(*ENDS[tag])
        if tag in TABLE_PARTS and not self.open["table"]:
            tag = "div"
        if tag in ("td", "th") and self.path[self.nearest({"tr", "table"})].tag == "table":
            self.start("tr", {})
        flow = self.flows[-1]
        if tag == "br" and not self.hidden:
            flow.end_line(keep_empty=True)
        if tag in VOID:
            return
        hides = tag in NOT_DISPLAYED or "hidden" in attributes or bool(UNSEEN.search(attributes.get("style", "")))
        element = Element(tag, hides)
        self.hidden += element.hides
        if tag in BLOCKS and not self.hidden:
            flow.block(self.is_spaced(tag))
        if tag in INDENTED:
            flow.indent += 2
        if tag == "ol":
            element.items = 0
        elif tag == "li" and not self.hidden:
            flow.marker = self.marker()
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            element.span = min(int(SPAN.match(attributes.get("colspan", ""))[1] or 1), MOST_SPAN)
            self.flows.append(Flow())
        self.open[tag].append(len(self.path))
        self.path.append(element)

    def is_spaced(self, tag: str) -> bool:
        return tag in SPACED and not (tag in ("ul", "ol") and self.open["li"])

    def marker(self) -> str:
        depth = self.nearest({"ul", "ol", "menu"})
        if depth < 0 or self.path[depth].items is None:
            return "- "
        self.path[depth].items += 1
        return f"{self.path[depth].items}. "

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", {})
        else:
            self.close({tag}, {"table"} if tag in TABLE_PARTS else set() if tag == "table" else {"td", "th", "table"})

    def pop(self) -> None:
        element = self.path.pop()
        tag = element.tag
        self.open[tag].pop()
        if tag in ("td", "th"):
            cell = self.flows.pop()
            cell.end_line()
            self.tables[-1][-1].append((element.span, cell))
        flow = self.flows[-1]
        if tag in BLOCKS and not self.hidden:
            flow.block(self.is_spaced(tag))
        if tag == "table":
            lines = table_lines(self.tables.pop())
            if lines:
                flow.add(lines[0] if len(lines) == 1 and isinstance(lines[0], str) else lines)
            flow.block(spaced=True)
        elif tag == "li":
            flow.marker = ""
        if tag in INDENTED:
            flow.indent -= 2
        self.hidden -= element.hides


def page_text(page: str) -> str:
    """The visible text of an HTML page."""
    renderer = Renderer()
    for kind, value, attributes in tokens(page):
        if kind == "text":
            renderer.text(value)
        elif kind == "start":
            renderer.start(value, attributes)
        else:
            renderer.end(value)
    while renderer.path:
        renderer.pop()
    renderer.flows[0].end_line()
    return "\n".join(written(renderer.flows[0].lines)).strip("\n")


@F.pandas_udf(T.StringType())
def visible_text(html: pd.Series) -> pd.Series:
    return html.map(page_text, na_action="ignore")


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    A null page has a null text; a page that shows nothing has an empty one.
    Rows are independent of each other, so repeated pages give repeated rows.
    """
    return pages.select("page_id", "url", visible_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
