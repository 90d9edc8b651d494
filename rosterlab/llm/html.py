"""Text of web pages, laid out as a reader would see it.

A small tree builder adds the tags that authors leave out and drops what is not
shown.  The renderer then writes every visible text once: blocks on lines of
their own, paragraphs apart by a blank line, list items with their marks and
depth, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())

#: Elements whose content is never shown as text.
HIDDEN = set("head title script style noscript template iframe object svg math audio video canvas datalist select textarea".split())

#: Elements that start and end on a line of their own.
BLOCK = set("""html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table caption thead tbody tfoot tr ul""".split())

#: Blocks that stand apart from their neighbours by a blank line.
APART = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())

#: Start tag -> open elements that it ends, and the elements beyond which it does not look.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
PARAGRAPH_END = (BLOCK - {"html", "body", "li", "dd", "dt", "tr", "thead", "tbody", "tfoot", "caption"}) | {"p"}

INVISIBLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)

#: Lists and quotes inside so many others are laid out as plain blocks, so that text doesn't grow with the square of its nesting.
DEEPEST = 40


@dataclass
class Node:
    tag: str
    attrs: dict[str, str | None] = field(default_factory=dict)
    children: list[Node | str] = field(default_factory=list)

    @property
    def shown(self) -> bool:
        return (self.tag not in HIDDEN and "hidden" not in self.attrs and not INVISIBLE.search(self.attrs.get("style") or "")
                and not (self.tag == "dialog" and "open" not in self.attrs))


class TreeBuilder(HTMLParser):
    """Builds the element tree; end tags that authors may leave out are implied."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.tags: Counter[str] = Counter()  # of the open elements, so that deep pages are not searched in vain

    def end_from(self, i: int) -> None:
        self.tags.subtract(node.tag for node in self.open[i:])
        del self.open[i:]

    def close_until(self, tags: set[str], limit: set[str]) -> None:
        """End the outermost open element among ``tags``, looking no further up than ``limit``."""
        if not any(self.tags[tag] for tag in tags):
            return
        cut = 0
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in limit:
                break
            if self.open[i].tag in tags:
                cut = i
        if cut:
            self.end_from(cut)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in IMPLIED_END:
            self.close_until(*IMPLIED_END[tag])
        elif tag in PARAGRAPH_END:
            self.close_until({"p"}, {"td", "th", "li", "dd", "table", "button"})
            self.close_until({"head"}, set())
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.end_from(i)
                return
            if self.open[i].tag == "table" and tag not in ("body", "html"):
                return

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...]>`` like a comment; the base class fails on unknown ones."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def finished(call: Generator):
    """Result of a generator that yields the calls it waits for; the stack is a list, so pages may nest to any depth."""
    stack, result = [call], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as end:
            stack.pop()
            result = end.value
    return result


def whole(text: str | None, otherwise: int) -> int:
    """The number that an attribute states; ``otherwise`` if it is missing, no number or absurdly long."""
    return int(text) if text and text.isdecimal() and len(text) < 10 else otherwise


def width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    return len(text) if text.isascii() else sum(2 if east_asian_width(c) in "WF" else 1 for c in text)


def beside(mark: str, lines: list[str]) -> list[str]:
    """``lines`` with ``mark`` before the first and the others indented under it."""
    return [(mark if i == 0 else " " * width(mark)) + line if line or i == 0 else "" for i, line in enumerate(lines)]


class Layout:
    """Lines of one block: running text is gathered until a block or a break ends it."""

    def __init__(self, pre: bool = False, depth: int = 0) -> None:
        self.depth = depth  # of lists and quotes around the block
        self.lines: list[str] = []
        self.text: list[str] = []
        self.above = self.below = False  # whether the first and the last block stand apart
        self.pre = pre

    def end_line(self) -> None:
        text = "".join(self.text)
        self.text.clear()
        lines = text.strip("\n").split("\n") if self.pre else [" ".join(text.split())]
        if text.strip():
            self.add(lines, False, False)

    def add(self, lines: list[str], above: bool, below: bool) -> None:
        """Append the lines of a block, after a blank line if it or the block before it stands apart."""
        if lines:
            if not self.lines:
                self.above = above
            elif above or self.below:
                self.lines.append("")
            self.lines += lines
            self.below = below

    def walk(self, node: Node) -> Generator:
        number = whole(node.attrs.get("start"), 1)
        for child in node.children:
            if isinstance(child, str):
                self.text.append(child)
            elif not child.shown:
                continue
            elif child.tag == "br":
                self.end_line()
            elif child.tag == "img":
                self.text.append(child.attrs.get("alt") or "")
            elif child.tag in BLOCK:
                self.end_line()
                indented = child.tag in ("li", "dd", "blockquote")
                inner = yield block(child, self.pre, self.depth + indented)
                lines = inner.lines
                if self.depth >= DEEPEST:
                    pass
                elif child.tag == "li" and lines:
                    lines = beside(f"{number}. " if node.tag == "ol" else "- ", lines)
                    number += 1
                elif child.tag in ("dd", "blockquote") or child.tag in ("ul", "ol") and node.tag in ("ul", "ol"):
                    lines = beside("  ", lines)
                apart = child.tag in APART and node.tag != "li"
                self.add(lines, apart or inner.above and child.tag != "li", apart or inner.below and child.tag != "li")
            else:
                yield self.walk(child)


def block(node: Node, pre: bool = False, depth: int = 0) -> Generator[Generator, Layout, Layout]:
    layout = Layout(pre or node.tag == "pre", depth)
    if node.tag == "table":
        layout.add((yield table_lines(node, depth)), True, True)
    else:
        yield layout.walk(node)
        layout.end_line()
    return layout


def table_lines(table: Node, depth: int) -> Generator:
    """Rows of a table with their cells in aligned columns; anything else inside comes first, as a caption does."""
    rows: list[list[tuple[list[str], int]]] = []
    rest = Node("caption")

    def gather(node: Node) -> Generator:
        for child in node.children:
            if isinstance(child, str):
                rest.children.append(child)
            elif child.shown and child.tag in ("thead", "tbody", "tfoot"):
                yield gather(child)
            elif child.shown and child.tag == "tr":
                cells = [c for c in child.children if isinstance(c, Node) and c.tag in ("td", "th") and c.shown]
                rest.children += [c for c in child.children if isinstance(c, str) or c.tag not in ("td", "th")]
                row = []
                for c in cells:
                    row.append(((yield block(c, depth=depth)).lines, min(max(whole(c.attrs.get("colspan"), 1), 1), 100)))
                rows.append(row)
            else:
                rest.children.append(child)

    yield gather(table)
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for lines, span in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), *map(width, lines or [""]))
            column += span
    out = (yield block(rest, depth=depth)).lines
    for row in rows:
        for i in range(max((len(lines) for lines, _ in row), default=0)):
            line, column, edge = "", 0, 0
            for lines, span in row:
                line += " " * max(edge - width(line), 2 if line else 0) + (lines[i] if i < len(lines) else "")
                edge += sum(widths.get(c, 0) + 2 for c in range(column, column + span))
                column += span
            out.append(line.rstrip())
    return out


def render(html: str | None) -> str | None:
    """The visible text of a page, or null for a null page."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(finished(block(builder.root)).lines)


@F.arrow_udf(StringType())
def visible_text(pages: pa.Array) -> pa.Array:
    """``render`` for a column of pages."""
    return pa.array([render(page.as_py()) for page in pages], pa.string())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", visible_text("html").alias("text"))
