"""Extract the visible text of web pages, preserving the layout of blocks, lists and tables."""

import re
from collections.abc import Iterator
from itertools import count, repeat
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtide.llm.batches import map_slices, to_python_list
from viewtide.llm.html_styles import Styles
from viewtide.llm.html_tree import HEADING_TAGS, LIST_TAGS, Element, Page
from viewtide.llm.tables import coalesce_to_empty, read_corpus

# These limits only cap layout padding. Text is never truncated: a wider cell overflows its column.
MAX_INDENT = 80
MAX_COLUMN_WIDTH = 80
MAX_SPAN = 100
COLUMN_GAP = 2

# Block elements rendered with a blank line before and after.
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_SECTION_ORDER = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}
_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """``page_id, title, text`` for each row of ``pages`` (``page_id, html``; other columns are ignored).

    Null or empty HTML gives the empty text, and a page without a title a null one. Broken and cut-off markup
    gives what a browser would show, at any length and depth of nesting. Repeated rows and null ids each get a row,
    and an empty table gives none. Nothing is shuffled.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        pages = map(Page, to_python_list(batch["html"]))
        return [
            batch["page_id"],
            *map(list, zip(*((page.title, render(page)) for page in pages))),
        ]

    html_df = pages_df.select(col("page_id").cast("long"), coalesce_to_empty("html"))
    return map_slices(
        html_df, extract_batch, "page_id long, title string, text string", "html"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table and extract the title and visible text of each page."""
    return extract_text(read_corpus(spark, data_dir, "pages"))


def render(page: Page) -> str:
    """Render the visible content of ``page`` as plain text."""
    builder = _LineBuilder()
    layout = _Layout(Styles(page.style_sheets))
    # Traverse with an explicit stack of generators so that deep nesting cannot overflow the call stack.
    stack = [layout.visit(page.root, _Context(builder))]
    while stack:
        if (child := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child)
    return "\n".join(builder.lines())


class _LineBuilder:
    """Accumulates output lines. Line breaks, spaces and list markers are deferred until text follows them."""

    def __init__(self):
        self._lines: list[list[str]] = []
        self._breaks = 0
        self._space = False
        self._indent = 0
        self._markers = ""

    def separate(self, min_breaks: int) -> None:
        """Ensure at least ``min_breaks`` line breaks are pending, so that adjacent block margins collapse."""
        if not self._markers.strip():
            self._breaks = max(self._breaks, min_breaks)

    def break_line(self) -> None:
        """Add one pending line break."""
        self._breaks += 1

    def indent(self, marker: str) -> None:
        """Prefix the next line with ``marker`` and indent subsequent lines by its length."""
        self._indent += len(marker)
        self._markers = (self._markers + marker)[-MAX_INDENT:]

    def outdent(self, marker: str) -> None:
        """Undo ``indent``."""
        self._indent -= len(marker)
        self._markers = self._markers.removesuffix(marker)

    def write(self, text: str, white_space: str) -> None:
        """Append ``text`` according to the given CSS ``white-space`` value."""
        if white_space in ("pre", "pre-wrap", "pre-line", "break-spaces"):
            for line_index, line in enumerate(text.split("\n")):
                self._breaks += line_index > 0
                if white_space == "pre-line":
                    self.write(line, "normal")
                elif line:
                    self._append(line)
            return
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._append(stripped)
            self._space = text.endswith(" ")

    def lines(self) -> list[str]:
        """Return the output lines with trailing spaces removed."""
        return ["".join(parts).rstrip(" ") for parts in self._lines]

    def _append(self, text: str) -> None:
        if self._breaks or not self._lines:
            self._lines += [[] for _ in range(self._breaks - 1) if self._lines]
            self._lines.append([self._markers.rjust(min(self._indent, MAX_INDENT))])
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space, self._markers = 0, False, ""


class _Context(NamedTuple):
    """Inherited rendering state. ``numbers`` holds the innermost list's item counter, which yields None for bullets."""

    flow: _LineBuilder
    visibility: str = "visible"
    white_space: str = "normal"
    numbers: list[Iterator[int | None]] | None = None


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    right_aligned: bool


class _Layout:
    def __init__(self, styles: Styles):
        self._styles = styles

    def visit(self, element: Element, context: _Context) -> Iterator[Iterator]:
        """Render ``element`` into ``context.flow``, yielding a generator for each nested element to visit."""
        tag = element.tag
        style = self._styles.of(element)
        builder = context.flow
        display = style.get("display", "inline")
        if display == "none":
            return
        context = _inherit_context(context, style)
        if tag == "br":
            builder.break_line()
        is_block = not display.startswith(("inline", "contents"))
        n_breaks = is_block + (
            is_block
            and tag in _BLANK_LINE_TAGS
            and not (tag in LIST_TAGS and context.numbers)
        )
        marker = _get_block_prefix(element, context) if is_block else ""
        if tag in LIST_TAGS:
            context = context._replace(numbers=[_make_list_counter(element)])

        builder.separate(n_breaks)
        builder.indent(marker)
        if tag == "table":
            yield from self._table(element, context)
        else:
            for child in _get_visible_children(element):
                if isinstance(child, Element):
                    yield self.visit(child, context)
                else:
                    builder.write(
                        child if context.visibility == "visible" else " ",
                        context.white_space,
                    )
        builder.outdent(marker)
        builder.separate(n_breaks)

    def _table(self, table: Element, context: _Context) -> Iterator[Iterator]:
        """Render each cell separately, place it in the grid, and write the rows with their columns aligned."""
        rows: list[list[_Cell]] = []
        for section, section_ctx in sorted(
            self._parts(table, context), key=lambda part: _SECTION_ORDER[part[0].tag]
        ):
            if section.tag == "caption":
                yield self.visit(section, context)
                continue
            next_free_row: dict[int, int] = {}
            for row, row_ctx in self._parts(section, section_ctx):
                cells, column = [], 0
                for cell, _ in self._parts(row, row_ctx):
                    while next_free_row.get(column, 0) > len(rows):
                        column += 1
                    cell_builder = _LineBuilder()
                    yield self.visit(
                        cell, row_ctx._replace(flow=cell_builder, numbers=None)
                    )
                    colspan, rowspan = (
                        min(max(_parse_int_attribute(cell, name, 1), 1), MAX_SPAN)
                        for name in ("colspan", "rowspan")
                    )
                    cells.append(
                        _Cell(
                            column,
                            colspan,
                            cell_builder.lines(),
                            cell.attributes.get("align") == "right",
                        )
                    )
                    next_free_row.update(
                        dict.fromkeys(
                            range(column, column + colspan), len(rows) + rowspan
                        )
                    )
                    column += colspan
                rows.append(cells)
        context.flow.write("\n".join(_align_table_rows(rows)), "pre")

    def _parts(
        self, parent: Element, context: _Context
    ) -> list[tuple[Element, _Context]]:
        """Return the displayed children (always elements) of a table, row group or row, with their contexts."""
        styled = ((child, self._styles.of(child)) for child in parent.children)
        return [
            (child, _inherit_context(context, style))
            for child, style in styled
            if style.get("display") != "none"
        ]


def _inherit_context(context: _Context, style: dict[str, str]) -> _Context:
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visibility=style["visibility"])
    return (
        context._replace(white_space=style["white-space"])
        if "white-space" in style
        else context
    )


def _get_visible_children(element: Element) -> list[Element | str]:
    """Return the nodes to render. A closed ``details`` shows only its summary; a text or button ``input`` its value."""
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in element.children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    if element.tag == "input" and element.attributes.get("type", "text").lower() in (
        "button",
        "submit",
        "text",
    ):
        return [f" {element.attributes.get('value', '')} "]
    return element.children


def _make_list_counter(element: Element) -> Iterator[int | None]:
    if element.tag != "ol":
        return repeat(None)
    if "reversed" not in element.attributes:
        return count(_parse_int_attribute(element, "start", 1))
    n_items = sum(
        isinstance(child, Element) and child.tag == "li" for child in element.children
    )
    return count(_parse_int_attribute(element, "start", n_items), -1)


def _get_block_prefix(element: Element, context: _Context) -> str:
    """Return the prefix for a block's first line, whose length also sets the block's indent."""
    if element.tag != "li":
        return "  " if element.tag in ("blockquote", "dd") else ""
    item_number = next(context.numbers[0]) if context.numbers else None
    if item_number is not None and "value" in element.attributes:
        item_number = _parse_int_attribute(element, "value", item_number)
        context.numbers[0] = count(item_number + 1)
    return "- " if item_number is None else f"{item_number}. "


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _align_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the aligned lines of a table. Each column starts past the widest cell that ends before it."""
    cells_by_end_column: dict[int, list[_Cell]] = {}
    for cell in (cell for row in rows for cell in row if cell.lines):
        cells_by_end_column.setdefault(cell.column + cell.span, []).append(cell)
    column_offsets = [0]
    for column in range(1, max(cells_by_end_column, default=0) + 1):
        end_offsets = [
            column_offsets[cell.column]
            + min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            + COLUMN_GAP
            for cell in cells_by_end_column.get(column, ())
        ]
        column_offsets.append(max([column_offsets[-1], *end_offsets]))

    for row in rows:
        for line_index in range(max((len(cell.lines) for cell in row), default=0)):
            parts, line_width = [], 0
            for cell in (cell for cell in row if line_index < len(cell.lines)):
                width = _display_width(cell.lines[line_index])
                start = column_offsets[cell.column]
                if cell.right_aligned:
                    start = max(
                        start,
                        column_offsets[cell.column + cell.span] - COLUMN_GAP - width,
                    )
                padding = max(start - line_width, COLUMN_GAP if parts else 0)
                parts += [" " * padding, cell.lines[line_index]]
                line_width += padding + width
            yield "".join(parts)


def _display_width(line: str) -> int:
    """Return the width of ``line`` in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(char) else 2 if east_asian_width(char) in "WF" else 1
        for char in line
    )
