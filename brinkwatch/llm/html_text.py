"""Extract the visible text of web pages, formatted as in a text-mode browser.

All visible content is kept, including navigation and footers. Block elements start on a new line, paragraphs are
separated by a blank line, lists get markers and indentation, and table cells are aligned. No shuffle is required.

The traversal uses an explicit stack and writes each line once, so it handles any nesting depth in time linear in the
page size.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Set
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.llm.batches import map_slices
from brinkwatch.llm.html_styles import StyleResolver
from brinkwatch.llm.html_tables import (
    COLUMN_GAP,
    PAGE_WIDTH,
    Cell,
    ColumnTracker,
    render_table,
)
from brinkwatch.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    Tree,
)
from brinkwatch.llm.tables import to_valid_utf8

# The largest spans that the HTML standard allows.
_MAX_COLSPAN = 1000
_MAX_ROWSPAN = 65534

# The parts of the default browser style sheet that affect plain text.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc metadata rp template video".split()
)
_LINE_BREAK_TAGS = BLOCKS | TABLE_PARTS | {"option"}
_BLANK_LINE_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_PREFORMATTED = frozenset(["listing", "pre", "textarea", "xmp"])
_INDENTS = {"blockquote": "  ", "dd": "  "}
_ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}
_INPUTS_WITHOUT_TEXT = frozenset(
    "checkbox color file hidden image password radio range".split()
)

# Roman numerals for the thousands, hundreds, tens and ones digits.
_ROMAN_DIGITS = (
    ("", "m", "mm", "mmm"),
    ("", "c", "cc", "ccc", "cd", "d", "dc", "dcc", "dccc", "cm"),
    ("", "x", "xx", "xxx", "xl", "l", "lx", "lxx", "lxxx", "xc"),
    ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix"),
)

_WHITE_SPACE = re.compile(r"[\t\n\f]| (?= )")
_SPACES = re.compile(r"[ \t\n\f]+")


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _to_letters(number: int) -> str:
    return (
        _to_letters((number - 1) // 26) + chr(ord("a") + (number - 1) % 26)
        if number
        else ""
    )


def _format_list_number(number: int, list_type: str) -> str:
    """Format a list item number according to its ``type`` attribute, falling back to decimal if unsupported."""
    text = str(number)
    if list_type in ("a", "A") and number > 0:
        text = _to_letters(number)
    elif list_type in ("i", "I") and 0 < number < 4000:
        text = "".join(
            numerals[int(digit)]
            for numerals, digit in zip(_ROMAN_DIGITS, f"{number:04}")
        )
    return text.upper() if list_type.isupper() else text


class _ListCounter:
    """Numbers the items of an ordered list."""

    def __init__(self, element: Element) -> None:
        start, self._step = (
            (len(_find_children(element, {"li"})), -1)
            if "reversed" in element.attributes
            else (1, 1)
        )
        self._next = _get_int_attribute(element, "start", start)
        self._kind = element.attributes.get("type", "1")

    def marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return (
            f"{_format_list_number(number, item.attributes.get('type', self._kind))}. "
        )


class _RenderContext(NamedTuple):
    """State inherited from the parent element. ``room`` is the page width left after the enclosing tables' columns."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbering: _ListCounter | None = None
    matched: Set[int] = frozenset()
    room: int = PAGE_WIDTH


class _TextWriter:
    """Accumulates output lines, collapsing whitespace and the blank lines between adjacent blocks."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._spaced = False
        # The left margin of each open box, and the pending markers of the innermost boxes that have no output yet.
        self._margins = [0]
        self._markers: list[str] = []

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            text = _SPACES.sub(" ", text) if _WHITE_SPACE.search(text) else text
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        self.add_lines(["".join(self._pieces).replace("\xa0", " ")])
        self._pieces = []

    def end_block(self, needs_blank_line: bool = False) -> None:
        if self._pieces:
            self.break_line()
        self._spaced |= needs_blank_line and not self._markers

    def add_lines(self, lines: Iterable[str]) -> None:
        for line in lines:
            if not (line := line.rstrip(" ")) and (self._markers or not self._lines):
                continue
            if self._spaced and self._lines and self._lines[-1]:
                self._lines.append("")
            # Cap the margin at the page width so the output does not grow quadratically with nesting depth.
            margin = " " * min(self._margins[-1 - len(self._markers)], PAGE_WIDTH)
            self._lines.append(margin + "".join(self._markers) + line if line else "")
            self._spaced, self._markers = False, []

    def open_box(self, marker: str) -> None:
        """Prefix the next line with ``marker`` and indent subsequent lines by its width."""
        self._margins.append(self._margins[-1] + len(marker))
        self._markers.append(marker)

    def close_box(self) -> None:
        self.end_block()
        self._margins.pop()
        if self._markers:
            self._markers.pop()
        else:
            self.finish()

    def finish(self) -> list[str]:
        self.end_block()
        self._spaced = False
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def _render_input(element: Element) -> str:
    """Return the visible text of an ``input`` element, padded with spaces."""
    attributes = element.attributes
    text = attributes.get("value") or attributes.get("placeholder")
    return (
        f" {text} "
        if text and attributes.get("type", "").lower() not in _INPUTS_WITHOUT_TEXT
        else ""
    )


def _find_children(parent: Element, tags: Set[str]) -> list[Element]:
    return [
        child
        for child in parent.children
        if isinstance(child, Element) and child.tag in tags
    ]


def _max_cells_per_row(table: Element) -> int:
    rows = (
        row
        for group in (table, *_find_children(table, ROW_GROUPS))
        for row in _find_children(group, {"tr"})
    )
    return max((len(_find_children(row, CELLS)) for row in rows), default=0)


# A rendering task: a generator that yields the subtasks that must finish before it resumes.
_Work = Iterator["_Work"]


def _run_trampoline(task: _Work) -> None:
    stack = [task]
    while stack:
        if (subtask := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(subtask)


class _Renderer:
    """Renders an element tree as text, skipping hidden content."""

    def __init__(self, style_sheets: Iterable[str]) -> None:
        self._styles = StyleResolver(style_sheets)

    def _enter(
        self, element: Element, context: _RenderContext
    ) -> tuple[str, _RenderContext]:
        """Return the element's ``display`` value and the context its children inherit."""
        tag, attributes = element.tag, element.attributes
        if self._styles:
            context = context._replace(
                matched=self._styles.enter(tag, attributes, context.matched)
            )
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            return "none", context
        style = {"white-space": "pre"} if tag in _PREFORMATTED else {}
        if context.matched or "style" in attributes:
            style |= self._styles.of(context.matched, attributes.get("style", ""))
        if "visibility" in style and style["visibility"] != "inherit":
            context = context._replace(
                visible=style["visibility"] not in ("collapse", "hidden")
            )
        if "white-space" in style:
            context = context._replace(
                preformatted=style["white-space"].startswith("pre")
            )
        return (
            style.get("display", "block" if tag in _LINE_BREAK_TAGS else "inline"),
            context,
        )

    def nodes(
        self,
        nodes: Iterable[Element | str],
        context: _RenderContext,
        writer: _TextWriter,
    ) -> _Work:
        for node in nodes:
            if isinstance(node, str):
                writer.write(node if context.visible else " ", context.preformatted)
                continue
            display, child_context = self._enter(node, context)
            if display == "none":
                pass
            elif node.tag == "br":
                writer.break_line()
            elif node.tag == "input":
                yield self.nodes([_render_input(node)], child_context, writer)
            elif display.startswith(("inline", "contents")):
                yield self.nodes(node.children, child_context, writer)
            else:
                needs_blank_line = node.tag in _BLANK_LINE_TAGS and not (
                    child_context.in_list and node.tag in LISTS
                )
                writer.end_block(needs_blank_line)
                yield self._block(node, child_context, writer)
                writer.end_block(needs_blank_line)
            self._styles.leave(child_context.matched)

    def _block(
        self, element: Element, context: _RenderContext, writer: _TextWriter
    ) -> _Work:
        tag, children = element.tag, element.children
        if tag == "table":
            return self._table(element, context, writer)
        if tag == "li" or tag in _INDENTS:
            marker = (
                context.numbering.marker(element)
                if tag == "li" and context.numbering
                else _INDENTS.get(tag, "* ")
            )
            return self._box(marker, element, context, writer)
        if tag in LISTS:
            context = context._replace(
                in_list=True, numbering=_ListCounter(element) if tag == "ol" else None
            )
        elif tag == "details" and "open" not in element.attributes:
            children = _find_children(element, {"summary"})[:1]
        return self.nodes(children, context, writer)

    def _box(
        self,
        marker: str,
        element: Element,
        context: _RenderContext,
        writer: _TextWriter,
    ) -> _Work:
        writer.end_block()
        writer.open_box(marker)
        yield self.nodes(element.children, context, writer)
        writer.close_box()

    def _parts(
        self,
        parent: Element,
        tags: Set[str],
        context: _RenderContext,
        writer: _TextWriter,
        visit: Callable[..., _Work],
    ) -> _Work:
        """Render the displayed children matching ``tags``, headers first and footers last, after all other children."""
        other_children = (
            child
            for child in parent.children
            if isinstance(child, str) or child.tag not in tags
        )
        yield self.nodes(other_children, context, writer)
        for part in sorted(
            _find_children(parent, tags),
            key=lambda child: _ROW_GROUP_ORDER.get(child.tag, 0),
        ):
            display, child_context = self._enter(part, context)
            if display != "none":
                yield visit(part, child_context)
            self._styles.leave(child_context.matched)

    def _table(
        self, table: Element, context: _RenderContext, writer: _TextWriter
    ) -> _Work:
        """Render a table with aligned columns.

        Single-column tables skip alignment. If the enclosing tables leave no width, each row's cells are written inline.
        """
        max_cells = _max_cells_per_row(table)
        column_tracker = ColumnTracker()
        rows: list[list[Cell]] = []

        def render_cell(element: Element, child_context: _RenderContext) -> _Work:
            if max_cells == 1:
                yield self._box("", element, child_context, writer)
            elif context.room <= 0:
                yield self.nodes([*element.children, " "], child_context, writer)
            else:
                span = min(
                    max(1, _get_int_attribute(element, "colspan", 1)), _MAX_COLSPAN
                )
                column = column_tracker.take(
                    span,
                    min(_get_int_attribute(element, "rowspan", 1), _MAX_ROWSPAN)
                    or None,
                )
                cell_writer = _TextWriter()
                remaining_width = context.room - (max_cells - 1) * (1 + COLUMN_GAP)
                yield self.nodes(
                    element.children,
                    child_context._replace(room=remaining_width),
                    cell_writer,
                )
                rows[-1].append(Cell(column, span, cell_writer.finish()))

        def render_row_or_group(
            element: Element, child_context: _RenderContext
        ) -> _Work:
            if element.tag == "tr":
                rows.append([])
                yield self._parts(element, CELLS, child_context, writer, render_cell)
                column_tracker.end_row()
                writer.end_block()
            else:
                column_tracker.clear()
                yield self._parts(
                    element, {"tr"}, child_context, writer, render_row_or_group
                )
                column_tracker.clear()

        yield self._parts(
            table, ROW_GROUPS | {"tr"}, context, writer, render_row_or_group
        )
        writer.end_block()
        writer.add_lines(render_table(rows) if any(rows) else ())


def render(source: str) -> tuple[str | None, str]:
    """Return a page's title (``None`` if missing) and its visible text."""
    tree, writer = Tree(source), _TextWriter()
    _run_trampoline(
        _Renderer(tree.style_sheets).nodes([tree.root], _RenderContext(), writer)
    )
    return tree.title, "\n".join(writer.finish())


def _render_pages(pages: pa.RecordBatch) -> dict:
    titles, texts = zip(*map(render, pages["html"].to_pylist()))
    return {"page_id": pages["page_id"], "title": titles, "text": texts}


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``title`` and the visible ``text`` extracted from each row's ``html``.

    Null or empty HTML yields a null title and empty text. Malformed HTML is parsed as a browser would parse it. Pages
    are never truncated, regardless of length or nesting depth. Among CSS rules of equal specificity, the last one wins.
    Duplicate rows are preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    html_df = pages.select(
        F.col("page_id").cast("bigint"), to_valid_utf8("html").alias("html")
    )
    return map_slices(
        html_df,
        _render_pages,
        {"page_id": "bigint", "title": "string", "text": "string"},
        "html",
    )
