"""Render table cells as aligned columns of fixed-width text.

As in a browser, a table that is wider than the page has its widest columns narrowed and their text wrapped. If its
unbreakable words still do not fit, the table overflows the page.
"""

import math
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

PAGE_WIDTH = 200
COLUMN_GAP = 2

# Columns that would start beyond this width wrap below the others, still aligned. Otherwise one very wide cell would
# pad every row with its width in spaces.
_ROW_WRAP_WIDTH = 5 * PAGE_WIDTH


class Cell(NamedTuple):
    """The text lines of a cell that starts at ``column`` and covers ``span`` columns."""

    column: int
    span: int
    lines: list[str]


class ColumnTracker:
    """Assigns each cell to a column, skipping columns still occupied by rowspans from earlier rows."""

    def __init__(self) -> None:
        self._row = self._column = 0
        self._covered_until: dict[int, float] = {}
        # Maps an occupied column to the known end of its occupied range and the row at which that entry expires.
        self._shortcuts: dict[int, tuple[int, float]] = {}

    def take(self, colspan: int, rowspan: int | None) -> int:
        """Place a cell and return its column. Without a ``rowspan``, it extends to the end of its row group."""
        column, expiry_row = self._shortcuts.get(self._column, (0, 0))
        if expiry_row <= self._row:
            column, expiry_row = self._column, math.inf
        while (covered_until := self._covered_until.get(column, 0)) > self._row:
            column = column + 1
            expiry_row = min(expiry_row, covered_until)
            self._shortcuts[self._column] = column, expiry_row
        self._column = column + colspan
        if rowspan != 1:
            self._covered_until |= dict.fromkeys(
                range(column, self._column), self._row + (rowspan or math.inf)
            )
        return column

    def end_row(self) -> None:
        """Advance to the start of the next row."""
        self._row, self._column = self._row + 1, 0

    def clear(self) -> None:
        """Clear all active rowspans, as at the end of a row group."""
        self._covered_until, self._shortcuts = {}, {}


def _display_width(line: str) -> int:
    """Return the number of columns that a line occupies in a fixed-width font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _split_for_wrapping(line: str) -> tuple[str, list[str]]:
    """Split a line into its indent and words. Text with repeated spaces, as from a nested table, is a single word."""
    text = line.lstrip(" ")
    return line[: len(line) - len(text)], [text] if "  " in text else text.split(" ")


def _wrap_line(line: str, max_width: int) -> Iterator[str]:
    indent, words = _split_for_wrapping(line)
    line_words, line_width = [], len(indent)
    for word in words:
        if line_words and line_width + _display_width(word) > max_width:
            yield indent + " ".join(line_words)
            line_words, line_width = [], len(indent)
        line_words.append(word)
        line_width += _display_width(word) + 1
    yield indent + " ".join(line_words)


def _wrap_cell(cell: Cell, max_width: int) -> Cell:
    return cell._replace(
        lines=[part for line in cell.lines for part in _wrap_line(line, max_width)]
    )


def _compute_column_widths(cells: Sequence[Cell], edges: Sequence[int]) -> list[int]:
    """Return the minimum widths between column edges that fit every cell plus the column gap."""
    cells_by_end: dict[int, list[Cell]] = {edge: [] for edge in edges}
    for cell in cells:
        cells_by_end[cell.column + cell.span].append(cell)
    offsets, offset = {}, 0
    for edge, ending_cells in cells_by_end.items():
        required_offsets = (
            offsets[cell.column] + _display_width(line) + COLUMN_GAP
            for cell in ending_cells
            for line in cell.lines
        )
        offsets[edge] = offset = max(offset, max(required_offsets, default=0))
    return [right - left for left, right in pairwise(offsets.values())]


def _shrink_column_widths(
    min_widths: Sequence[int], max_widths: Sequence[int]
) -> list[int]:
    """Cap the widest columns at a common width, within the given bounds, so the table fits the page if possible."""

    def clamp_widths(cap: int) -> list[int]:
        return [max(low, min(high, cap)) for low, high in zip(min_widths, max_widths)]

    available_width = PAGE_WIDTH + COLUMN_GAP
    return clamp_widths(
        bisect_right(
            range(available_width + 1),
            available_width,
            key=lambda cap: sum(clamp_widths(cap)),
        )
        - 1
    )


def _render_row(row: Sequence[Cell], offsets: dict[int, int]) -> Iterator[str]:
    for _, cell_group in groupby(
        row, lambda cell: offsets[cell.column] // _ROW_WRAP_WIDTH
    ):
        lines: list[str] = []
        for cell in cell_group:
            lines += [""] * (len(cell.lines) - len(lines))
            for i, text in enumerate(cell.lines):
                if text:
                    lines[i] += (
                        " "
                        * (
                            offsets[cell.column] % _ROW_WRAP_WIDTH
                            - _display_width(lines[i])
                        )
                        + text
                    )
        yield from lines


def render_table(rows: Sequence[Sequence[Cell]]) -> Iterator[str]:
    """Yield the lines of a table. If it had to be narrowed and any row has several lines, blank lines separate rows."""
    cells = [cell for row in rows for cell in row]
    edges = sorted(
        {edge for cell in cells for edge in (cell.column, cell.column + cell.span)}
    )
    widths = _compute_column_widths(cells, edges)
    if too_wide := sum(widths) > PAGE_WIDTH + COLUMN_GAP:
        widths = _shrink_column_widths(
            _compute_column_widths([_wrap_cell(cell, 0) for cell in cells], edges),
            widths,
        )
    offsets = dict(zip(edges, accumulate(widths, initial=0)))

    def fit_cell(cell: Cell) -> Cell:
        return (
            _wrap_cell(
                cell,
                offsets[cell.column + cell.span] - offsets[cell.column] - COLUMN_GAP,
            )
            if too_wide
            else cell
        )

    rendered_rows = [
        lines
        for row in rows
        if (lines := list(_render_row(list(map(fit_cell, row)), offsets)))
    ]
    needs_separator = too_wide and any(len(lines) > 1 for lines in rendered_rows)
    for i, lines in enumerate(rendered_rows):
        yield from [""] + lines if i and needs_separator else lines
