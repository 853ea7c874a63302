"""Plain-text layout for lines, blocks with margins, and tables."""

import re
import unicodedata
from dataclasses import dataclass

COLUMN_GAP = 2
# Wider cells are rendered in full, but other cells are not padded to match them.
MAX_COLUMN_WIDTH = 60
MAX_PADDING = 400

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")


class TextFlow:
    """Accumulates inline text into lines, collapsing the margins of adjacent blocks."""

    def __init__(self, keep_spaces: bool = False):
        self.keep_spaces = keep_spaces
        self.pieces: list[str] = []
        self._lines: list[str] = []
        self._margin = False

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        self._append(self._take_text() or [""])

    def end_block(self, margin: bool = False) -> None:
        """Flush any buffered text. If `margin` is set, add a blank line before the next content."""
        if self.pieces:
            self._append(self._take_text())
        self._margin |= margin

    def add_block(self, lines: list[str], margin: bool = False) -> None:
        self.end_block(margin)
        self._append(lines)
        self.end_block(margin)

    def finish(self) -> list[str]:
        """Return all lines, with leading and trailing blank lines removed."""
        self.end_block()
        non_empty = [i for i, line in enumerate(self._lines) if line]
        return self._lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []

    def _take_text(self) -> list[str]:
        text = "".join(self.pieces)
        self.pieces.clear()
        if not self.keep_spaces:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text).lstrip(" ")
        text = text.replace("\xa0", " ").replace("\xad", "").rstrip()
        return [line.rstrip() for line in text.split("\n")] if text else []

    def _append(self, lines: list[str]) -> None:
        if lines:
            if self._margin and self._lines and self._lines[-1] and lines[0]:
                self._lines.append("")
            self._lines += lines
            self._margin = False


def indent_lines(lines: list[str], marker: str) -> list[str]:
    """Prefix the first line with `marker` and indent the remaining lines by the same width."""
    indent = " " * len(marker)
    return [
        (indent if i else marker) + line if line else "" for i, line in enumerate(lines)
    ]


@dataclass
class Cell:
    """A table cell with its text lines, column span, row span and alignment."""

    lines: list[str]
    columns: int = 1
    rows: int = 1
    align: str = "left"


def render_table(rows: list[list[Cell]]) -> list[str]:
    """Render a table as lines of text with aligned columns."""
    grid = _place_cells(rows)
    edges = _column_edges([entry for row in grid for entry in row])
    lines = []
    for row in grid:
        height = max((len(cell.lines) for _, cell in row), default=0)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for column, cell in row:
            cell_width = edges[column + cell.columns] - edges[column] - COLUMN_GAP
            for i, line in enumerate(cell.lines):
                slack = max(cell_width - _display_width(line), 0)
                start = edges[column] + {"right": slack, "center": slack // 2}.get(
                    cell.align, 0
                )
                min_padding = COLUMN_GAP if line_widths[i] else 0
                padding = min(max(start - line_widths[i], min_padding), MAX_PADDING)
                line_parts[i] += " " * padding, line
                line_widths[i] += padding + _display_width(line)
        lines += ["".join(line).rstrip() for line in line_parts]
    return lines


def _place_cells(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Assign each cell a start column, skipping columns occupied by row spans from earlier rows."""
    occupied: dict[int, tuple[int, int]] = {}
    grid = []
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in row:
            while column in occupied and occupied[column][0] > row_index:
                column += occupied[column][1]
            grid[-1].append((column, cell))
            occupied[column] = row_index + cell.rows, cell.columns
            column += cell.columns
    return grid


def _column_edges(cells: list[tuple[int, Cell]]) -> dict[int, int]:
    """Compute the leftmost column boundaries that give each cell its required width."""
    constraints: dict[int, list[tuple[int, int]]] = {column: [] for column, _ in cells}
    for column, cell in cells:
        widths = [
            width
            for width in map(_display_width, cell.lines)
            if width <= MAX_COLUMN_WIDTH
        ]
        min_width = max(widths) + COLUMN_GAP if widths else 0
        constraints.setdefault(column + cell.columns, []).append((column, min_width))
    edges, offset = {}, 0
    for edge in sorted(constraints):
        offset = max(
            [
                offset,
                *(edges[left] + min_width for left, min_width in constraints[edge]),
            ]
        )
        edges[edge] = offset
    return edges


def _display_width(line: str) -> int:
    """Return the display width of `line` in a monospace font."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "FW" else 1 for char in base_chars
    )
