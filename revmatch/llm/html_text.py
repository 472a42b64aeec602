"""Render web pages as plain text, preserving their layout."""

import re
import unicodedata
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from revmatch.llm.frames import AliasedFrame
from revmatch.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse,
)

# Cells and columns beyond these limits are rendered in full but not aligned, to bound padding.
_MAX_ALIGNED_WIDTH = 80
_MAX_ALIGNED_COLUMNS = 64

_COLUMN_GAP = "  "
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"option", "tr"}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the visible content of `html`, without a shuffle.

    Blocks start a new line and paragraphs are separated by a blank line. List items get a bullet or
    number, nested content is indented, and table cells are aligned in columns. Scripts, comments
    and elements hidden by an attribute or inline style are omitted; stylesheets are not applied.
    Malformed markup is repaired on a best-effort basis, and null input produces an empty string.
    """
    aliased = AliasedFrame(pages)
    render_udf = udf(render, "string", useArrow=True)
    return aliased.restore(aliased.rows, text=render_udf(aliased["html"]))


def render(html: str | None) -> str:
    """Return the visible text of one page."""
    return "\n".join(_render_lines(parse(html or "")))


class _LineBuilder:
    """Accumulate lines, deferring line breaks until the next text so that adjacent ones collapse."""

    def __init__(self):
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False

    def end_block(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def end_line(self) -> None:
        self._breaks += 1

    def add_words(self, text: str) -> None:
        collapsed = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= collapsed.startswith(" ")
        if stripped := collapsed.strip(" "):
            self.add_verbatim(stripped)
            self._space = collapsed.endswith(" ")

    def add_verbatim(self, text: str) -> None:
        if body := text.rstrip("\n"):
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            self._parts.append(body)
            self._breaks, self._space = 0, False
        self._breaks += len(text) - len(body)

    def lines(self) -> list[str]:
        return "".join(self._parts).split("\n") if self._parts else []


def _render_lines(element: Element) -> list[str]:
    builder = _LineBuilder()
    _render_children(element, builder)
    return builder.lines()


def _render_children(parent: Element, builder: _LineBuilder) -> None:
    item_number = _get_int_attribute(parent, "start", 1)
    for index, child in enumerate(parent.children):
        if isinstance(child, str):
            if parent.keeps_spaces:
                is_pre_start = parent.tag == "pre" and index == 0
                builder.add_verbatim(
                    child.removeprefix("\n") if is_pre_start else child
                )
            else:
                builder.add_words(child)
            continue

        is_sublist = child.tag in LIST_TAGS and (
            parent.tag == "li" or parent.tag in LIST_TAGS
        )
        num_breaks = (
            2
            if child.tag in PARAGRAPH_TAGS and not is_sublist
            else int(child.tag in _LINE_BREAK_TAGS)
        )
        builder.end_block(num_breaks)
        if child.tag == "br":
            builder.end_line()
        elif child.tag == "li":
            item_number = _get_int_attribute(child, "value", item_number)
            builder.add_verbatim(
                _render_indented(
                    child, f"{item_number}. " if parent.tag == "ol" else "* "
                )
            )
            item_number += 1
        elif child.tag in ("blockquote", "dd"):
            builder.add_verbatim(_render_indented(child, "  "))
        elif child.tag == "table":
            builder.add_verbatim("\n".join(_render_table(child)))
        else:
            _render_children(child, builder)
        builder.end_block(num_breaks)


def _render_indented(element: Element, marker: str) -> str:
    first_line, *other_lines = _render_lines(element) or [""]
    indented_lines = [line and " " * len(marker) + line for line in other_lines]
    return (
        "\n".join([marker + first_line, *indented_lines])
        if first_line or other_lines
        else ""
    )


def _render_table(table: Element) -> Iterator[str]:
    """Yield lines for the caption and any other content outside the cells, then for the rows."""
    non_cell_content = Element("div")
    rows = [
        _extract_table_elements(row, CELL_TAGS, non_cell_content)
        for row in _extract_table_elements(table, {"tr"}, non_cell_content)
    ]
    yield from _render_lines(non_cell_content)

    grid = list(_place_cells(rows))
    column_offsets = [0] * (_MAX_ALIGNED_COLUMNS + 1)
    for start, end, lines in sorted(
        (cell for row in grid for cell in row), key=lambda c: c[1]
    ):
        width = max(map(_display_width, lines), default=0)
        if end <= _MAX_ALIGNED_COLUMNS:
            required_width = (
                width + len(_COLUMN_GAP) if 0 < width <= _MAX_ALIGNED_WIDTH else 0
            )
            column_offsets[end] = max(
                *column_offsets[: end + 1], column_offsets[start] + required_width
            )

    for row in grid:
        height = max((len(lines) for _, _, lines in row), default=0)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for start, _, lines in row:
            for line_index, line in enumerate(lines):
                padding = " " * (
                    column_offsets[min(start, _MAX_ALIGNED_COLUMNS)]
                    - line_widths[line_index]
                )
                line_parts[line_index].append(padding + line)
                line_widths[line_index] += (
                    len(padding) + _display_width(line) + len(_COLUMN_GAP)
                )
        yield from (_COLUMN_GAP.join(line).rstrip(" ") for line in line_parts)


def _extract_table_elements(
    parent: Element, tags: frozenset[str], non_cell_content: Element
) -> list[Element]:
    """Recursively collect a table's rows or a row's cells, adding the rest to `non_cell_content`."""
    matches = []
    for child in parent.children:
        if isinstance(child, str) or child.tag in ("caption", "table"):
            non_cell_content.children.append(child)
        elif child.tag in tags:
            matches.append(child)
        else:
            non_cell_content.children.append(
                Element(child.tag, child.attributes, child.keeps_spaces)
            )
            matches += _extract_table_elements(
                child, tags, non_cell_content.children[-1]
            )
    return matches


def _place_cells(
    rows: list[list[Element]],
) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's cells as (start column, exclusive end column, rendered lines) tuples."""
    occupied_until: dict[int, int] = {}
    for row_index, cells in enumerate(rows):
        placed_cells, column = [], 0
        for cell in cells:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            end = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_ALIGNED_COLUMNS
            )
            spanned_columns = range(column, min(end, _MAX_ALIGNED_COLUMNS))
            occupied_until.update(
                dict.fromkeys(
                    spanned_columns, row_index + _get_int_attribute(cell, "rowspan", 1)
                )
            )
            placed_cells.append((column, end, _render_lines(cell)))
            column = end
        yield placed_cells


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    base_characters = (
        character for character in line if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_characters
    )
