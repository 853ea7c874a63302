"""Extract visible text from HTML pages with a browser-like layout."""

from collections.abc import Iterable, Iterator
from itertools import count, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from bridgeflow.llm.arrays import apply_in_chunks
from bridgeflow.llm.html_styles import Styles
from bridgeflow.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
    tag_set,
)
from bridgeflow.llm.rows import use_small_batches, sanitize_text, with_struct_fields
from bridgeflow.llm.text_layout import Cell, TextFlow, indent_lines, render_table

_BULLET = "- "
_LINE_BREAK_TAGS = BLOCK_TAGS | tag_set("caption option textarea tr")
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table xmp")
)
_PREFORMATTED_TAGS = tag_set("pre textarea xmp")
_INDENTED_TAGS = tag_set("blockquote dd")
_SPACE_SEPARATED_TAGS = CELL_TAGS | tag_set("button input select")
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table", "table-row")
_ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}
_MAX_SPAN = 1000

_RESULT_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add columns with each page's `title` and visible `text`, including menus and footers.

    Paragraphs and headings are separated by a blank line. List items get bullets or numbers, and
    table cells are padded into columns. Scripts, comments and hidden elements are excluded.

    Rows are processed independently, long pages are not truncated, and malformed HTML is tolerated.
    Null HTML gives an empty `text`, and a missing title gives a null `title`. Existing `title` and
    `text` columns are overwritten.
    """

    def render_chunk(values: pa.Array) -> pa.Array:
        return pa.array(map(render, values.to_pylist()), _RESULT_TYPE, size=len(values))

    @arrow_udf("title string, text string")
    def render_udf(values: pa.Array) -> pa.Array:
        return apply_in_chunks(render_chunk, values)

    use_small_batches(pages)
    return with_struct_fields(pages, render_udf(sanitize_text(html)))


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of an HTML page."""
    page = Page(html)
    return page.title, "\n".join(
        _Renderer(Styles(page.sheets)).lines(page.root.children, True)
    )


class _Renderer:
    """Render an element tree as lines of text.

    Unlike `display`, visibility is inherited, and a child can override a hidden parent.
    """

    def __init__(self, styles: Styles):
        self._styles = styles
        self._markers: list[Iterator[str]] = []

    def lines(
        self, nodes: Iterable[Element | str], visible: bool, keep_spaces: bool = False
    ) -> list[str]:
        flow = TextFlow(keep_spaces)
        self._fill(flow, nodes, visible)
        return flow.finish()

    def _fill(
        self, flow: TextFlow, nodes: Iterable[Element | str], visible: bool
    ) -> None:
        for node in nodes:
            if isinstance(node, str):
                flow.pieces.append(node if visible else " ")
            elif (style := self._styles.of(node)).get("display") != "none":
                self._element(flow, node, style, _is_visible(style, visible))

    def _element(
        self, flow: TextFlow, element: Element, style: dict[str, str], visible: bool
    ) -> None:
        tag = element.tag
        display = style.get("display", "")
        children = _get_visible_children(element)
        has_margin = tag in _MARGIN_TAGS and not (tag in LIST_TAGS and self._markers)
        is_block = display in _BLOCK_DISPLAYS or (
            tag in _LINE_BREAK_TAGS and display != "inline"
        )
        if tag == "br":
            flow.break_line()
        elif tag == "table":
            flow.add_block(self._table(element, visible), has_margin)
        elif not is_block:
            padding = (
                " "
                if tag in _SPACE_SEPARATED_TAGS
                or tag == "li"
                or display == "table-cell"
                else ""
            )
            self._fill(
                flow, (padding, *children, padding) if padding else children, visible
            )
        elif tag in LIST_TAGS:
            self._markers.append(_markers(element))
            flow.add_block(self.lines(children, visible), has_margin)
            self._markers.pop()
        elif tag == "li":
            marker = self._next_marker(element)
            flow.add_block(indent_lines(self.lines(children, visible), marker))
        elif tag in _PREFORMATTED_TAGS or style.get("white-space", "").startswith(
            "pre"
        ):
            flow.add_block(self.lines(children, visible, keep_spaces=True), has_margin)
        elif tag in _INDENTED_TAGS:
            flow.add_block(
                indent_lines(self.lines(children, visible), "  "), has_margin
            )
        else:
            flow.end_block(has_margin)
            self._fill(flow, children, visible)
            flow.end_block(has_margin)

    def _next_marker(self, item: Element) -> str:
        marker = next(self._markers[-1]) if self._markers else _BULLET
        if marker == _BULLET or (number := _parse_int_attribute(item, "value")) is None:
            return marker
        self._markers[-1] = _ordered_list_markers(number, 1)
        return next(self._markers[-1])

    def _table(self, table: Element, visible: bool) -> list[str]:
        """Render a table, placing the caption and any other non-cell content above the rows."""
        caption_flow, rows = TextFlow(), []

        def collect_rows(nodes: Iterable[Element | str], parent_visible: bool) -> None:
            for node in nodes:
                tag = _tag_of(node)
                if not (
                    tag in ROW_GROUP_TAGS or tag == "tr" or (tag in CELL_TAGS and rows)
                ):
                    if tag == "form":
                        collect_rows(node.children, parent_visible)
                    else:
                        self._fill(caption_flow, [node], parent_visible)
                elif (style := self._styles.of(node)).get("display") == "none":
                    continue
                elif tag in CELL_TAGS:
                    rows[-1].append(
                        self._cell(node, style, _is_visible(style, parent_visible))
                    )
                else:
                    rows.extend([[]] if tag == "tr" else [])
                    collect_rows(node.children, _is_visible(style, parent_visible))

        collect_rows(
            sorted(table.children, key=lambda n: _ROW_GROUP_ORDER.get(_tag_of(n), 0)),
            visible,
        )
        return caption_flow.finish() + render_table(rows)

    def _cell(self, cell: Element, style: dict[str, str], visible: bool) -> Cell:
        spans = [
            min(max(_parse_int_attribute(cell, attr) or 1, 1), _MAX_SPAN)
            for attr in ("colspan", "rowspan")
        ]
        return Cell(
            self.lines(cell.children, visible), *spans, style.get("text-align", "left")
        )


def _tag_of(node: Element | str) -> str:
    return "" if isinstance(node, str) else node.tag


def _is_visible(style: dict[str, str], parent_visible: bool) -> bool:
    visibility = style.get("visibility")
    return visibility == "visible" or (
        parent_visible and visibility not in ("collapse", "hidden")
    )


def _get_visible_children(element: Element) -> list[Element | str]:
    """Return the children to render; a closed <details> shows only its first <summary>."""
    if element.tag == "details" and "open" not in element.attributes:
        return [child for child in element.children if _tag_of(child) == "summary"][:1]
    return element.children


def _markers(list_element: Element) -> Iterator[str]:
    if list_element.tag != "ol":
        return repeat(_BULLET)
    step = -1 if "reversed" in list_element.attributes else 1
    default_start = (
        1
        if step > 0
        else sum(_tag_of(child) == "li" for child in list_element.children)
    )
    start = _parse_int_attribute(list_element, "start")
    return _ordered_list_markers(default_start if start is None else start, step)


def _ordered_list_markers(start: int, step: int) -> Iterator[str]:
    return map("{}. ".format, count(start, step))


def _parse_int_attribute(element: Element, attribute: str) -> int | None:
    value = element.attributes.get(attribute, "").strip()
    return (
        int(value) if len(value) < 10 and value.removeprefix("-").isdecimal() else None
    )
