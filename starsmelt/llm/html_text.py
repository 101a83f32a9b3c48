"""Extract the visible text of HTML pages, preserving their layout.

Block elements start new lines, paragraphs are separated by blank lines, list items get bullets or numbers, and table
cells are aligned in columns. All visible content is kept, including menus and footers. Rendering needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from starsmelt.llm.arrays import Texts
from starsmelt.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    parse,
)
from starsmelt.llm.tasks import make_text_udf, to_utf8_bytes

# Elements whose content is hidden in a browser with scripting enabled, and elements that preserve whitespace.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_PREFORMATTED_TAGS = frozenset(("pre", "textarea", "xmp"))

_COLUMN_GAP = 2
# Longer lines overflow their column, so that one long cell doesn't add padding to every row of a table.
_MAX_COLUMN_WIDTH = 80
_MAX_COLUMN_SPAN = 1000

_COLLAPSIBLE_SPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

_Style = dict[str, str]


def _parse_declarations(css: str) -> _Style:
    pairs = (
        part.partition(":") for part in css.lower().replace("!important", "").split(";")
    )
    return {name.strip(): value.strip() for name, _, value in pairs}


def _parse_style_rules(stylesheets: str) -> dict[str, _Style]:
    """Parse CSS into declarations keyed by selector. Nested rules, such as those in media queries, are ignored."""
    rules, depth, selectors = {}, 0, ""
    parts = re.split(r"([{}])", _CSS_COMMENT.sub("", stylesheets))
    for content, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            depth, selectors = depth + 1, "" if depth else content.rpartition(";")[2]
        else:
            declarations = _parse_declarations(content)
            for selector in filter(None, map(str.strip, selectors.split(","))):
                rules.setdefault(selector, {}).update(declarations)
            depth, selectors = max(depth - 1, 0), ""
    return rules


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the width of a line in terminal columns."""
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(character) else 1 + (east_asian_width(character) in "WF")
        for character in line
    )


class _Context(NamedTuple):
    """Inherited rendering state. ``numbering`` holds an ordered list's next item number and is empty in other lists."""

    rules: dict[str, _Style]
    visible: bool = True
    preformatted: bool = False
    numbering: list[int] | None = None

    def style_of(self, element: Element) -> _Style:
        """Merge the element's tag, class and id rules, then its inline style. Other selectors are not supported."""
        attributes = element.attributes
        is_closed_dialog = element.tag == "dialog" and "open" not in attributes
        style = (
            {"display": "none"} if is_closed_dialog or "hidden" in attributes else {}
        )
        class_selectors = (f".{name}" for name in attributes.get("class", "").split())
        for selector in (element.tag, *class_selectors, f"#{attributes.get('id', '')}"):
            style |= self.rules.get(selector, {})
        return (
            style | _parse_declarations(attributes["style"])
            if "style" in attributes
            else style
        )

    def within(self, element: Element, style: _Style) -> "_Context":
        visible = (
            style["visibility"] not in ("hidden", "collapse")
            if "visibility" in style
            else self.visible
        )
        preformatted = element.tag in _PREFORMATTED_TAGS or style.get(
            "white-space", ""
        ).startswith("pre")
        numbering = self.numbering
        if element.tag in LISTS:
            numbering = (
                [_get_int_attribute(element, "start", 1)] if element.tag == "ol" else []
            )
        return _Context(
            self.rules, visible, preformatted or self.preformatted, numbering
        )


class _Cell(NamedTuple):
    lines: list[str]
    columns: range
    alignment: str


class _TextFlow:
    """Accumulates rendered lines from top to bottom. Adjacent block margins collapse into the largest one."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._space = self._margin = False

    def finish(self) -> list[str]:
        self._end_line()
        return self._lines

    def _put(self, lines: list[str]) -> None:
        if lines:
            self._lines += [""] * bool(
                self._margin and self._lines and self._lines[-1]
            ) + lines
            self._margin = False

    def _end_line(self, margin: bool = False, even_if_empty: bool = False) -> None:
        if self._line or even_if_empty:
            self._put(["".join(self._line).rstrip()])
        self._line, self._space, self._margin = [], False, self._margin or margin

    def _write(self, text: str) -> None:
        if text:
            self._line.append(f" {text}" if self._space and self._line else text)
            self._space = False

    def _add_text(self, text: str, context: _Context) -> None:
        if context.preformatted:
            *complete_lines, remainder = text.split("\n")
            for line in complete_lines:
                self._write(line)
                self._end_line(even_if_empty=not self._margin)
            self._write(remainder)
        else:
            text = _COLLAPSIBLE_SPACE.sub(" ", text)
            self._space |= text.startswith(" ")
            self._write(text.strip(" "))
            self._space |= text.endswith(" ")

    def add(self, node: Element | str, context: _Context) -> None:
        if isinstance(node, str):
            return self._add_text(node if context.visible else " ", context)
        tag, style = node.tag, context.style_of(node)
        display = style.get(
            "display",
            (
                "block"
                if tag in BLOCKS or tag in TABLE_PARTS or tag == "option"
                else "inline"
            ),
        )
        if display == "none" or tag in _HIDDEN_TAGS:
            return None
        if tag == "br":
            return self._end_line(margin=not self._line)
        child_context = context.within(node, style)
        if display.startswith("inline") and tag != "table":
            return self.add_children(node, child_context)

        margin = tag in PARAGRAPHS and not (
            tag in LISTS and context.numbering is not None
        )
        self._end_line(margin)
        if tag == "table":
            self._add_table(node, child_context)
        elif tag in ("blockquote", "dd", "li"):
            self._add_indented(node, child_context)
        else:
            self.add_children(node, child_context)
        return self._end_line(margin)

    def add_children(self, element: Element, context: _Context) -> None:
        is_collapsed = element.tag == "details" and "open" not in element.attributes
        for child in element.children:
            if not is_collapsed or getattr(child, "tag", None) == "summary":
                self.add(child, context)

    def _add_indented(self, element: Element, context: _Context) -> None:
        marker = "* " if element.tag == "li" else "  "
        if element.tag == "li" and context.numbering:
            number = _get_int_attribute(element, "value", context.numbering[0])
            marker, context.numbering[0] = f"{number}. ", number + 1
        lines = enumerate(_render_lines(element, context))
        self._put(
            [
                ((" " * len(marker) if index else marker) + line).rstrip()
                for index, line in lines
            ]
        )

    def _parts(
        self, parent: Element, context: _Context, tags: set[str]
    ) -> Iterator[tuple[Element, _Style, _Context]]:
        """Yield a table's displayed rows or a row's displayed cells. Any other content is rendered above the table."""
        for child in parent.children:
            if isinstance(child, str) or child.tag not in (*tags, *ROW_GROUPS, "form"):
                self.add(child, context)
            elif (style := context.style_of(child)).get("display") != "none":
                child_context = context.within(child, style)
                yield from (
                    [(child, style, child_context)]
                    if child.tag in tags
                    else self._parts(child, child_context, tags)
                )

    def _add_table(self, table: Element, context: _Context) -> None:
        rows, next_free_row = [], defaultdict(int)
        for row_index, (row, _, row_context) in enumerate(
            self._parts(table, context, {"tr"})
        ):
            rows.append([])
            column = 0
            for cell, style, cell_context in self._parts(row, row_context, CELLS):
                while next_free_row[column] > row_index:
                    column += 1
                columns = range(
                    column,
                    column
                    + min(
                        max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
                    ),
                )
                next_free_row |= dict.fromkeys(
                    columns, row_index + _get_int_attribute(cell, "rowspan", 1)
                )
                alignment = (
                    style.get("text-align") or cell.attributes.get("align", "").lower()
                )
                rows[-1].append(
                    _Cell(_render_lines(cell, cell_context), columns, alignment)
                )
                column = columns.stop
        self._end_line()
        self._put(list(_format_table(rows)))


def _render_lines(element: Element, context: _Context) -> list[str]:
    flow = _TextFlow()
    flow.add_children(element, context)
    return flow.finish()


def _format_table(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the formatted lines of a table. A cell that spans columns widens the last one if it doesn't fit."""
    widths = defaultdict(int)

    def get_cell_width(cell: _Cell) -> int:
        return (
            sum(widths[column] + _COLUMN_GAP for column in cell.columns) - _COLUMN_GAP
        )

    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: len(cell.columns)
    ):
        extra_width = min(
            max(map(_display_width, cell.lines), default=0), _MAX_COLUMN_WIDTH
        ) - get_cell_width(cell)
        widths[cell.columns[-1]] += max(extra_width, 0)
    offsets = [
        0,
        *accumulate(widths[column] + _COLUMN_GAP for column in range(len(widths))),
    ]

    for row in rows:
        lines = defaultdict(list)
        line_ends = defaultdict(lambda: -_COLUMN_GAP)
        for cell in row:
            for line_index, text in enumerate(filter(None, cell.lines)):
                padding = max(get_cell_width(cell) - _display_width(text), 0)
                aligned_start = offsets[cell.columns[0]] + {
                    "right": padding,
                    "center": padding // 2,
                }.get(cell.alignment, 0)
                start = max(aligned_start, line_ends[line_index] + _COLUMN_GAP)
                lines[line_index].append(
                    " " * (start - max(line_ends[line_index], 0)) + text
                )
                line_ends[line_index] = start + _display_width(text)
        yield from map("".join, lines.values())


def render(html: str) -> str:
    """Return the visible text of one HTML page."""
    root, css = parse(
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    return (
        "\n".join(_render_lines(root, _Context(_parse_style_rules(css))))
        .replace("\xa0", " ")
        .strip("\n")
    )


def _render_chunk(pages: Texts) -> pa.Array:
    return pa.array(
        [render(page.decode(errors="replace")) for page in pages], pa.string()
    )


def extract_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the full visible text of each page.

    Scripts, styles, the title, comments and closed dialogs are excluded, as is content hidden by the ``hidden``
    attribute, an inline style, or a CSS rule for a single tag, class or id. Missing tags are inferred, and malformed
    markup never raises an error. A null or empty page produces an empty string. Rows are rendered independently, so ids
    and duplicates don't affect the result. An existing ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text",
        make_text_udf(pages.sparkSession, _render_chunk, "string")(to_utf8_bytes(html)),
    )
