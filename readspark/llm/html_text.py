"""Extract the visible text of web pages, rendering paragraphs, lists and tables as plain text."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.llm.batches import make_document_udf
from readspark.llm.html_styles import SelectorMatchState, StyleSheet
from readspark.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Document,
    Element,
    decode_references,
)

_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_PARAGRAPH_BREAK_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
}
_LINE_BREAK_TAGS = BLOCK_TAGS | _PREFORMATTED_TAGS | {"option", "td", "th", "tr"}
_INDENTS = {"blockquote": 2, "dd": 2}

# Always rendered: a page that is hidden entirely is just waiting for its scripts to reveal it.
_ROOT_TAGS = ("html", "body")

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\r\f ][\t\n\r\f ]+|[\t\n\r\f]")
_NUMBER = re.compile(r"\s*+(-?[0-9]{1,9})")

# Roman numerals for the digits 0 to 9, and the symbols for one, five and ten at each decimal place.
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_SYMBOLS = ("ivx", "xlc", "cdm", "m??")


@dataclass(frozen=True)
class LayoutLimits:
    """Layout limits that bound the output size for malicious pages. Reaching a limit never drops text.

    Indentation is capped at `max_indent`. Cells beyond `max_table` characters or columns are written one
    after another without alignment, and a cell spans at most `max_span` rows or columns.
    """

    max_indent: int = 80
    max_table: int = 1000
    max_span: int = 1000


def extract_text(pages: DataFrame, layout: LayoutLimits = LayoutLimits()) -> DataFrame:
    """Add a `text` column with the visible text of the `html` column. Does not require a shuffle.

    Block elements start new lines and paragraphs are separated by a blank line. List items are
    indented after their bullet or number, table cells are padded into columns, and preformatted text
    is preserved. Scripts, comments and content hidden by attributes, inline styles or style sheets
    are omitted. CSS rules cascade as in a desktop browser. Menus and footers are visible, so they
    are kept.

    Any string is accepted, however long, deeply nested or malformed its markup. Null or empty HTML
    yields an empty string. Rows are rendered independently, so ids, ties and duplicate rows have no
    effect. An existing `text` column is overwritten, and all other columns are preserved.
    """
    html = expr("coalesce(make_valid_utf8(string(html)), '')")
    return pages.withColumn(
        "text", make_document_udf(partial(render_html, layout=layout), "string")(html)
    )


def render_html(html: str, layout: LayoutLimits = LayoutLimits()) -> str:
    """Return the visible text of a single HTML page."""
    document = Document(html.removeprefix("\ufeff"))
    buffer = _TextBuffer(layout)
    # Each element's generator yields its children's generators, so deep nesting needs no recursion.
    stack = [
        _render(
            document.root,
            _RenderContext(buffer, StyleSheet(document.styles)),
            SelectorMatchState(),
        )
    ]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()
    buffer.end_line()
    return "\n".join(buffer.lines).strip("\n")


class _TextBuffer:
    """Output buffer holding the completed lines and the line in progress."""

    def __init__(self, layout: LayoutLimits):
        self.layout = layout
        self.lines = []
        self.parts = []
        self.indent = 0
        self.marker = ""
        self.wants_gap = False
        self.is_preformatted = False

    def end_line(
        self, paragraph_break: bool = False, even_if_empty: bool = False
    ) -> None:
        text, self.parts = "".join(self.parts), []
        if self.is_preformatted:
            lines = text.replace("\r\n", "\n").strip("\n").expandtabs().split("\n")
        else:
            lines = [_COLLAPSIBLE_WHITESPACE.sub(" ", text).strip(" ")]
        if even_if_empty or any(lines):
            self.put(lines)
        self.wants_gap |= paragraph_break and not self.marker

    def put(self, lines: list[str]) -> None:
        if lines and self.wants_gap and self.lines and self.lines[-1]:
            self.lines.append("")
        for line in lines:
            margin = self.marker.rjust(min(self.indent, self.layout.max_indent))
            self.lines.append((margin + line.replace("\xa0", " ")).rstrip())
            self.marker, self.wants_gap = "", False


@dataclass
class _ListState:
    kind: str | None
    number: int = 1
    step: int = 1


@dataclass
class _TableCell:
    columns: int
    rows: int
    alignment: str
    canvas: _TextBuffer
    column: int = 0


@dataclass(frozen=True)
class _RenderContext:
    """Rendering state that an element inherits from its ancestors."""

    canvas: _TextBuffer
    sheet: StyleSheet
    is_visible: bool = True
    list: _ListState | None = None
    table: list[list[_TableCell]] | None = None


def _is_rendered(element: Element, style: dict[str, str]) -> bool:
    if element.tag in _NON_RENDERED_TAGS or "hidden" in element.attributes:
        return False
    if element.tag == "dialog" and "open" not in element.attributes:
        return False
    return style.get("display") != "none" and style.get("opacity") not in ("0", "0.0")


def _get_visible_children(element: Element) -> list[Element | str]:
    attributes = element.attributes
    if element.tag == "details" and "open" not in attributes:
        return [
            child
            for child in element.children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    if element.tag == "input" and attributes.get("type", "text").lower() in (
        "button",
        "reset",
        "submit",
        "text",
    ):
        return [f" {decode_references(attributes.get('value', ''))} "]
    return element.children


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _build_child_context(
    element: Element, style: dict[str, str], context: _RenderContext
) -> _RenderContext:
    """Return the context for the element's children. Rows and cells are also appended to their table."""
    tag, table = element.tag, context.table
    if "visibility" in style and tag not in _ROOT_TAGS:
        context = replace(
            context, is_visible=style["visibility"] not in ("hidden", "collapse")
        )
    if tag in LIST_TAGS:
        return replace(context, list=_build_list_state(element))
    if tag == "table":
        return replace(context, table=[])
    if tag == "tr" and table is not None:
        table.append([])
    elif tag in ("td", "th") and table:
        layout = context.canvas.layout
        alignment = style.get("text-align", element.attributes.get("align", "").lower())
        spans = [
            min(max(_get_int_attribute(element, name, 1), 1), layout.max_span)
            for name in ("colspan", "rowspan")
        ]
        table[-1].append(cell := _TableCell(*spans, alignment, _TextBuffer(layout)))
        return replace(context, canvas=cell.canvas, list=None, table=None)
    return context


def _build_list_state(element: Element) -> _ListState:
    if element.tag != "ol":
        return _ListState(None)
    is_reversed = "reversed" in element.attributes
    default_start = (
        sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        if is_reversed
        else 1
    )
    return _ListState(
        element.attributes.get("type", "1"),
        _get_int_attribute(element, "start", default_start),
        -1 if is_reversed else 1,
    )


def _format_list_marker(item: Element, list_state: _ListState | None) -> str:
    if not list_state or list_state.kind is None:
        return "* "
    number = _get_int_attribute(item, "value", list_state.number)
    list_state.number, label = number + list_state.step, ""
    if list_state.kind in ("i", "I") and 0 < number < 4000:
        for digit, symbols in zip(reversed(str(number)), _ROMAN_SYMBOLS):
            label = (
                _ROMAN_DIGITS[int(digit)].translate(str.maketrans("ivx", symbols))
                + label
            )
    while list_state.kind in ("a", "A") and number > 0:
        number, letter = divmod(number - 1, 26)
        label = chr(ord("a") + letter) + label
    return f"{(label.upper() if list_state.kind.isupper() else label) or number}. "


def _render(
    element: Element, context: _RenderContext, match_state: SelectorMatchState
) -> Iterator[Iterator]:
    tag, buffer, (style, child_state) = (
        element.tag,
        context.canvas,
        context.sheet.style(element, match_state),
    )
    if not _is_rendered(element, style) and tag not in _ROOT_TAGS:
        return
    if tag == "br":
        buffer.end_line(even_if_empty=True)
    child_context = _build_child_context(element, style, context)
    display = style.get("display", "block" if tag in _LINE_BREAK_TAGS else "inline")
    is_block = not display.startswith(("inline", "contents")) or tag == "table"
    if is_block:
        paragraph_break = (
            tag in _PARAGRAPH_BREAK_TAGS or tag in LIST_TAGS and not context.list
        )
        buffer.end_line(paragraph_break)
        saved_state = buffer.indent, buffer.is_preformatted
        marker = _format_list_marker(element, context.list) if tag == "li" else ""
        buffer.marker = (buffer.marker + marker)[-buffer.layout.max_indent :]
        buffer.indent += len(marker) + _INDENTS.get(tag, 0)
        buffer.is_preformatted |= tag in _PREFORMATTED_TAGS or style.get(
            "white-space", ""
        ).startswith("pre")

    for child in _get_visible_children(element):
        if isinstance(child, Element):
            yield _render(child, child_context, child_state)
        elif child_context.is_visible:
            child_context.canvas.parts.append(child)

    if is_block:
        buffer.end_line()
        if tag == "table":
            buffer.put(_render_table(child_context.table, buffer.layout.max_table))
        buffer.marker = buffer.marker.removesuffix(marker)
        buffer.end_line(paragraph_break)
        buffer.indent, buffer.is_preformatted = saved_state


def _display_width(line: str) -> int:
    """Return the width of a line in terminal columns."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in line
    )


def _compute_column_offsets(rows: list[list[_TableCell]], max_width: int) -> list[int]:
    """Assign each cell to its first free column and return the column start offsets, with a two-space gutter."""
    occupied_until = defaultdict(int)
    widths = defaultdict(int)
    for row_index, row in enumerate(rows):
        column = 0
        for cell in row:
            cell.canvas.end_line()
            while column < max_width and occupied_until[column] > row_index:
                column += 1
            cell.column, cell.columns = column, max(
                min(cell.columns, max_width - column), 1
            )
            column += cell.columns
            occupied_until.update(
                dict.fromkeys(range(cell.column, column), row_index + cell.rows)
            )
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.columns
    ):
        *leading_columns, last_column = range(cell.column, cell.column + cell.columns)
        required_width = (
            max(map(_display_width, cell.canvas.lines)) + 2 if cell.canvas.lines else 0
        )
        widths[last_column] = max(
            widths[last_column],
            required_width - sum(widths[column] for column in leading_columns),
        )
    offsets = accumulate(
        (widths[column] for column in range(max(widths, default=0) + 1)), initial=0
    )
    return [min(offset, max_width) for offset in offsets]


def _render_table(rows: list[list[_TableCell]], max_width: int) -> list[str]:
    offsets = _compute_column_offsets(rows, max_width)
    lines = []
    for row in rows:
        parts, line_widths = defaultdict(list), defaultdict(int)
        for cell in row:
            for line_index, line in enumerate(cell.canvas.lines):
                width = _display_width(line)
                slack = max(
                    offsets[cell.column + cell.columns]
                    - 2
                    - offsets[cell.column]
                    - width,
                    0,
                )
                start = offsets[cell.column] + {
                    "right": slack,
                    "center": slack // 2,
                }.get(cell.alignment, 0)
                padding = max(
                    start - line_widths[line_index], 2 if line_widths[line_index] else 0
                )
                parts[line_index].append(" " * padding + line)
                line_widths[line_index] += padding + width
        lines += ["".join(parts[line_index]) for line_index in range(len(parts))]
    return lines
