"""Extract the visible text of web pages, formatted as in a text-based browser.

Paragraphs and headings are separated by blank lines, list items get markers and hanging indents,
and table cells are wrapped and padded into columns. All visible text is retained, including
boilerplate such as menus and footers.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from io import StringIO
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from gradatlas.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse_html,
    tag_set,
)
from gradatlas.llm.rows import unpack_row, pack_row

# Tags that a browser's default style sheet hides, and block tags that have a default margin.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style"
)
_HIDDEN_TAGS |= tag_set("template title video")
_MARGIN_TAGS = HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table")

_TABLE_LAYOUT_TAGS = CELL_TAGS | tag_set("table tr")

# Layout limits that keep runtime and output size linear. Exceeding them loses formatting, not text.
_MAX_TABLE_DEPTH = 16
_MAX_INDENT = 40
_MAX_GAP = 400

# Wrap width for cell text. A longer word or preformatted line widens its column.
_CELL_WIDTH = 80

# Maximum spans allowed by the HTML standard.
_MAX_SPANS = {"colspan": 1000, "rowspan": 65534}

_WHITESPACE_RE = re.compile(r"[ \t\n\r\f]+")
_CSS_DECLARATION_RE = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)"
)
_CSS_COMMENT_RE = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)


def with_visible_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of the ``html`` column, without a shuffle.

    Null or empty HTML produces an empty string, and malformed markup is repaired, not rejected.
    There is no limit on page size or nesting depth. Rows are rendered independently, including
    duplicates, and other columns pass through. Empty input returns no rows.
    """

    @arrow_udf("string")
    def render(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_visible_text(page.as_py() or "") for page in html), html.type
        )

    return unpack_row(pack_row(pages, text=render("html")), text=col("text"))


def extract_visible_text(html: str) -> str:
    """Return the visible text of a single HTML page."""
    body, style_sheet = parse_html(html)
    renderer = _TextRenderer(_parse_top_level_css_rules(style_sheet))
    # Each element yields its children's generators, so an explicit stack replaces recursion.
    stack = [renderer.element(body, {})]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        else:
            stack.append(child)
    return "\n".join(renderer.flow.finish())


def _parse_css_declarations(css: str) -> dict[str, str]:
    return dict(_CSS_DECLARATION_RE.findall(css.lower()))


def _parse_top_level_css_rules(css: str) -> dict[str, dict[str, str]]:
    """Map selectors to declarations, skipping rules inside ``@media`` or other conditionals."""
    rules, depth = {}, 0
    tokens = re.split("([{}])", _CSS_COMMENT_RE.sub("", css))
    for prelude, brace, body in zip(tokens[::2], tokens[1::2], tokens[2::2]):
        if (
            brace == "{"
            and not depth
            and (declarations := _parse_css_declarations(body))
        ):
            for selector in prelude.rpartition(";")[2].split(","):
                rules.setdefault(selector.strip(), {}).update(declarations)
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
    return rules


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = (element.attributes.get(attribute) or "").strip()
    return int(value) if re.fullmatch(r"-?[0-9]{1,9}", value) else default


class _LineWriter:
    """Buffer of wrapped, indented lines. ``marker`` replaces the indent on the next line."""

    def __init__(self, width: int | None = None):
        self.lines: list[str] = []
        self.indent = self.marker = ""
        self._line: list[str] = []
        self._width = width
        self._wants_gap = self._is_rigid = False

    def write(self, text: str, keep_spaces: bool) -> None:
        if keep_spaces:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self._is_rigid = True
                self.break_line()
        else:
            text = (
                _WHITESPACE_RE.sub(" ", text)
                if "  " in text or not text.isprintable()
                else text
            )
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)
            self._is_rigid |= keep_spaces

    def break_line(self) -> None:
        line = "".join(self._line).rstrip()
        if line and self._wants_gap and self.lines and self.lines[-1]:
            self.lines.append("")
        if line:
            for wrapped_line in self._wrapped(line):
                self.lines.append(self.marker.ljust(len(self.indent)) + wrapped_line)
                self.marker, self._wants_gap = "", False
        elif self.lines:
            self.lines.append("")
        self._line, self._is_rigid = [], False

    def _wrapped(self, line: str) -> list[str]:
        if (
            not self._width
            or self._is_rigid
            or len(self.indent) + len(line) <= self._width
        ):
            return [line]
        return re.findall(
            rf"[^ ].{{0,{self._width - len(self.indent) - 1}}}(?= |$)|[^ ]+", line
        )

    def end_block(self, spaced: bool) -> None:
        if self._line:
            self.break_line()
        self._wants_gap |= spaced

    def finish(self) -> list[str]:
        self.end_block(False)
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


class _TableGrid:
    """Table layout in which each row is a list of ``(start column, colspan, lines)`` cells."""

    def __init__(self):
        self.rows: list[list[tuple[int, int, list[str]]]] = []
        # Start and end boundaries of the column intervals occupied by rowspans from earlier rows.
        self._taken: list[int] = []
        self._freed_at: dict[int, list[tuple[int, int]]] = {}

    def start_row(self) -> None:
        self.rows.append([])
        for start, end in self._freed_at.pop(len(self.rows), ()):
            self._mark(start, end, taken=False)

    def add(self, cell: Element, lines: list[str]) -> None:
        row = self.rows[-1]
        column = row[-1][0] + row[-1][1] if row else 0
        if (boundary_idx := bisect_right(self._taken, column)) % 2:
            column = self._taken[boundary_idx]
            boundary_idx = boundary_idx + 1
        colspan, rowspan = (
            min(max(_get_int_attribute(cell, name, 1), 1), limit)
            for name, limit in _MAX_SPANS.items()
        )
        if rowspan > 1:
            end = min([column + colspan, *self._taken[boundary_idx : boundary_idx + 1]])
            self._mark(column, end, taken=True)
            self._freed_at.setdefault(len(self.rows) + rowspan, []).append(
                (column, end)
            )
        row.append((column, colspan, lines))

    def lines(self) -> Iterator[str]:
        """Yield aligned lines. Gaps are capped only if padding exceeds ``_MAX_GAP`` per word."""
        offsets = Counter()
        cells = (cell for row in self.rows for cell in row)
        table_width = 0
        for column, colspan, lines in sorted(cells, key=lambda cell: cell[0] + cell[1]):
            width = max(map(len, lines)) + 2 if lines else 0
            table_width = offsets[column + colspan] = max(
                table_width, offsets[column] + width
            )
        max_gap = (
            _MAX_GAP
            if table_width > _MAX_GAP and self._is_sparse(offsets)
            else table_width
        )
        for segments in self._placed(offsets):
            line = StringIO()
            for offset, text in segments:
                gap = min(offset - line.tell(), max_gap)
                line.write(" " * max(gap, 2 if line.tell() else 0) + text)
            yield line.getvalue()

    def _mark(self, start: int, end: int, taken: bool) -> None:
        low = bisect_left(self._taken, start)
        high = bisect_right(self._taken, end)
        self._taken[low:high] = [start] * (low % 2 != taken) + [end] * (
            high % 2 != taken
        )

    def _placed(self, offsets: Counter) -> Iterator[list[tuple[int, str]]]:
        """Yield the ``(column offset, text)`` segments of each output line."""
        for row in self.rows:
            height = max((len(cell_lines) for _, _, cell_lines in row), default=0)
            segments_by_line = [[] for _ in range(height)]
            for column, _, cell_lines in row:
                for segments, text in zip(segments_by_line, cell_lines):
                    if text:
                        segments.append((offsets[column], text))
            yield from segments_by_line

    def _is_sparse(self, offsets: Counter) -> bool:
        padding = n_words = 0
        for segments in filter(None, self._placed(offsets)):
            padding += segments[-1][0] - sum(len(text) for _, text in segments[:-1])
            n_words += sum(len(text.split()) for _, text in segments)
        return padding > _MAX_GAP * n_words


class _TextRenderer:
    def __init__(self, rules: dict[str, dict[str, str]]):
        self.flow = _LineWriter()
        self._rules = rules
        self._counters: list[Iterator[int] | None] = []
        self._grids: list[_TableGrid] = []

    def element(self, element: Element, inherited_style: dict[str, str]) -> Iterator:
        tag, attributes = element.tag, element.attributes
        style = self._style(element)
        display = style.pop(
            "display", "block" if tag in BLOCK_TAGS or tag == "caption" else "inline"
        )
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        if (
            tag in _HIDDEN_TAGS
            or is_closed_dialog
            or display == "none"
            or "hidden" in attributes
        ):
            return iter(())
        content = self._content(
            element, inherited_style | style if style else inherited_style
        )
        if tag == "br":
            self.flow.break_line()
        elif tag in _TABLE_LAYOUT_TAGS and len(self._grids) > _MAX_TABLE_DEPTH:
            return self._block(element, content)
        elif tag == "tr":
            self._grids[-1].start_row()
        elif tag in CELL_TAGS:
            return self._cell(element, content)
        elif tag == "table":
            return self._table(content)
        elif tag in LIST_TAGS:
            return self._list(element, content)
        elif tag == "option" or not display.startswith(("inline", "contents")):
            return self._block(element, content)
        return content

    def _style(self, element: Element) -> dict[str, str]:
        """Resolve styles in cascade order: defaults, tag, class and ID rules, then inline style."""
        attributes = element.attributes
        style = {"white-space": "pre"} if element.tag in ("pre", "textarea") else {}
        if self._rules:
            simple_selectors = [
                f".{name}" for name in (attributes.get("class") or "").split()
            ]
            simple_selectors.append(f"#{attributes.get('id') or ''}")
            selectors = (
                tag + suffix for suffix in simple_selectors for tag in ("", element.tag)
            )
            for selector in (element.tag, *selectors):
                style |= self._rules.get(selector, {})
        return (
            style | _parse_css_declarations(attributes["style"])
            if attributes.get("style")
            else style
        )

    def _content(self, element: Element, style: dict[str, str]) -> Iterator:
        is_collapsed = element.tag == "details" and "open" not in element.attributes
        is_visible = not is_collapsed and style.get("visibility") not in (
            "hidden",
            "collapse",
        )
        keep_spaces = style.get("white-space", "").startswith("pre")
        for child in element.children:
            if not isinstance(child, str):
                if not is_collapsed or child.tag == "summary":
                    yield self.element(child, style)
            elif is_visible:
                self.flow.write(child, keep_spaces)

    def _block(self, element: Element, content: Iterator) -> Iterator:
        writer = self.flow
        has_margin = element.tag in _MARGIN_TAGS
        writer.end_block(has_margin)
        indent = writer.indent
        marker = writer.marker
        n_lines_before = len(writer.lines)
        if element.tag == "li":
            writer.marker = (
                marker.ljust(len(indent))[-_MAX_INDENT:]
            ) + self._next_marker(element)
            writer.indent = " " * min(len(writer.marker), _MAX_INDENT)
        elif element.tag in ("blockquote", "dd"):
            writer.indent = (indent + "    ")[:_MAX_INDENT]
        yield from content
        writer.end_block(has_margin)
        writer.indent, writer.marker = indent, (
            marker if len(writer.lines) == n_lines_before else ""
        )

    def _list(self, element: Element, content: Iterator) -> Iterator:
        self.flow.end_block(spaced=not self._counters)
        self._counters.append(
            count(_get_int_attribute(element, "start", 1))
            if element.tag == "ol"
            else None
        )
        yield from content
        self._counters.pop()
        self.flow.end_block(spaced=not self._counters)

    def _next_marker(self, item: Element) -> str:
        if not self._counters or self._counters[-1] is None:
            return "* "
        number = _get_int_attribute(item, "value", next(self._counters[-1]))
        self._counters[-1] = count(number + 1)
        return f"{number}. "

    def _table(self, content: Iterator) -> Iterator:
        """Render a table, placing its caption and any text outside the cells above the rows."""
        self.flow.end_block(spaced=True)
        self._grids.append(_TableGrid())
        yield from content
        self.flow.end_block(spaced=False)
        self.flow.write("\n".join(self._grids.pop().lines()), keep_spaces=True)
        self.flow.end_block(spaced=True)

    def _cell(self, element: Element, content: Iterator) -> Iterator:
        parent_writer, self.flow = self.flow, _LineWriter(_CELL_WIDTH)
        yield from content
        self._grids[-1].add(element, self.flow.finish())
        self.flow = parent_writer
