"""Extract links from a site's directory listing page.

Spark's ``xpath`` needs well-formed XML, which these pages are not, so the HTML is parsed on the
executors with the standard library.
"""

import sys
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from gradatlas.runtime.sizing import repartition_for_parallelism

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The HTML elements that have no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_LINK_PARENTS = ["table", "tr", "td"]
_RESULT_ARROW_TYPE = pa.struct(
    [("hrefs", pa.list_(pa.string())), ("error", pa.string())]
)


def with_table_links(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace ``html_column`` with ``hrefs`` (the links in the table's body rows) and ``error``.

    Only anchors matching ``table > tr > td > a`` in rows without a header cell are extracted.
    Pages with the error ``no_table``, ``many_tables`` or ``no_href`` return no links.
    """
    # Marked nondeterministic so that a later filter does not make Spark parse each page twice.
    parse_udf = arrow_udf(
        _parse_pages, "hrefs array<string>, error string"
    ).asNondeterministic()
    passthrough_columns = [name for name in pages.columns if name != html_column]
    parsed_df = repartition_for_parallelism(pages).withColumn(
        "_read", parse_udf(make_valid_utf8(html_column))
    )
    return parsed_df.select(*passthrough_columns, "_read.*")


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_links(page.as_py() or "") for page in pages], _RESULT_ARROW_TYPE
    )


def extract_page_links(html: str) -> tuple[list[str], str | None]:
    """Return ``(hrefs, None)`` for a valid page, or ``([], error)`` for an invalid one."""
    parser = _ListingPageParser()
    parser.feed(html)
    if parser.tables != 1:
        return [], "many_tables" if parser.tables else "no_table"
    hrefs = [href for row in parser.rows if not row.is_header for href in row.hrefs]
    return ([], "no_href") if None in hrefs else (hrefs, None)


@dataclass
class _TableRow:
    depth: int
    is_header: bool = False
    hrefs: list[str | None] = field(default_factory=list)


class _ListingPageParser(HTMLParser):
    """Collects table rows and links from the tags as written, without inferring omitted tags."""

    def __init__(self):
        super().__init__()
        self.tables = 0
        self.rows: list[_TableRow] = []
        self._row: _TableRow | None = None
        self._open: list[str] = []
        self._open_count = Counter()

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        if tag == "table":
            self.tables += 1
        elif tag == "tr" and self._open[-1:] == ["table"]:
            self._row = _TableRow(depth=len(self._open))
            self.rows.append(self._row)
        elif tag == "th" and self._row:
            self._row.is_header = True
        elif tag == "a" and self._row and self._open[-3:] == _LINK_PARENTS:
            self._row.hrefs.append(
                {name: value or "" for name, value in attrs}.get("href")
            )
        self._open.append(tag)
        self._open_count[tag] += 1

    def handle_endtag(self, tag):
        if not self._open_count[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop()
            self._open_count[closed_tag] -= 1
        if self._row and len(self._open) <= self._row.depth:
            self._row = None

    def parse_marked_section(self, i, report=True):
        # The base class raises on an unrecognized "<![" section; browsers treat it as a comment.
        return self.parse_bogus_comment(i, report)
