"""Slow, pure-Python reference implementations that compute expected results independently."""

import gzip
import html
import re
import string
import zlib
from dataclasses import dataclass, field
from functools import cached_property

from tests.support import read_records

FILE_NAME = "/all/earnings_all.csv.gz"
REQUIRED_COLUMNS = {
    "crosswalk": {"opeid", "ipedsmatch", "source"},
    "locations": {"unitid", "name", "stfip", "lat", "lon"},
}

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def parse_csv(text: str) -> list[list[str]]:
    """Parse CSV text with a character-by-character state machine."""
    text = re.sub("\r\n?", "\n", text.removeprefix("\N{BYTE ORDER MARK}"))
    records, fields, state = [], [""], "line start"
    for char in text:
        if state == "quoted":
            if char == '"':
                state = "after quote"
            else:
                fields[-1] += char
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        elif char == ",":
            fields.append("")
            state = "field start"
        elif char == "\n":
            if state != "line start":
                records.append(fields)
            fields, state = [""], "line start"
        else:
            fields[-1] += char
            state = "plain"
    return records if state == "line start" else [*records, fields]


@dataclass
class ParsedFile:
    status: str
    header: list[str] = field(default_factory=list)
    rows: list[list[str]] = field(default_factory=list)

    @property
    def records(self) -> list[dict]:
        return [dict(zip(self.header, row)) for row in self.rows]


def parse_file(content: bytes | str | None) -> ParsedFile:
    if not content:
        return ParsedFile("no_content")
    try:
        text = (
            content if isinstance(content, str) else gzip.decompress(content).decode()
        )
    except (OSError, EOFError, zlib.error):
        return ParsedFile("bad_gzip")
    except UnicodeDecodeError:
        return ParsedFile("bad_encoding")
    records = parse_csv(text)
    if not records:
        return ParsedFile("no_header")
    header = [name.translate(_ASCII_LOWER) for name in records[0]]
    if len(set(header)) != len(header):
        return ParsedFile("repeated_column")
    is_ragged = any(len(record) != len(header) for record in records)
    return ParsedFile("ragged" if is_ragged else "ok", header, records[1:])


@dataclass
class Element:
    tag: str
    attributes: str = ""
    children: list["Element"] = field(default_factory=list)

    def direct(self, tag: str) -> list["Element"]:
        return [child for child in self.children if child.tag == tag]

    def below(self, tag: str) -> list["Element"]:
        return self.direct(tag) + [
            node for child in self.children for node in child.below(tag)
        ]


def parse_page(markup: str | None) -> tuple[list[str], str | None]:
    """Parse a listing page into an element tree and return ``(hrefs, error)`` for its table."""
    markup = re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", markup or "")
    stack = [Element("")]
    for closing, tag, attributes in re.findall(r"<(/?)([A-Za-z]\w*)([^>]*)>", markup):
        tag = tag.lower()
        if not closing:
            stack[-1].children.append(Element(tag, attributes))
            if tag not in ("img", "hr", "br"):
                stack.append(stack[-1].children[-1])
        elif depths := [
            depth for depth, element in enumerate(stack) if element.tag == tag
        ]:
            del stack[depths[-1] :]

    tables = stack[0].below("table")
    if len(tables) != 1:
        return [], "many_tables" if tables else "no_table"
    matches = [
        re.search(r"""(?is)\shref=(["'])(.*?)\1""", anchor.attributes)
        for row in tables[0].direct("tr")
        if not row.below("th")
        for cell in row.direct("td")
        for anchor in cell.direct("a")
    ]
    return (
        ([html.unescape(m[2]) for m in matches], None)
        if all(matches)
        else ([], "no_href")
    )


def recency(download: dict) -> tuple:
    return download["fetched_at"], download["file_id"]


class RawInput:
    """Parsed contents of the three raw tables in a data directory."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.pages = read_records(data_dir, "listing_pages")
        for page in self.pages:
            page["hrefs"], page["error"] = parse_page(page["html"])
            labels = (
                h[:-1] for h in page["hrefs"] if re.fullmatch("R[0-9]{4}Q[1-4]/", h)
            )
            page["releases"] = {
                page["url"] + label + FILE_NAME: label for label in labels
            }
        self.downloads = sorted(read_records(data_dir, "release_files"), key=recency)
        self.lookups = read_records(data_dir, "lookup_files")
        for file_row in self.downloads + self.lookups:
            file_row["file"] = parse_file(file_row["content"])

    @cached_property
    def manifest(self) -> dict[str, tuple[str, str]]:
        return {
            url: (page["url"], label)
            for page in self.pages
            for url, label in page["releases"].items()
        }

    @cached_property
    def current_pages(self) -> dict[str, dict]:
        sorted_pages = sorted(
            self.pages, key=lambda page: (page["fetched_at"], page["page_id"])
        )
        return {page["url"]: page for page in sorted_pages if not page["error"]}

    @cached_property
    def newest_good(self) -> dict[str, dict]:
        return {d["url"]: d for d in self.downloads if d["file"].status == "ok"}

    @cached_property
    def chosen(self) -> dict[tuple[str, str], dict]:
        matched_urls = self.manifest.keys() & self.newest_good.keys()
        return {
            self.manifest[url]: self.newest_good[url] for url in sorted(matched_urls)
        }

    @cached_property
    def history(self) -> list[dict]:
        return [
            {**record, "site": site, "vintage": vintage}
            for (site, vintage), download in self.chosen.items()
            for record in download["file"].records
        ]

    def lookup(self, kind: str) -> list[dict]:
        return [
            {**record, "file_id": file_row["file_id"]}
            for file_row in self.lookups
            if file_row["kind"] == kind
            and file_row["file"].status == "ok"
            and REQUIRED_COLUMNS[kind] <= set(file_row["file"].header)
            for record in file_row["file"].records
        ]


def find_connected_components(edges) -> set[frozenset]:
    """Return the connected components of a small graph."""
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())
