"""Parse HTML into an element tree, inferring optional tags that were omitted."""

from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
    ),
    tag_set(
        "figure footer form header hgroup hr legend li main nav p pre section summary table"
    ),
)
CELL_TAGS = tag_set("td th")
_ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
_TABLE_PART_TAGS = CELL_TAGS | _ROW_GROUP_TAGS | tag_set("caption colgroup tr")
_FOREIGN_TAGS = tag_set("math svg")
_TABLE_SCOPE = tag_set("table template")
_SCOPE = CELL_TAGS | _TABLE_SCOPE | tag_set("button caption object")
_ITEM_SCOPE = _SCOPE | BLOCK_TAGS - tag_set("address div p")
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS

# Maps a start tag to the open tags it implicitly closes and the scope tags that bound the search.
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _INLINE_SCOPE),
    "li": (tag_set("li"), _ITEM_SCOPE),
    "option": (tag_set("option"), _SCOPE),
    "optgroup": (tag_set("optgroup option"), _SCOPE),
    "tr": (_TABLE_PART_TAGS - _ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(tag_set("dd dt"), (tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(tag_set("rp rt"), (tag_set("rp rt"), _SCOPE)),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | tag_set("caption colgroup"), _TABLE_SCOPE)),
    **dict.fromkeys(
        _ROW_GROUP_TAGS | tag_set("caption colgroup"), (_TABLE_PART_TAGS, _TABLE_SCOPE)
    ),
}

# These are implicit in every page. Head content is invisible regardless of where it appears.
_DOCUMENT_TAGS = tag_set("body head html")


class Element:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


def parse_html(html: str) -> tuple[Element, str]:
    """Parse a page and return its body element and concatenated style sheets."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    )
    builder = _TreeBuilder()
    # Marked sections are comments outside XML, but some HTMLParser versions reject them.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    return builder.body, "".join(builder.style_sheets)


class _TreeBuilder(HTMLParser):
    """Tree builder that indexes open tags' depths to parse in linear time at any nesting depth."""

    def __init__(self):
        super().__init__()
        self.body = Element("body", {})
        self.style_sheets: list[str] = []
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _DOCUMENT_TAGS or (
            tag in _TABLE_PART_TAGS and "table" not in self._depths
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            while self._close(tags_to_close, scope_tags):
                pass
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE)
        elif tag in CELL_TAGS and self._deepest(("tr",)) < self._deepest(("table",)):
            self.handle_starttag("tr", [])

        element = Element(tag, dict(reversed(attrs)))
        self._open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if self._open[-1].tag == tag and (
            tag not in BLOCK_TAGS or self._deepest(_FOREIGN_TAGS)
        ):
            self._close((tag,), ())

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag(tag, [])
        elif tag == "p" and not self._close(("p",), _SCOPE):
            self._open[-1].children.append(Element("p", {}))
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE)
        elif tag != "p":
            self._close((tag,), _SCOPE | LIST_TAGS if tag == "li" else _SCOPE)

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        parent.children.append(data)
        if parent.tag == "style" and parent.attributes.get("media") in (
            None,
            "all",
            "screen",
        ):
            self.style_sheets.append(data)

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost element matching ``tags`` and its descendants, if it is in scope."""
        depth = self._deepest(tags)
        if not depth or (
            depth < len(self._open) - 1 and depth < self._deepest(scope_tags)
        ):
            return False
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
        return True

    def _deepest(self, tags: Iterable[str]) -> int:
        return max([0, *[self._depths[tag][-1] for tag in tags if tag in self._depths]])
