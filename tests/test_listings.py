import pytest

from gradatlas.sources.listings import extract_page_links


def table(rows: str) -> str:
    return f"<table>{rows}</table>"


def cell(content: str) -> str:
    return table(f"<tr><td>{content}</td></tr>")


@pytest.mark.parametrize(
    ("markup", "links"),
    [
        (cell('<a href="a">x</a><a href="b"></a><a href="a"></a>'), ["a", "b", "a"]),
        (cell('<img src="up.gif"><br/><a href="a">x</a>'), ["a"]),
        (cell("<A class=x HREF=' a&amp;b&#47; '>x</A>"), [" a&b/ "]),
        (cell('<a href="">x</a><a href>y</a>'), ["", ""]),
        (cell('<b><a href="a">x</a></b>'), []),
        (cell('<b><i></b></span><a href="a">x</a>'), ["a"]),
        (cell('<a href="a"><a href="inside">'), ["a"]),
        (cell('<a href="a"></a><td><a href="in an unclosed cell"></a>'), ["a"]),
        (
            cell('<!-- <table> --><script>"<table>"</script><![odd]><a href="a"></a>'),
            ["a"],
        ),
        (cell('<a href="a"></a>') + '<a href="outside"></a><a>', ["a"]),
        (table('<tbody><tr><td><a href="a"></a></td></tr></tbody>'), []),
        (
            table(
                "<tr><td><a></a></td><td><b><th></th></b></td></tr><tr><td><a href=a></a>"
            ),
            ["a"],
        ),
        (table('<tr><td><a href="a"></a></td></tr><th></th>'), ["a"]),
        (table('<tr><td><a href="a"></a></td><tr><th>in an unclosed row</th>'), []),
        ('<table><tr><td><a href="a">', ["a"]),
    ],
)
def test_extracts_links_from_table_cells(markup, links):
    assert extract_page_links(markup) == (links, None)


@pytest.mark.parametrize(
    ("markup", "error"),
    [
        ("", "no_table"),
        ("<!-- <table></table> -->", "no_table"),
        (table("") * 2, "many_tables"),
        (cell("<a>x</a>" + table("")), "many_tables"),
        (cell('<a href="a"></a><a name="end"></a>'), "no_href"),
    ],
)
def test_invalid_pages_return_error_code(markup, error):
    assert extract_page_links(markup) == ([], error)
