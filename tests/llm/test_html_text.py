"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gradatlas.llm.html_text import extract_visible_text, with_visible_text
from gradatlas.llm.queries import run_page_texts
from tests.llm.corpus import add_conflicting_columns
from tests.support import (
    assert_rows_equal,
    frame,
    get_physical_plan,
    read_records,
    collect_tuples,
)

CASES = {
    "<h1>Title</h1><p>One\n  two<br>three<p>Four</p><div>a</div><div>b</div>": (
        "Title\n\nOne two\nthree\n\nFour\n\na\nb"
    ),
    "un<b>believ</b>able <i> so</i> &amp; &#233;&nbsp;1 < 2": "unbelievable so & é\xa01 < 2",
    "a<br><br>b</br>c</p>d": "a\n\nb\nc\n\nd",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<p>x</p><pre>\n  keep   this\n\nand\tthis</pre>y": "x\n\n  keep   this\n\nand\tthis\n\ny",
    "<ul><li>a<li>b<br>c<ol start=9><li>d<li>e<li value=2>f</ol><li></ul>g": (
        "* a\n* b\n  c\n  9. d\n  10. e\n  2. f\n\ng"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": (
        "term\n    meaning\nnext\n\n    said"
    ),
    "<table><caption>Sizes</caption><th>Name<th>n<tr><td>Al<td>1<br>22<tr><td><td>3</table>": (
        "Sizes\nName  n\nAl    1\n      22\n      3"
    ),
    "<table><tr><td rowspan=2>a<td colspan=2>a wide cell<td>z<tr><td>b<td>c<td>d</table>": (
        "a  a wide cell  z\n   b  c         d"
    ),
    "<table>astray<tr><td><table><tr><td>in<td>ner</table><td>out</table><td>loose": (
        "astray\nin  ner  out\n\nloose"
    ),
    '<head><title>t</title><script>a="</p><p>b"</script><meta x><!-- c --><p>seen': "seen",
    "<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c</span><template>d</template>": "b",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<style>.ad,#x{display:none} @media print{p{display:none}}</style>"
    "<p class='a ad'>a<p id=x>b<p>c": "c",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<ul><li hidden>a<li>b</ul><svg><title>c</title><path/><text>d</text></svg><![x]>": "* b\n\nd",
}

TAGS = "p div b ul ol li table tbody tr td th caption pre br h1 dd a option select svg".split()


@pytest.mark.parametrize("page", CASES, ids=range(len(CASES)))
def test_layout_and_visibility(page):
    assert extract_visible_text(page) == CASES[page]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<{}>", "</{}>", "<{}/>"]), st.sampled_from(TAGS))
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    page = "".join(
        f"{template.format(tag)} w{n} " for n, (template, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", extract_visible_text(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<b>", "<div>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deep_nesting_avoids_recursion_limit_and_bounds_output_size(opening):
    text = extract_visible_text(f"{opening}x " * 3000)
    assert text.count("x") == 3000 and len(text) < 50 * 3000


def test_renders_edge_case_rows_without_shuffle(spark):
    long_html = "<p>paragraph" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, long_html),
    ]
    pages_df = add_conflicting_columns(
        frame(spark, "page_id bigint, html string", rows)
    )
    result_df = with_visible_text(pages_df.withColumn("text", lit(0)))
    assert result_df.columns == [
        *pages_df.columns,
        "text",
    ] and "Exchange" not in get_physical_plan(result_df)
    texts = ["", "", "a", "b", "b", "\n\n".join(["paragraph"] * 100_000)]
    assert_rows_equal(
        result_df.select("page_id", "text"), zip((row[0] for row in rows), texts)
    )
    assert_rows_equal(with_visible_text(frame(spark, "html string", [])), [])


def test_extracted_words_match_html_body_on_sample_data(spark, tables):
    texts = {
        page_id: text
        for page_id, _, text in collect_tuples(run_page_texts(spark, tables))
    }
    for page in read_records(tables, "pages"):
        body = page["html"].partition("<body>")[2].replace("<li>", "* ")
        assert (
            texts[page["page_id"]].split()
            == html.unescape(re.sub("<.*?>", " ", body)).split()
        )


def test_output_size_is_linear_for_wide_and_tall_table_row():
    def render_table(size):
        return extract_visible_text(
            "<table><tr>" + "<td>cell" * size + "<td>" + "line<br>" * size
        )

    assert render_table(4000).split() == ["cell"] * 4000 + ["line"] * 4000
    assert len(render_table(4000)) < 2.1 * len(render_table(2000))


def extract_table_lines(*rows):
    return extract_visible_text(
        "<table>" + "".join(f"<tr>{row}" for row in rows)
    ).split("\n")


def test_wraps_wide_cell_within_column():
    full_line = " ".join(["word"] * 16)
    lines = extract_table_lines(f"<td>{'word ' * 33}<td>A", "<td>short<td>B")
    assert lines == [f"{full_line}  A", full_line, "word", f"{'short':79}  B"]


@pytest.mark.parametrize(
    "cell",
    ["x" * 500, "<pre>" + "a  b" * 40, f"<table><td>{'x' * 60}<td>{'y' * 60}</table>"],
)
def test_unwrappable_content_widens_column(cell):
    first, second = extract_table_lines(f"<td>{cell}<td>A", "<td>short<td>B")
    assert first == f"{extract_visible_text(cell)}  A" and second.index(
        "B"
    ) == first.index("A")


def test_large_rowspan_and_colspan_preserve_column_alignment():
    lines = extract_table_lines(
        "<td rowspan=100>side<td>A", *["<td>A"] * 99, "<td>end<td>A"
    )
    assert [line.index("A") for line in lines] == [6] * 101
    lines = extract_table_lines("<td colspan=100>top<td>A", "<td>cell" * 100 + "<td>A")
    assert [line.index("A") for line in lines] == [600, 600]
