"""Tests for HTML text extraction on synthetic pages, many of them deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from revmatch.llm import queries
from revmatch.llm.html_text import extract_text, render
from revmatch.sources.tables import small_table
from tests.llm.support import many_examples, read_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

LAYOUT_CASES = {
    "<h1>T</h1><p>a\n  <b>b</b>c<p>d<div>e</div><div>f</div>": "T\n\na bc\n\nd\n\ne\nf",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<b><p>one</b> line": "one line",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "&lt;&copy;&nbsp;x &amp y < 3": "<©\u00a0x & y < 3",
    "x<pre>\n a\n\n  b\n</pre>y": "x\n\n a\n\n  b\n\ny",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li><li>e</ul>f": (
        "* a\n  9. b\n  10. c\n      d\n* e\n\nf"
    ),
    "<ol><li value=4>a<li>b": "4. a\n5. b",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "<table><caption>T<tr><th>Item<th>N<tr><td>Longer<td>22</table>": "T\nItem    N\nLonger  22",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one": "a  b  c\n   wide one",
    "<table><tr><td>a<br>bb<td>c<tr><td>中文<td>d<tr><td><td>e": "a     c\nbb\n中文  d\n      e",
    "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table>": "a  b   c\n   dd  e",
    "<table>stray<form><tr><td>a</div></table>b": "stray\na\n\nb",
}

VISIBILITY_CASES = {
    "<head><title>no</title><style>p{}</style><script>'</p>no'</script><p>yes<!-- no -->": "yes",
    "<p hidden>no<p>yes": "yes",
    "<ul><li style='color:red; DISPLAY : none'>no<li>yes": "* yes",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>": "yes",
    "<span hidden><div>no</span>yes": "yes",
    "<details><summary>yes</summary>no<p>no</details><details open>too": "yes\ntoo",
    "<template><p>no</template><dialog>no</dialog><noscript><p>no</noscript>yes": "yes",
    "yes<a href='cut off": "yes",
    "yes<!-- never <b>closed": "yes",
    "<![bogus]><?php no ?>yes": "yes",
}


@pytest.mark.parametrize(
    ("page", "expected"), [*LAYOUT_CASES.items(), *VISIBILITY_CASES.items()]
)
def test_render_returns_expected_text(page, expected):
    assert render(page) == expected


TAGS = "a b blockquote br caption dd div h1 li ol p pre select option table tbody td tr ul".split()


@many_examples
@given(st.lists(st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS))))
def test_arbitrary_nesting_renders_each_word_once(tags):
    page = "".join(f"<{slash}{tag}> w{n} " for n, (slash, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)))) == list(
        range(len(tags))
    )


@many_examples
@given(
    st.lists(
        st.sampled_from([*"<>/!-[]?&#;='\" xa1", "<td", "<script", "CDATA", "9" * 5000])
    )
)
def test_malformed_markup_does_not_raise(parts):
    assert isinstance(render("".join(parts)), str)


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b>", "<p><b>"]
)
def test_deep_nesting_preserves_visible_text(opening):
    rendered = render(f"{opening}word " * 5000 + "<i hidden>secret")
    assert rendered.count("word") == 5000 and "secret" not in rendered


def test_decodes_numeric_character_references_of_any_length():
    assert render(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, None), (1, ""), (2, "<p>a"), (2, "<p>a"), (3, "<p>b" * 50_000)]
    pages_df = with_conflicting_columns(
        small_table(spark, rows, "page_id long, html string"), "text"
    )
    assert collect_sorted_rows(extract_text(pages_df), "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join("b" * 50_000)),
    ]
    assert extract_text(pages_df.limit(0)).collect() == []


def test_query_extracts_all_body_text(spark, corpus):
    text_by_page = dict(
        queries.page_texts(spark, corpus).select("page_id", "text").collect()
    )
    for page in read_rows(corpus, "pages"):
        body = html.unescape(re.sub("<[^>]*>", "", page["html"].partition("<body>")[2]))
        assert re.sub(r"[\s*]", "", text_by_page[page["page_id"]]) == re.sub(
            r"[\s*]", "", body
        )
