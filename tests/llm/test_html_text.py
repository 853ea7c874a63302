"""Test HTML-to-text rendering on handwritten pages and random markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bridgeflow.llm import queries
from bridgeflow.llm.html_text import extract_text, render
from tests.llm.samples import (
    assert_preserves_extra_columns,
    collect_ordered_by_doc_id,
    make_documents,
)

PAGES = {
    "block spacing": (
        "<h1>Head</h1><p>a  b\n<b>c</b>d</p><div>e</div><div><div>f</div></div>g<br>h<br><br>i",
        "Head\n\na b cd\n\ne\nf\ng\nh\n\ni",
    ),
    "implied ends": (
        "<p hidden>a<p>b<div>c</div><dl><dt>d<dd>e<dt>f</dl><h1>g<h2>h</h1>i",
        "b\n\nc\n\nd\n  e\nf\n\ng\n\nh\n\ni",
    ),
    "misnesting": ("<b><p>a</b> b</p></span></td>c</p>d", "a b\n\nc\n\nd"),
    "raw text": (
        "<script>x='</p><p>no'</script><style>p{}</STYLE >a < b<!-- <p>c --><?x?>",
        "a < b",
    ),
    "references": (
        f"&lt;b&gt; &amp;amp; &copy&#x41;&nbsp;&nbsp;z&#{'9' * 5000};",
        "<b> &amp; ©A  z\ufffd",
    ),
    "attributes": (
        '<a title=\'1>2\' href=x>a</a><p title="hidden">b</p><i class="open',
        "a\n\nb",
    ),
    "lists": (
        "<ol start=9><li>a<ul><li>b<li>c<br>d</ul><li hidden>x<li>e<li value=1>f</ol>",
        "9. a\n   - b\n   - c\n     d\n10. e\n1. f",
    ),
    "reversed list": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "preformatted": (
        "a<pre>\n  b  <i>c</i>\n\n d</pre><blockquote>e</blockquote>",
        "a\n\n  b  c\n\n d\n\n  e",
    ),
    "table": (
        "<table><caption>Cap<tr><th>Name<th>Sum<tr><td>Al<td align=right>7"
        "<tr><td>漢字語<td>1234</table>",
        "Cap\nName    Sum\nAl         7\n漢字語  1234",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<br>bb<td>c<td>y</table>",
        "a  wide cell  z\n   b   c      y\n   bb",
    ),
    "row groups and stray text": (
        "<table><tfoot><td>c<tbody><tr><td>b</td>out<tr hidden><td>x<thead><td>a</table>",
        "out\na\nb\nc",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f",
        "a  b   c  f\n   dd  e",
    ),
    "hidden": (
        "a<span style='DISPLAY: none'>x<b style='display:block'>x</b></span>"
        "<template><p>x</template><dialog>x</dialog><noscript>x</noscript>"
        "<svg><title>x</title><path/></svg>b"
        "<details><summary>c</summary>x</details><details open>d</details>",
        "ab\nc\nd",
    ),
    "visibility": (
        "<p style=visibility:hidden>x<b style='visibility: visible'>a</b>x",
        "a",
    ),
    "style sheet": (
        "<p class='k off'>x<p class=off id=on>a<p class=print>b<i>x</i>"
        "<p class=off style=display:block>c"
        "<style>#on{display:block} .off, i {display:none}"
        "@media print{.print{display:none}}</style>",
        "a\n\nb\n\nc",
    ),
    "deep nesting": ("<div><b>" * 5000 + "a" + "<table><td>" * 500 + "b", "a\n\nb"),
}
TAGS = "a b br caption dd div form h1 li ol p pre span table tbody td tr ul".split()


@pytest.mark.parametrize("name", PAGES)
def test_rendering(name):
    page, expected_text = PAGES[name]
    assert render(page) == (None, expected_text)


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=40)
)
def test_random_markup_never_drops_or_duplicates_words(tags):
    _, text = render(
        "".join(f"<{slash}{tag}> w{n} " for n, (slash, tag) in enumerate(tags))
    )
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


def test_handles_edge_case_rows(spark):
    pages = [None, "", "<", *["<title> A\n&amp; B </title>x"] * 2, "<p>word" * 50_000]
    result = extract_text(make_documents(spark, pages).selectExpr("*", "text AS html"))
    assert collect_ordered_by_doc_id(result, "text") == [
        "",
        "",
        "<",
        "x",
        "x",
        "\n\n".join(["word"] * 50_000),
    ]
    assert collect_ordered_by_doc_id(result, "title") == [
        None,
        None,
        None,
        "A & B",
        "A & B",
        None,
    ]
    assert_preserves_extra_columns(result)
    assert extract_text(make_documents(spark, []), html="text").isEmpty()


def test_query_preserves_all_words_in_sample_pages(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    text_by_id = dict(
        queries.page_texts(spark, str(input_dir)).select("page_id", "text").collect()
    )
    for page in spark.read.parquet(f"{input_dir}/pages.parquet").collect():
        body = html.unescape(re.sub("<[^>]*>", " ", page.html.partition("<body>")[2]))
        assert re.findall(r"\w+", text_by_id[page.page_id]) == re.findall(r"\w+", body)
