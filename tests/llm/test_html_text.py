import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsmelt.llm import queries
from starsmelt.llm.html_text import render

PAGES = {
    "inline spacing": (
        "<p> one <b>two</b><i>three </i>\n <a>four</a>&nbsp;&amp; 1 < 2",
        "one twothree four & 1 < 2",
    ),
    "block spacing": (
        "<h1>A</h1><p>b<p>c<div>d</div><div>e<br>f<br><br>g</div>",
        "A\n\nb\n\nc\n\nd\ne\nf\n\ng",
    ),
    "head": (
        '<!DOCTYPE html><head><title>a<b></title><script>x="</p>"</SCRIPT ><!-- <p>c -->seen',
        "seen",
    ),
    "attributes": ("<a title='a>b' href=\"x>y\" data=z>link</a><!-->!", "link!"),
    "hidden": (
        '<p hidden>a<p style="color:red; DISPLAY : none">b<p>c<template>d</template><dialog>e</dialog>',
        "c",
    ),
    "visibility": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b></div>',
        "b",
    ),
    "style sheet": (
        "<style>.ad,#x{display:none} @media print{p{display:none}}</style><p class='big ad'>a<p id=x>b<p>c",
        "c",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
        "a\nc\nd",
    ),
    "lists": (
        "<ol start=9><li>a<li>b<ul><li>c<br>d<li>e</ul><li hidden>x<li>f<li value=2>g</ol>h",
        "9. a\n10. b\n    * c\n      d\n    * e\n11. f\n2. g\n\nh",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "preformatted": (
        "a<pre>\n  x &lt; 1\r\n\n    <b>y</b>  z\n</pre>b",
        "a\n\n  x < 1\n\n    y  z\n\nb",
    ),
    "misnested": ("<b>a<p>b</b>c</p></i></div>d", "a\n\nbc\n\nd"),
    "table": (
        "<table><caption>Stock<thead><th>Item<th>Units<tbody><tr><td>日本茶<td align=right>7<tr hidden><td>x</table>",
        "Stock\nItem    Units\n日本茶      7",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<br>c<td>d<tr><td colspan=2>wide cell<td>e<tr><td>f<td><td>g</table>",
        "a  b  d\n   c\n   wide cell  e\nf     g",
    ),
    "nested table": (
        "<table><td><table><td>a<td>b<tr><td>c</table><td>d</table>",
        "a  b  d\nc",
    ),
    "unfinished": ("a<script>b", "a"),
}

TAGS = "p div b ul ol li table tr td th tbody caption form pre h1 h2 a dl dd br select option svg".split()


@pytest.mark.parametrize("name", PAGES)
def test_renders_expected_layout(name):
    html, expected_text = PAGES[name]
    assert render(html) == expected_text


@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [""] * 20
        ),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(tag or f" word{index} " for index, tag in enumerate(tags))
    words = [word for word in render(html).split() if word.startswith("word")]
    assert sorted(words) == sorted(
        f"word{index}" for index, tag in enumerate(tags) if not tag
    )


@pytest.mark.parametrize(
    "part",
    ["<div>x ", "<table><td>x ", "<ul><li>x ", "<b>x </i>", "<td>x", "<tr><td>x"],
)
def test_renders_deeply_nested_and_wide_pages(part):
    assert render("<table>" + part * 3000).count("x") == 3000


@pytest.mark.parametrize(
    "html", ["<!--" * 50_000, '<a b="' * 50_000, "<" * 50_000, f"&#{'9' * 50_000};"]
)
def test_pathological_markup_does_not_raise(html):
    assert render(f"start {html}").startswith("start")


def test_query_keeps_articles_and_drops_scripts(spark, folder):
    rows = queries.html_extraction(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert all(
        row.text.startswith("* ") and "©" in row.text and "track(" not in row.text
        for row in rows
    )
