"""Tests for main text extraction: removing site templates and boilerplate from synthetic pages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.llm.page_layout import PageLayout
from daybook.llm.site_templates import (
    extract_main_text,
    learn_templates,
    remove_templates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import assert_columns_preserved

PAGE_SCHEMA = "url string, html string, expected string"


def make_unlabelled_page(content: str) -> str:
    """Return an HTML page with no semantic markup identifying its main content."""
    return f"<div>Our motto</div><div><p>{content}</p><p>Follow us</p></div><div><b>Imprint</b></div>"


def assert_templates_are_per_host(spark) -> None:
    def with_boilerplate(content: str) -> str:
        return f"Our motto\n{content}\nFollow us\nImprint"

    html_contents = [f"Story {n} <b>bold</b>" for n in range(30)]
    plain_texts = [
        content.replace("<b>", "").replace("</b>", "") for content in html_contents
    ]
    rows = [
        (f"http://Big.test/{n}", make_unlabelled_page(html_contents[n]), plain_texts[n])
        for n in range(30)
    ]
    rows += [
        (f"https://big.test?{n}", f"<p>{n}</p><p>Rare</p>", str(n)) for n in range(4)
    ]
    rows += [
        (f"https://big.test#{n}", f"<p>{n}</p><p>Twice</p>", f"{n}\nTwice")
        for n in range(2)
    ]
    rows += [
        (
            f"http://small.test/{n}",
            make_unlabelled_page(str(n)),
            with_boilerplate(str(n)),
        )
        for n in range(2)
    ]
    rows += [
        ("http://copies.test/", make_unlabelled_page("Same"), with_boilerplate("Same"))
    ] * 5
    rows += [
        (None, make_unlabelled_page(str(n)), with_boilerplate(str(n))) for n in range(5)
    ]
    rows += [("http://big.test/", None, ""), ("no host", "", "")]
    rows += [
        (
            "http://big.test/long",
            make_unlabelled_page("word " * 400_000),
            ("word " * 400_000)[:-1],
        )
    ]

    conflicting_columns = "host", "template", "found", "fields"
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    pages_df = pages_df.withColumns(
        dict.fromkeys(("text", *conflicting_columns), F.lit("own"))
    )
    actual = extract_main_text(pages_df, learn_templates(pages_df)).collect()
    assert_same_rows([(row.url, row.html, row.text) for row in actual], rows)
    assert {
        row.n_template_subtrees for row in actual if row.text.startswith("Story")
    } == {3}
    assert_columns_preserved(actual, *conflicting_columns)
    assert_same_rows(remove_templates(pages_df).collect(), actual)


def test_removes_recurring_subtrees_per_host(spark):
    assert_templates_are_per_host(spark)


def test_removes_recurring_subtrees_with_skewed_host(spark, as_if_large):
    assert_templates_are_per_host(spark)


def test_learns_template_from_three_pages_regardless_of_host_size(spark):
    rows = [
        (f"http://a.test/{n}", f"<p>Story {n}</p>", f"Story {n}") for n in range(200)
    ]
    rows += [
        (f"http://a.test/{content}", make_unlabelled_page(content), content)
        for content in "xyz"
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    actual = extract_main_text(pages_df, learn_templates(pages_df)).collect()
    assert_same_rows([(row.url, row.html, row.text) for row in actual], rows)


def test_removes_multiple_unlabelled_templates_per_host(spark, as_if_large):
    page_html = "<div>Menu {0}</div><div><p>Story {1}</p></div><div>Imprint {0}</div>"
    rows = [
        (f"http://a.test/{n}", page_html.format(n % 5, n), f"Story {n}")
        for n in range(40)
    ]
    rows += [("http://b.test/", page_html.format(0, 0), "Menu 0\nStory 0\nImprint 0")]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    actual = extract_main_text(pages_df, learn_templates(pages_df)).collect()
    assert_same_rows([(row.url, row.html, row.text) for row in actual], rows)
    assert sorted(row.n_template_subtrees for row in actual) == [0] + [2] * 40


def test_removes_recurring_div_but_keeps_recurring_paragraph_in_article(spark):
    page_html = "<article><h1>{}</h1><p>Common line</p><div>Support us</div></article>"
    pages_df = spark.createDataFrame(
        [("http://a.test/", page_html.format(title), None) for title in "xyz"],
        PAGE_SCHEMA,
    )
    texts = sorted(
        row.text
        for row in extract_main_text(pages_df, learn_templates(pages_df)).collect()
    )
    assert texts == [f"{title}\nCommon line" for title in "xyz"]


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert extract_main_text(pages_df, learn_templates(pages_df)).collect() == []
    assert remove_templates(pages_df).collect() == []


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p> a \n\t b&nbsp;</p><p></p><P>c<i>d</i> e</P>", "a b\ncd e"),
        ("<p>&lt;b&gt; &amp;amp; &#x41;&#66; &am 1 < 2</p>", "<b> &amp; AB &am 1 < 2"),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>c -->a",
            "a",
        ),
        ("<article><p><b>one<br><p>two</article>after", "one\ntwo"),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ('<p title="a > b">text</p><p class="ad">buy<p>more', "text\nmore"),
        (
            "<header><h1>Site</h1></header><nav>n</nav>a<aside>s</aside><footer>f</footer>",
            "a",
        ),
        (
            "<article><header><h1>Title</h1></header>a<form>Email</form></article>",
            "Title\na",
        ),
        ("<form><div class='with-sidebar'><main>a</main>b</div></form>", "a"),
        (
            "<div>story</div><div id=comments><article>a much longer remark</article></div>",
            "story",
        ),
        (
            "<div class='cookie-bar'>We use</div><p hidden>h</p><p style='display: none'>d</p>a",
            "a",
        ),
        (
            "<div><a>Home</a> <a>About</a></div><p>See <a>this</a> page</p>",
            "See this page",
        ),
        ("<div>" * 50_000 + "deep &#" + "9" * 5000, "deep \ufffd"),
        ("<b><p>one</b> line</p>", "one line"),
        (
            "<article><h2 id=related-work>a</h2><pre><i class=comment>b</i></pre></article>",
            "a\nb",
        ),
        (
            "<div>Buy</div><div><h1>T</h1><p>the story</p></div><div>Wow</div>",
            "T\nthe story",
        ),
        (
            "<div><h1>T</h1><p>lead</p></div><div><p>the story</p></div>",
            "T\nlead\nthe story",
        ),
        (
            "<article><h1>T</h1>the story<article>Wow</article></article>",
            "T\nthe story",
        ),
        ("cut <a href='", "cut"),
    ],
    ids=range(19),
)
def test_extracts_main_text_from_markup_without_templates(markup, text):
    assert PageLayout(markup).main_text() == (text, 0)


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"& !-x", "p", "li", "<div>", "</div>", "script", "<!--"]
        )
    )
)
def test_malformed_html_yields_normalized_text(fragments):
    text, _ = PageLayout("".join(fragments)).main_text()
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())
