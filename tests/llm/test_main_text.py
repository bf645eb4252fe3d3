"""Tests for article text extraction. All pages are synthetic, and many are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from talkshelf.llm import queries
from talkshelf.llm.main_text import extract_main_text, extract_article_text
from tests.llm import corpus
from tests.support import collect_records

FIRST_PARAGRAPH = "The river rose, slowly at first, and by noon it had covered the lower meadow and the road."
SECOND_PARAGRAPH = "Nobody was hurt, the miller said, although two carts, a boat and a fence were carried off."
BOILERPLATE = (
    "Buy now, pay later, and tell all your friends, neighbours, cousins and colleagues."
)
ARTICLE_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
)
ARTICLE_TEXT = f"{FIRST_PARAGRAPH} Later {SECOND_PARAGRAPH} End."
LINKS_HTML = f"<div><ul>{f'<li><a href=/x>{BOILERPLATE}</a>' * 8}</ul></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{BOILERPLATE}</nav><article>{ARTICLE_HTML}</article><div>{BOILERPLATE}</div><footer>{BOILERPLATE}",
        f"<header><h1>Site</h1></header>{LINKS_HTML}<div>{ARTICLE_HTML}</div>{LINKS_HTML}<div>Imprint</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Weather</table>",
        f"<main>{ARTICLE_HTML}<aside>{BOILERPLATE}</aside><form><p>{BOILERPLATE}</p><input></form></main>",
        f"<div id=post>{ARTICLE_HTML}</div><div id=comments>{f'<article><p>{BOILERPLATE}</article>' * 30}</div>",
        f"<div class='cookieNotice'>{BOILERPLATE}</div><div class='page has-sidebar'>{ARTICLE_HTML}</div>",
        f"<form><div class=sidebar-layout>{LINKS_HTML}<main>{ARTICLE_HTML}</main></div></form>",
        f"<article><div><p>{FIRST_PARAGRAPH}</div><h2>Later</h2><section><p>{SECOND_PARAGRAPH}<p>End.</section></article>",
        f"<div class=x><p>{FIRST_PARAGRAPH}</div>{LINKS_HTML}<h2>Later</h2><div class=x><p>{SECOND_PARAGRAPH}</div><p>End.",
        f"<div>{FIRST_PARAGRAPH}<br><br>Later<div class=ad-slot>{BOILERPLATE}</div>{SECOND_PARAGRAPH}<hr>End.</div>",
        f"<title>{BOILERPLATE}</title><script>'</p>{BOILERPLATE}'</script><!-- <p>{BOILERPLATE} -->{ARTICLE_HTML}<p cla",
        f"<div>{ARTICLE_HTML}<p hidden>{BOILERPLATE}<p style='display: none'>{BOILERPLATE}</div><style>p {{ a: b",
        f"<div>{BOILERPLATE}</div><div>{ARTICLE_HTML}</div><div>{f'<div><p>{BOILERPLATE}</div>' * 3}</div>",
        f"<div><section><p>{FIRST_PARAGRAPH}<h2>Later</h2><p>{SECOND_PARAGRAPH}</section><section><p>End.</div>{LINKS_HTML}",
        f"{LINKS_HTML}<div><div>{FIRST_PARAGRAPH} Later {SECOND_PARAGRAPH}</div><div>End.</div></div>",
        "<div><b>" * 20_000 + ARTICLE_HTML,
    ],
    ids=range(16),
)
def test_extracts_article_across_layouts(page):
    assert extract_article_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>un<B>broken</b> <a href='>'>link</a>", "unbroken link"),
        ("<p> a\n\t b&nbsp;c </p><p></p><p>d", "a b c d"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2", "<p> &amp; ééé 1 < 2"),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
        (
            "<h1 id=social>Title</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d",
            "Title a b c d",
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<p><a href=/source>Source</a>",
            f"{FIRST_PARAGRAPH} Source",
        ),
    ],
    ids=range(6),
)
def test_preserves_all_article_content(markup, text):
    assert extract_article_text(f"<article>{markup}</article>") == text


@given(
    st.lists(
        st.sampled_from("< > </ <p> </p> <li> <td> <a href= ' <!-- <nav> &# x".split())
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_article_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_includes_high_scoring_sibling_element():
    page = f"<div class=a>{ARTICLE_HTML * 3}</div><div>{BOILERPLATE}</div><div class=b>{ARTICLE_HTML * 2}</div>"
    assert extract_article_text(page) == " ".join([ARTICLE_TEXT] * 5)


def test_handles_null_empty_long_and_duplicate_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Home"),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (None, ARTICLE_HTML * 9999),
    ]
    pages_df = spark.createDataFrame(rows, "page_id BIGINT, html STRING").selectExpr(
        "*", "1 AS text"
    )
    actual = collect_records(
        extract_main_text(corpus.with_conflicting_columns(pages_df))
    )
    assert [row["text"] for row in actual] == [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        " ".join([ARTICLE_TEXT] * 9999),
    ]
    assert corpus.preserves_conflicting_columns(actual)
    assert collect_records(extract_main_text(pages_df.limit(0))) == []


def test_page_articles_on_sample_data(spark, sample_tables):
    def expected_article_text(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: [row["url"], text, len(text)]
        for row in sample_tables["pages"]
        for text in [expected_article_text(row["html"])]
    }
    actual = queries.page_articles(spark, sample_tables.folder).collect()
    assert {page_id: values for page_id, *values in actual} == expected
