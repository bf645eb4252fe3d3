"""Tests for lenient HTML parsing."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talkshelf.operators.pages import extract_links, extract_media_urls
from talkshelf.sources.page_files import page_id_from_path, read_documents
from tests import brute_force
from tests.support import assert_rows_equal

FRAGMENTS = [
    "<h2>Talks <b>Dr. Ada Moss</b></h2>",
    "<H2 class='a>b'>\n Summit<br>2021&nbsp;<!-- new --></H2>",
    "<h2>Before <a title=in href=heading>it</a> after</h2>",
    "<h2></h2><h3>Not a section</h3>",
    "<h2>Q &amp;amp; &lt;b&gt;<script>var x</script></h2>",
    '<a title=" \'Q &amp; A\' " href="video.php?id=1&amp;t=2">text</a>',
    "<A HREF='video.php?id=5' TITLE=ΟΔΟΣ>",
    "<a\ntitle = '&apos;' href=/a/b/>",
    '<a title="İ &#x1F642; &hellip;"href=" x "/>',
    '<a data-title="x" xhref="y"><a title="" href="z"><a title href=z>',
    '<a alt=" title=no " title="yes" hreflang=en href="<a title=b href=c>">',
    '<abbr title="x" href="y"><img alt="<h2>no</h2>">',
    '<!-- <a title="x" href="y"> -- > still hidden? -->'.replace("-- >", "->"),
    "<SCRIPT type=x>if (a<b) '<h2>x</h2><a title=x href=y><video src=z>'</SCRIPT >",
    "<style>a > h2 { content: '<video src=z>' }</style>",
    "<!DOCTYPE html><?xml x?> 1 < 2 & 3 > 2 </p>",
    "<video controls src='a&amp;b.mp4'>",
    "<VIDEO data-src=lazy.mp4><source src=child.mp4>",
    '<video-list src=x><video src="">',
    "<video src/>",
]


def make_pages_df(spark, pages):
    return spark.createDataFrame(list(enumerate(pages)), "page_id BIGINT, html STRING")


def links(spark, html, **options):
    rows = (
        extract_links(make_pages_df(spark, [html]), **options)
        .orderBy("link_pos")
        .collect()
    )
    return [(link.section, link.title, link.video_url) for link in rows]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=60, max_size=60
    )
)
def test_extraction_matches_reference_html_parser(spark, pages):
    rows = [{"page_id": page_id, "html": html} for page_id, html in enumerate(pages)]
    assert_rows_equal(
        extract_links(make_pages_df(spark, pages)), brute_force.parse_links(rows)
    )
    expected_media = [
        {**row, **brute_force.parse_media_urls(row["html"])} for row in rows
    ]
    assert_rows_equal(
        extract_media_urls(make_pages_df(spark, pages), "html"), expected_media
    )


def test_link_section_is_nearest_preceding_heading(spark):
    html = (
        "<a title=Early href=0>"
        + FRAGMENTS[0]
        + FRAGMENTS[5]
        + FRAGMENTS[1]
        + FRAGMENTS[6]
    )
    assert links(spark, html) == [
        (None, "early", "0"),
        ("talksdr. ada moss", "q & a", "video.php?id=1&t=2"),
        ("summit2021", "οδος", "video.php?id=5"),
    ]


def test_heading_text_nodes_are_joined_with_separator(spark):
    html = FRAGMENTS[0] + "<a title=t href=h>"
    assert links(spark, html, separator=" ") == [("talks dr. ada moss", "t", "h")]


def test_unclosed_heading_ends_at_first_link(spark):
    html = "<h2>Talks<ul><li><a title=a href=1>Watch</a><h2>Misc</h2><a title=b href=2>"
    assert links(spark, html) == [("talks", "a", "1"), ("misc", "b", "2")]


@pytest.mark.parametrize("cut", ["<!-- ", "<script>", '<img alt="'])
def test_links_after_unterminated_markup_are_ignored(spark, cut):
    assert links(spark, f"<a title=a href=1>{cut}<a title=b href=2>") == [
        (None, "a", "1")
    ]


def test_pathological_pages_parse_in_linear_time(spark):
    fragments = [
        "<a title=t href=h>",
        "<",
        "<a ",
        "<!--",
        "<script>",
        "<h2>",
        "<a x='",
        "x=y ",
    ]
    pages_df = make_pages_df(
        spark, ["<h2>Long</h2>" + fragment * 100_000 for fragment in fragments]
    )
    start_time = time.monotonic()
    assert extract_links(pages_df).count() == 100_000
    assert (
        extract_media_urls(pages_df, "html").filter("mp4_url IS NOT NULL").count() == 0
    )
    assert time.monotonic() - start_time < 60


def test_reads_pages_with_arbitrary_file_names(spark, tmp_path):
    names = [
        "7.html",
        "007.html",
        "archive.html",
        "2025-03/list [1] 100%.HTM",
        "a/b/no suffix",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"<p>{name}")
    pages_df = read_documents(spark, str(tmp_path))
    assert dict(pages_df.collect()) == {name: f"<p>{name}" for name in names}
    page_ids = dict(pages_df.select("file", page_id_from_path("file")).collect())
    assert page_ids["7.html"] == 7 and len(set(page_ids.values())) == len(names)
