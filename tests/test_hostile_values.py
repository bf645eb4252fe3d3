"""Tests that a pathological value affects only its own row. All pages and URLs are synthetic."""

import re
from random import Random

from talkshelf.functions.labels import LabelRule, apply_rewrite_rules
from talkshelf.functions.urls import PAGE_PREFIX, is_full_match, media_url_pattern
from talkshelf.plans import catalog, loads, validation
from talkshelf.sources.settings import MAX_SETTINGS_ROWS
from tests.awkward import make_caption_file, make_media_url
from tests.brute_force import MEDIA_URL_PATTERN
from tests.support import evaluate_expression

LONG_HOST = "a-" * 100_000 + "a.org"
HUGE_ENTITY = f"&#{'9' * 5000};"


def test_media_url_pattern_matches_reference_regex(spark):
    rng = Random(0)
    parts = [
        *"aZ7..--/:_ \n",
        "org",
        ".org",
        ".museum",
        ":80",
        "http://",
        "https://",
        "mp4",
    ]
    urls = [
        "".join(rng.choices(parts, k=rng.randrange(9))) + "mp4" for _ in range(200_000)
    ]
    expected = [
        re.fullmatch(MEDIA_URL_PATTERN + "mp4", url) is not None for url in urls
    ]
    assert (
        evaluate_expression(
            spark, is_full_match("text", media_url_pattern("mp4")), urls
        )
        == expected
    )
    assert sum(expected) > 500


def test_ingest_handles_oversized_hostnames_and_html_entities(spark, make_tables):
    media_urls = [
        make_media_url(0),
        f"{LONG_HOST}/x.mp4",
        f"{LONG_HOST}-/x.mp4",
        HUGE_ENTITY,
    ]
    media_urls.append(make_media_url(f"&#{'0' * 5000}52;"))
    bodies = {
        f"{PAGE_PREFIX}{n}": f'<video src="{url}">' for n, url in enumerate(media_urls)
    }
    caption_urls = [
        make_media_url(0, "vtt"),
        f"{LONG_HOST}/x.vtt",
        make_media_url(4, "vtt"),
    ]
    bodies |= {
        url: make_caption_file(f"text number {n}") for n, url in enumerate(caption_urls)
    }
    links = "".join(f"<a title=talk href=v?id={n}>" for n in range(4))
    html = (
        f"<h2>Lectures</h2>{links}<a title='talk{HUGE_ENTITY}' href='{HUGE_ENTITY}?id=4'>"
        f"<h2>{HUGE_ENTITY}</h2><a title=lost href=v?id=5>"
    )
    input_dir = make_tables(
        archive_pages=[{"page_id": 1, "html": html}],
        responses=[{"url": url, "body": body} for url, body in bodies.items()],
    ).folder
    stored_df = loads.ingest_archive(spark, input_dir).select(
        "video_id", "title", "transcript"
    )
    assert sorted(stored_df.collect()) == [
        (0, "talk", "text number 0"),
        (1, "talk", "text number 1"),
        (4, "talk\N{REPLACEMENT CHARACTER}", "text number 2"),
    ]


def test_validators_handle_oversized_hostnames(spark, make_tables):
    rows = [{"mp4_url": f"{LONG_HOST}{suffix}/x.mp4"} for suffix in ("", "-")]
    input_dir = make_tables(transcript_input=rows, stored_chunks=rows).folder
    for job in (validation.validate_saved_transcripts, validation.validate_chunks):
        result = (
            job(spark, input_dir)
            .filter("column_name = 'mp4_url' AND rule = 'pattern'")
            .first()
        )
        assert result.violations == 1


def test_long_rule_list_applies_in_order(spark):
    rules = [LabelRule(n, "title", f"<{n}>", f"<{n + 1}>") for n in range(200)]
    texts = ["<0>", "<150> <300>", None]
    assert evaluate_expression(
        spark, apply_rewrite_rules("text", rules, "title"), texts
    ) == ["<200>", "<200> <300>", None]


def test_catalog_supports_max_rule_count(spark, make_tables):
    rules = [
        LabelRule(n, "title", f"<{n}>", f"<{n + 1}>")._asdict()
        for n in range(MAX_SETTINGS_ROWS)
    ]
    link = {
        "page_id": 1,
        "link_pos": 1,
        "section": "misc",
        "title": "<9000>",
        "video_url": "id=1",
    }
    input_dir = make_tables(label_rules=rules, scraped_links=[link]).folder
    assert (
        catalog.build_catalog(spark, input_dir).first().title
        == f"<{MAX_SETTINGS_ROWS}>"
    )
    assert (
        catalog.rule_hit_counts(spark, input_dir).filter("links = 1").count()
        == MAX_SETTINGS_ROWS - 9000
    )
