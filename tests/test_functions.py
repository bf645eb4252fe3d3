"""Unit tests for the column functions."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talkshelf.functions import labels, urls
from talkshelf.functions.chunks import (
    TokenBudget,
    chunk_by_boundaries,
    chunk_by_word_windows,
)
from talkshelf.functions.labels import SpeakerAlias, LabelRule
from talkshelf.functions.webvtt import captions_to_text
from tests import brute_force
from tests.awkward import make_caption_file
from tests.support import evaluate_expression

CAPTION_LINES = [
    *("00:01.000 --> 00:02.000", "01:00:01.000 --> 01:00:02.000 align:start") * 3,
    *(
        "",
        "",
        " ",
        "\t\xa0",
        "one",
        "one",
        " two ",
        "<i>one</i>",
        "<c></c>",
        "a < b",
        "NOTE",
        "\r",
    ),
]


def assert_expression_results(spark, expression, expected: dict):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, list(expected))))
        == expected
    )


def test_deduplicates_only_consecutive_cues(spark):
    expected = {
        make_caption_file("one", "one", "two", "one"): "one two one",
        make_caption_file("one\ntwo", "two\nthree"): "one\ntwo two\nthree",
        make_caption_file("<v Ann>one</v>", "one"): "one",
        make_caption_file("<c></c>", "one", "<c></c>", "one"): "one  one",
        make_caption_file("One", "one"): "One one",
        "\ufeffWEBVTT\r\n\r\nNOTE x\r\n\r\n1\r\n00:01.000 --> 00:02.000 line:0\r\none\r\n": "one",
        "WEBVTT": "",
        "<html>404</html>": None,
        None: None,
    }
    assert_expression_results(spark, captions_to_text("text"), expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True), st.sampled_from(["\n", "\r\n"]))
def test_captions_to_text_matches_reference_parser(spark, rng, newline):
    files = [
        newline.join(["WEBVTT", *rng.choices(CAPTION_LINES, k=30)]) for _ in range(300)
    ]
    expected = {body: brute_force.parse_transcript(body) for body in files}
    assert_expression_results(spark, captions_to_text("text"), expected)


def test_long_cue_is_not_truncated(spark):
    text = "\n".join(["line"] * 200_000)
    assert evaluate_expression(
        spark, captions_to_text("text"), [make_caption_file(text)]
    ) == [text]


def test_extracts_video_id_from_url(spark):
    expected = {
        "video.php?id=002": 2,
        "video.php?vid=4&id=9": 4,
        "v?id=&id=5": 5,
        f"v?id={2**63 - 1}": 2**63 - 1,
        f"v?id={2**63}&id=1": None,
        "v?ID=3": None,
        "v?id=٣": None,
    }
    assert_expression_results(spark, urls.extract_id("text"), expected)


def test_validates_media_urls(spark):
    valid = [
        "a.com/x.mp4",
        "a.com/xmp4",
        "a.commp4",
        "https://a.com/x y.mp4",
        "www.a-b.org:80/.mp4",
    ]
    invalid = [
        "a.com/x.mp4?t=1",
        "a.com/x.MP4",
        "/x.mp4",
        "a.museum/x.mp4",
        "http://10.0.0.1/x.mp4",
    ]
    invalid += ["a.com/x.mp4\n", "a.com/mp4/x.mp4", None]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_expression_results(spark, urls.has_valid_media_urls("text"), expected)


def test_sibling_url_replaces_first_match_or_trailing_extension(spark):
    media_urls = ["a/mp4/\nb.mp4", "a/b.mov", None]
    replace_first, replace_suffix = (
        urls.sibling_url("text", "vtt", at_end=at_end) for at_end in (False, True)
    )
    assert evaluate_expression(spark, replace_first, media_urls) == [
        "a/vtt/\nb.mp4",
        "a/b.mov",
        None,
    ]
    assert evaluate_expression(spark, replace_suffix, media_urls) == [
        "a/mp4/\nb.vtt",
        "a/b.mov",
        None,
    ]


def test_rewrite_rules_apply_sequentially(spark):
    rules = [
        LabelRule(1, "title", "(talks)(dr)", "${1} $2"),
        LabelRule(2, "title", r"\bdr\b", "doctor"),
        LabelRule(3, "section", "doctor", "never"),
        LabelRule(4, "title", "usd", "\\$"),
    ]
    expected = {
        "talksdr moss": "talks doctor moss",
        "édr dr": "édr doctor",
        "9 usd": "9 \\$",
    }
    assert_expression_results(
        spark,
        labels.apply_rewrite_rules("text", rules, "title"),
        expected | {None: None},
    )


def test_alias_priority_follows_list_order_not_text_position(spark):
    aliases = [SpeakerAlias("moss", "ada"), SpeakerAlias("lund", "ivo")]
    expected = {"lund and moss": "ada", "blunder": "ivo", "Moss": None, None: None}
    assert_expression_results(spark, labels.resolve_alias("text", aliases), expected)
    assert_expression_results(spark, labels.resolve_alias("text", []), {"moss": None})


def test_empty_denylist_matches_nothing(spark):
    assert_expression_results(
        spark, labels.is_denied("text", []), {"music": False, None: None}
    )


def test_chunks_by_fixed_word_windows(spark):
    expected = {
        "a b  c d\ne f g h": ["a b c d", "d e f g", "g h"],
        "a b c d": ["a b c d"],
    }
    assert_expression_results(
        spark,
        chunk_by_word_windows("text", TokenBudget(4, 1))["chunk"],
        expected | {" ": None},
    )
    texts = ["w " * length for length in (1, 256, 257, 482, 483)]
    assert [
        len(chunks)
        for chunks in evaluate_expression(spark, chunk_by_word_windows("text"), texts)
    ] == [1, 1, 2, 2, 3]


def test_chunks_split_at_highest_priority_boundary(spark):
    expected = {
        "a b c. d e f": ["a b c.", "c. d e f"],
        "a b c\nd. e  f": ["a b c", "c\nd. e  f"],
        "a. b c, d, e": ["a. b c, d,", "d, e"],
    }
    assert_expression_results(
        spark, chunk_by_boundaries("text", TokenBudget(4, 1))["chunk"], expected
    )


@pytest.mark.parametrize("size, overlap", [(4, 4), (4, -1), (0, 0)])
def test_token_budget_rejects_invalid_size_or_overlap(size, overlap):
    with pytest.raises(ValueError):
        TokenBudget(size, overlap)
