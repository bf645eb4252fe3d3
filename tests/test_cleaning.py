"""Example-based tests for the catalog and transcript pipelines and for alias and lookup suggestions.

All speakers and titles are fictional.
"""

import json

from talkshelf.functions.urls import PAGE_PREFIX
from talkshelf.plans import catalog, transcripts
from talkshelf.sources.settings import unpivot_lookup


def make_link_rows(*links: tuple) -> list[dict]:
    return [
        {
            "page_id": 1,
            "link_pos": position,
            "section": section,
            "title": title,
            "video_url": url,
        }
        for position, (section, title, url, *_) in enumerate(links)
    ]


def test_catalog_pipeline_output_quarantine_and_drop_reasons(
    spark, make_tables, tmp_path
):
    links = [
        ("music", "song", "v?id=1", "denied"),
        ("talksdr. ada moss", "dr moss intro2019", "v?id=1", "kept"),
        ("summit2021", "ivo lund and ada moss", "v?id=002", "kept"),
        ("summit2021", "open floor", "v?id=3", "kept"),
        ("misc", "ivo lund live", "v?vid=4&id=9", "kept"),
        ("lectures", "repeat", "v?id=3", "repeated"),
        ("unlisted", "lost", "v?id=5", "unmapped"),
        ("lectures", "lost too", "v?id=5", "repeated"),
        ("lectures", "loaded before", "v?id=13", "known"),
        ("lectures", "about us", "about.php", "no_id"),
        ("clips dr. ada moss", "dead key", "v?id=6", "unmapped"),
        (None, "early", "v?id=7", "no_section"),
        ("tv", "ab", "v?id=8", "quarantined"),
    ]
    data_dir = make_tables(
        scraped_links=make_link_rows(*links), known_ids=[{"video_id": 13}]
    ).folder

    catalog_df = catalog.build_catalog(spark, data_dir, str(tmp_path))
    assert sorted(catalog_df.select("video_id", "preacher", "title").collect()) == [
        (1, "doctor ada moss", "doctor moss intro 2019"),
        (2, "doctor ada moss", "doctor ada moss summit 2021"),
        (3, "unknown", "open floor"),
        (4, "unknown", "ivo lund live"),
    ]
    (quarantined,) = spark.read.parquet(
        str(tmp_path / "catalog_quarantine.parquet")
    ).collect()
    assert (quarantined.video_id, quarantined.broken_rules) == (
        8,
        ["section.min_length", "title.min_length"],
    )
    drop_reasons = (
        catalog.catalog_drop_reasons(spark, data_dir).orderBy("link_pos").collect()
    )
    assert [row.outcome for row in drop_reasons] == [link[-1] for link in links]


def test_transcript_pipeline_output_quarantine_and_drop_reasons(
    spark, make_tables, tmp_path
):
    cases = [
        ("v/a", "first text", "kept", None),
        ("v/a", "second text", "same_media", 0),
        ("v/b", "second text", "kept", None),
        ("v/c", "first text", "same_text", 0),
        ("mp4/d", "third text", "bad_url", None),
        ("v/e", ".", "placeholder", None),
        ("v/f", "ééééé", "too_short", None),
        ("v/g", "abcdef", "kept", None),
        ("v/c", "fourth text", "same_media", 3),
        ("v/h", "same caption file", "quarantined", None),
        ("v/i", "converted otherwise", "quarantined", None),
    ]
    input_rows = [
        {
            **dict.fromkeys(["record_id", "video_id"], record_id),
            **dict.fromkeys(["section", "preacher", "title"], "label"),
            "video_url": f"{PAGE_PREFIX}{record_id}",
            "mp4_url": f"cdn.example.org/{path}.mp4",
            "vtt": f"WEBVTT {min(record_id, 9)}",
            "transcript": text,
        }
        for record_id, (path, text, *_) in enumerate(cases)
    ]
    data_dir = make_tables(transcript_input=input_rows).folder

    transcripts_df = transcripts.build_transcripts(spark, data_dir, str(tmp_path))
    assert sorted(row.video_id for row in transcripts_df.collect()) == [0, 2, 7]
    quarantined = spark.read.parquet(
        str(tmp_path / "transcript_quarantine.parquet")
    ).collect()
    assert {row.record_id: row.broken_rules for row in quarantined} == {
        n: ["vtt.unique"] for n in (9, 10)
    }
    drop_reasons = (
        transcripts.transcript_drop_reasons(spark, data_dir)
        .orderBy("record_id")
        .collect()
    )
    assert [(row.outcome, row.lost_to) for row in drop_reasons] == [
        case[2:] for case in cases
    ]


def test_suggests_aliases_and_lookup_entries(spark, make_tables):
    labels = [
        ("summit 2021", "professor lund live"),
        ("summit 2021", "an hour with lund"),
        ("summit 2021", "dr quill returns"),
        ("summit 2021", "doctor quill again"),
        ("summit 2021", "doctor once, a blunder"),
        ("summit 2021", "professor ivo lund"),
        ("misc", "elder lund is never searched"),
        ("summit 2022", "talk"),
        ("lectrues", "talk"),
        ("clips dr. ada moss", "talk"),
        ("evenings with ivo lund", "talk"),
        ("guest hour", "ada moss"),
        ("odds and ends", "talk"),
    ]
    links = make_link_rows(
        *((*pair, f"v?id={video_id}") for video_id, pair in enumerate(labels))
    )
    suggestions_df = catalog.suggest_aliases(
        spark, make_tables(scraped_links=links * 2).folder
    )
    assert set(suggestions_df.drop("example").collect()) == {
        ("alias", "professor lund", "professor ivo lund", "known_surname", 1),
        ("alias", "lund", "professor ivo lund", "known_surname", 1),
        ("alias", "doctor quill", "doctor quill", "new_speaker", 2),
        ("lookup", "summit 2022", "evaluate", "similar_key", 1),
        ("lookup", "lectrues", "professor ivo lund", "similar_key", 1),
        ("lookup", "clips doctor ada moss", "doctor ada moss", "similar_key", 1),
        ("lookup", "evenings with ivo lund", "professor ivo lund", "names_speaker", 1),
        ("lookup", "guest hour", "evaluate", "titles_name_speakers", 1),
        ("lookup", "odds and ends", "unknown", "no_evidence", 1),
    }


def test_check_lookup_reports_normalized_keys_and_match_counts(
    spark, make_tables, tmp_path
):
    lookup = {
        "talks dr. ada moss": "ada",
        "talks doctor ada moss": "ada",
        "music": "unknown",
    }
    (tmp_path / "lookup.json").write_text(json.dumps(lookup, indent=2))
    links = make_link_rows(("talksdr. ada moss", "talk", "v"), ("music", "song", "v"))
    data_dir = make_tables(scraped_links=links * 2).folder
    assert set(
        catalog.check_lookup(spark, data_dir, str(tmp_path / "lookup.json")).collect()
    ) == {
        ("talks dr. ada moss", "ada", "talks doctor ada moss", False, 0),
        ("talks doctor ada moss", "ada", "talks doctor ada moss", True, 1),
        ("music", "unknown", "music", True, 0),
    }


def test_unpivot_lookup_preserves_special_column_names(spark):
    sections = ["a.b", "A.B", "café `x`", ""]
    wide_df = spark.sql("SELECT '0', '1', '2', '3'").toDF(*sections)
    assert unpivot_lookup(wide_df).collect() == list(zip(sections, "0123"))
