"""Edge-case tests for the jobs, using small synthetic inputs and hand-computed results."""

from datetime import timedelta

import pytest

from talkshelf.plans import captions, chunks, collection, scraping
from tests.awkward import CUTOVER_TIME, make_caption_file
from tests.support import Tables, collect_records


def collect_sorted_tuples(df, columns: str) -> list[tuple]:
    return sorted(
        tuple(row[name] for name in columns.split()) for row in collect_records(df)
    )


def timestamp_at_hour(hour: int):
    return CUTOVER_TIME + timedelta(hours=hour)


def make_cues(video_id: int, texts: list[str | None]) -> list[dict]:
    return [
        {
            "video_id": video_id,
            "cue_pos": 10 * n,
            "text": text,
            "start_ms": n,
            "end_ms": n + 1,
        }
        for n, text in enumerate(texts)
    ]


def chunk(
    video_id: int, chunk_number: int | None, text: str = "text", **overrides
) -> dict:
    keys = {
        "chunk_id": f"{video_id}_{chunk_number}",
        "video_id": video_id,
        "chunk_number": chunk_number,
    }
    return keys | {"chunk": text, "written_at": CUTOVER_TIME} | overrides


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def test_follows_at_most_30_redirects(spark, make_tables):
    hops = [{"url": f"u{n}", "status": 301, "location": f"u{n + 1}"} for n in range(31)]
    hops += [
        {"url": "u31", "status": 404},
        {"url": "lost", "status": 308, "location": "nowhere"},
    ]
    responses = [
        {"fetch_id": n, "fetched_at": CUTOVER_TIME, **hop} for n, hop in enumerate(hops)
    ]
    result_df = scraping.follow_redirects(
        spark, make_tables(responses=responses).folder
    )
    assert sorted(
        result_df.filter("url IN ('u0', 'u1', 'u30', 'u31', 'lost')").collect()
    ) == [
        ("lost", "unfetched", "nowhere", 1, None, None),
        ("u0", "too_many", None, None, None, None),
        ("u1", "resolved", "u31", 30, 31, 404),
        ("u30", "resolved", "u31", 1, 31, 404),
    ]


def test_reverted_text_creates_revision_but_markup_change_does_not(spark, make_tables):
    bodies = [
        make_caption_file("ab"),
        "404",
        make_caption_file("<i>ab</i>"),
        make_caption_file("é"),
    ]
    responses = [
        {
            "fetch_id": n,
            "url": "a.vtt",
            "fetched_at": timestamp_at_hour(n),
            "body": body,
        }
        for n, body in enumerate([*bodies, bodies[0]])
    ]
    result_df = captions.caption_revisions(
        spark, make_tables(responses=responses * 2).folder
    )
    assert collect_sorted_tuples(
        result_df, "version valid_from valid_to fetches characters"
    ) == [
        (1, timestamp_at_hour(0), timestamp_at_hour(3), 2, 2),
        (2, timestamp_at_hour(3), timestamp_at_hour(4), 1, 1),
        (3, timestamp_at_hour(4), None, 1, 2),
    ]


def test_rolling_captions_drop_only_lines_overlapping_previous_cue_suffix(
    spark, make_tables
):
    texts = ["a\nb", "b\nc", "b\nc", None, "b\nc\nd", "b\ne", "E", ""]
    result_df = captions.merge_rolling_captions(
        spark, make_tables(caption_cues=make_cues(1, texts)).folder
    )
    assert collect_sorted_tuples(result_df, "cue_pos carried new_text") == [
        (0, 0, "a\nb"),
        (10, 1, "c"),
        (40, 2, "d"),
        (50, 0, "b\ne"),
        (60, 0, "E"),
        (70, 0, ""),
    ]


def test_timed_chunks_split_above_256_words(spark, make_tables):
    cues = make_cues(
        1, [make_numbered_words(0, 226), make_numbered_words(226, 256), " "]
    )
    cues += make_cues(
        2, [make_numbered_words(0, 226), make_numbered_words(226, 256), "w256", "w256"]
    )
    result_df = captions.timed_cue_chunks(spark, make_tables(caption_cues=cues).folder)
    assert sorted(result_df.collect()) == [
        (1, 1, 256, make_numbered_words(0, 256), 0, 10, 0, 2),
        (2, 1, 256, make_numbered_words(0, 256), 0, 10, 0, 2),
        (2, 2, 31, make_numbered_words(226, 257), 10, 20, 1, 3),
    ]


def test_reassembly_removes_overlap_up_to_30_words_except_across_gaps(
    spark, make_tables
):
    rows = [
        *(chunk(video_id, 1, make_numbered_words(0, 40)) for video_id in (1, 2, 3)),
        chunk(1, 2, "outdated", chunk_id="old", written_at=timestamp_at_hour(-1)),
        chunk(1, 2, make_numbered_words(10, 45)),
        chunk(2, 2, make_numbered_words(9, 45)),
        chunk(3, 3, make_numbered_words(39, 45)),
    ]
    result_df = collection.reassemble_transcripts(
        spark, make_tables(stored_chunks=rows).folder
    )
    assert sorted(result_df.collect()) == [
        (1, make_numbered_words(0, 45), 2, 30, 0),
        (2, f"{make_numbered_words(0, 40)} {make_numbered_words(9, 45)}", 2, 0, 0),
        (3, f"{make_numbered_words(0, 40)} {make_numbered_words(39, 45)}", 2, 0, 1),
    ]


def test_sequence_audit_uses_latest_chunks_count(spark, make_tables):
    rows = [
        chunk(1, 1, chunks_count=3, written_at=timestamp_at_hour(1)),
        chunk(1, 1, chunks_count=9, chunk_id="again"),
        chunk(1, 4, chunks_count=9),
        chunk(1, None),
        chunk(2, 1, chunks_count=1),
        chunk(3, 1, chunks_count=0),
    ]
    result_df = collection.chunk_sequence_audit(
        spark, make_tables(stored_chunks=rows).folder
    )
    assert sorted(result_df.collect()) == [
        (1, 4, 3, 2, 1, 2, False),
        (2, 1, 1, 0, 0, 0, True),
        (3, 1, 0, 0, 0, 1, False),
    ]


def test_custom_model_vocabulary_is_used_to_chunk_count_and_embed(
    spark, make_tables, tmp_path
):
    unit_vector = [1.0] + [0.0] * 63
    wordpieces = [
        {"token": token, "embedding": unit_vector} for token in ("[UNK]", "la", "##mp")
    ]
    model_dir = make_tables(wordpieces=wordpieces).folder
    rows = [
        chunk(1, 2, "lamp " * 100, title="second"),
        chunk(1, 0, "lamp " * 100),
        chunk(2, None),
    ]
    input_dir = make_tables(stored_chunks=rows).folder
    assert collect_sorted_tuples(
        chunks.count_tokens(spark, input_dir, model=model_dir), "tokens"
    )[-1] == (200,)

    migrated_df = collection.migrate_collection_model(
        spark, input_dir, model_dir, output_dir=str(tmp_path)
    )
    assert collect_sorted_tuples(migrated_df, "chunk_id title embedding") == [
        ("1_1", None, unit_vector),
        ("1_2", None, unit_vector),
    ]
    assert all(
        row.token_count == 2 * len(row.chunk.split()) <= 256
        for row in migrated_df.collect()
    )
    assert [row["chunk_id"] for row in Tables(str(tmp_path))["chunk_quarantine"]] == [
        "2_None"
    ]
