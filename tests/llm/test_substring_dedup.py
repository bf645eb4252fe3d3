import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talkshelf.llm import queries, substring_dedup
from talkshelf.llm.arrays import mix64
from talkshelf.llm.recompression import compute_window_anchors
from talkshelf.llm.substring_dedup import remove_repeated_passages
from talkshelf.llm.words import TokenizedTexts
from tests.llm import corpus
from tests.support import collect_records, session_settings

# Build sequences from a few short repeated motifs so that runs and periodic patterns are common.
MOTIFS = st.lists(
    st.tuples(st.lists(st.integers(1, 5), max_size=6), st.integers(1, 9)), max_size=9
)
SEQUENCES = MOTIFS.map(
    lambda motifs: [n for motif, repeats in motifs for n in motif * repeats]
)


@settings(max_examples=400, deadline=None)
@given(
    SEQUENCES,
    SEQUENCES,
    SEQUENCES,
    st.sampled_from([1, 2, 7, 20, 50]),
    st.integers(0, 999),
)
def test_window_anchors_are_independent_of_context(
    prefix, passage, suffix, window, seed
):
    def compute_anchors(sequence):
        return compute_window_anchors(
            mix64(np.array(sequence, np.uint64) + np.uint64(seed)), window
        )

    hashes, positions = compute_anchors(passage)
    hashes_in_context, positions_in_context = compute_anchors(prefix + passage + suffix)
    passage_slice = slice(len(prefix), len(prefix) + len(hashes))
    assert len(hashes) == max(len(passage) - window + 1, 0)
    assert hashes_in_context[passage_slice].tolist() == hashes.tolist()
    assert (
        positions_in_context[passage_slice] - len(prefix)
    ).tolist() == positions.tolist()


def test_prose_has_far_fewer_distinct_anchors_than_windows():
    word_hashes = TokenizedTexts(
        pa.array([" ".join(corpus.random_words(1, 20_000))])
    ).names()[0]
    assert len(set(compute_window_anchors(word_hashes, 20)[0])) < len(word_hashes) / 6


@pytest.mark.parametrize("window", [3, 20])
def test_deduplication_matches_brute_force_reference(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "BUCKET_TEXT_BYTES", 4000)
    monkeypatch.setattr(substring_dedup, "WINDOWS_AT_ONCE", 257)
    rng = random.Random(window)
    shared_words = corpus.random_words(0, 400)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a " * 19,
        "a " * 21,
        "b c " * 40,
        "d e f " * 3000,
    ]
    for index, length in enumerate([18, 19, 20, 21, 39, 60] * 8):
        start = rng.randrange(300)
        base_words = corpus.random_words(index + 1, 30)
        insert_pos = rng.choice([0, 11, 30])
        words = (
            base_words[:insert_pos]
            + shared_words[start : start + length]
            + base_words[insert_pos:]
        )
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += texts[-3:] * 20
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_records(
            remove_repeated_passages(corpus.make_documents_df(spark, rows), window)
        )
    expected_words = corpus.expected_deduplicated_words(rows, window)
    assert {
        row["doc_id"]: corpus.split(row["text"]) for row in actual
    } == expected_words
    for row in actual:
        assert row["n_words"] == len(corpus.split(dict(rows)[row["doc_id"]]))
        assert row["n_removed"] == row["n_words"] - len(expected_words[row["doc_id"]])
        assert row["n_removed"] == sum(
            span["stop"] - span["start"] for span in row["removed"]
        )


def test_handles_whitespace_null_ids_duplicate_rows_and_extra_columns(spark):
    original_text = "p q r\nx"
    rows = [
        (1, original_text),
        (1, original_text),
        (2, " k\tp  q r\nz "),
        (None, "p q r s"),
        (3, None),
        (4, original_text),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    actual = collect_records(
        remove_repeated_passages(docs_df.selectExpr("*", "'old' AS N_Words"), window=3)
    )
    assert sorted(
        ((row["doc_id"] or 9, row["text"], row["n_removed"]) for row in actual)
    ) == [
        (1, original_text, 0),
        (1, original_text, 0),
        (2, " k\tz ", 3),
        (3, None, 0),
        (4, "", 4),
        (9, "s", 3),
    ]
    assert corpus.preserves_conflicting_columns(actual) and "N_Words" not in actual[0]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(remove_repeated_passages(corpus.make_documents_df(spark, [])))
        == []
    )


def test_repeated_passages_on_sample_data(spark, sample_tables):
    expected_words = corpus.expected_deduplicated_words(
        (row["doc_id"], row["text"]) for row in sample_tables["documents"]
    )
    actual = collect_records(queries.repeated_passages(spark, sample_tables.folder))
    assert {row["doc_id"]: row["kept_sha256"] for row in actual} == {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in expected_words.items()
    }
    assert all(
        row["n_words"] - row["n_removed"] == len(expected_words[row["doc_id"]])
        for row in actual
    )
