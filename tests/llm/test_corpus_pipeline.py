import pytest

import corpus_pipeline
from talkshelf.llm import queries
from tests.llm import corpus
from tests.support import Tables, collect_records


def prepare_tables(spark, data_dir, docs_df) -> Tables:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir))
    return Tables(str(data_dir))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    def text(seed, lang="aa", length=100):
        return " ".join(corpus.random_words(seed, length, lang))

    clean_docs = [
        (n, text(n, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    overlapping_doc = (40, text("own") + "\n" + text(2, length=30), None, None)
    near_duplicate_doc = (41, clean_docs[0][1] + " kaka", "aa", "s0")
    long_doc = (42, text(42, length=9000), "aa", "s1")
    excerpt_doc = (43, text(4, length=25), "aa", "s0")
    invalid_docs = [
        (50, None, "aa", "s0"),
        (51, "", "bb", None),
        (52, "12 + 34", None, "s1"),
    ]
    rows = [
        *clean_docs,
        clean_docs[1],
        overlapping_doc,
        near_duplicate_doc,
        long_doc,
        excerpt_doc,
        *invalid_docs,
    ]
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    docs_df = docs_df.selectExpr(
        "*", "'mine' AS score", "'mine' AS rejected", "'mine' AS n_words"
    )
    tables = prepare_tables(spark, tmp_path, docs_df)
    language_filtered, deduplicated, trimmed, mixed, encoded = (
        tables[name] for name, _ in corpus_pipeline.STAGES
    )

    assert sorted(row["doc_id"] for row in language_filtered) == sorted(
        row[0] for row in rows[:-3]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == [*range(30), 40, 42, 43]
    expected_texts = {row[0]: row[1] for row in [*clean_docs, long_doc]} | {
        40: text("own") + "\n"
    }
    assert {row["doc_id"]: row["text"] for row in trimmed} == expected_texts
    assert all(row["text"] in expected_texts[row["doc_id"]] for row in mixed)
    word_counts = [
        sum(len(row["text"].split()) for row in stage_rows)
        for stage_rows in (trimmed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=50)
    for stage_rows in (language_filtered, deduplicated, trimmed, mixed):
        assert list(
            stage_rows[0]
        ) == docs_df.columns and corpus.preserves_conflicting_columns(stage_rows)
        assert all(
            row["n_chars"] == len(row["text"]) and row["score"] == "mine"
            for row in stage_rows
        )
    reference_encoding = corpus.load_reference_encoding(queries.TRAINING_VOCABULARY)
    assert sorted(
        (row["doc_id"], row["ids"], row["n_tokens"]) for row in encoded
    ) == sorted(
        (row["doc_id"], token_ids, len(token_ids))
        for row in mixed
        for token_ids in [reference_encoding.encode_ordinary(row["text"])]
    )


@pytest.mark.parametrize(
    "stage, left", [(1, [0, 1, 2, 3, 9]), (2, [0, 1, 2, 3, 3, 9]), (3, [3, 9])]
)
def test_stage_handles_rows_normally_filtered_upstream(spark, stage, left):
    rows = [
        (0, None),
        (1, ""),
        (2, " "),
        (3, "a " * 19),
        (3, "a " * 19),
        (None, "b " * 19),
    ]
    output_rows = collect_records(
        corpus_pipeline.STAGES[stage][1](
            spark, corpus.make_documents_df(spark, rows), ""
        )
    )
    doc_ids = [9 if row["doc_id"] is None else row["doc_id"] for row in output_rows]
    assert sorted(set(doc_ids) if stage == 3 else doc_ids) == left


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        prepare_tables(spark, tmp_path, corpus.make_documents_df(spark, []))[
            "bpe_encoding"
        ]
        == []
    )
