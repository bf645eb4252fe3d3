import zlib

import pytest

from talkshelf.llm import queries
from talkshelf.llm.language import fit_dictionaries, identify_language
from tests.llm import corpus
from tests.support import collect_records


def make_text(lang: str, seed, length: int = 80) -> str:
    return " ".join(corpus.random_words(seed, length, lang))


LABELLED_DOCS = [
    (n, make_text(lang, n), lang) for n, lang in enumerate(["aa", "bb"] * 30)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [
        (None, None, "cc"),
        (70, "123", "dd"),
        (71, make_text("aa", 71), None),
    ]
    return fit_dictionaries(
        corpus.make_documents_df(
            spark, LABELLED_DOCS + LABELLED_DOCS[:5] + invalid_rows
        )
    )


def run_language_detection(spark, dictionaries, texts) -> list[dict]:
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, enumerate(texts))
    )
    records = collect_records(
        identify_language(docs_df.selectExpr("*", "'old' AS score"), dictionaries)
    )
    assert corpus.preserves_conflicting_columns(records) and all(
        0 <= row["score"] <= 1 for row in records
    )
    return sorted(records, key=lambda row: row["doc_id"])


def test_fit_uses_only_labelled_texts_with_letters(dictionaries):
    assert list(dictionaries) == ["aa", "bb"]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = corpus.make_documents_df(spark, LABELLED_DOCS)
    small_dictionaries = fit_dictionaries(
        docs_df, texts_per_language=2, words_per_text=5
    )
    assert all(
        0 < len(content.split()) <= 10 for content in small_dictionaries.values()
    )
    assert small_dictionaries == fit_dictionaries(
        docs_df.repartition(5), texts_per_language=2, words_per_text=5
    )


def test_prediction_uses_full_text(spark, dictionaries):
    mixed_text = make_text("aa", "start", 3000) + " " + make_text("bb", "rest", 60_000)
    actual = run_language_detection(
        spark, dictionaries, [make_text("aa", "new").upper(), mixed_text]
    )
    assert [(row["lang_pred"], row["rejected"]) for row in actual] == [
        ("aa", False),
        ("bb", False),
    ]


def test_low_margin_sets_rejected_flag_and_keeps_prediction(spark, dictionaries):
    (prediction,) = run_language_detection(
        spark, dictionaries, ["это совсем другой язык, незнакомый"]
    )
    assert (prediction["lang_pred"], prediction["score"], prediction["rejected"]) == (
        "aa",
        0,
        True,
    )


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    for text, row in zip(
        corpus.EDGE_CASE_TEXTS,
        run_language_detection(spark, dictionaries, corpus.EDGE_CASE_TEXTS),
    ):
        assert (row["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
        assert row["lang_pred"] != "und" or (row["score"], row["rejected"]) == (0, True)


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    texts = [make_text("aa", "new"), make_text("bb", "new")]
    predictions = run_language_detection(spark, {"aa": dictionaries["aa"]}, texts)
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        ("aa", False),
        ("aa", True),
    ]
    empty_dictionaries = fit_dictionaries(corpus.make_documents_df(spark, []))
    assert [
        row["lang_pred"]
        for row in run_language_detection(spark, empty_dictionaries, texts)
    ] == ["und", "und"]
    assert run_language_detection(spark, dictionaries, []) == []


def test_held_out_accuracy(spark, large_tables):
    true_labels = {row["doc_id"]: row["lang"] for row in large_tables["documents"]}
    actual = collect_records(queries.document_languages(spark, large_tables.folder))
    assert len(actual) == len(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in actual
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in actual
        if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98
    assert sum(row["rejected"] for row in actual) / len(actual) <= 0.01
