import re
from functools import cache

from hypothesis import given
from hypothesis import strategies as st

from talkshelf.llm import queries
from talkshelf.llm.licenses import lcs_length, scan_licenses
from tests.llm import corpus
from tests.support import collect_records

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def expected_base_features(text: str | None) -> list:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    first_last_positions = [matches[0][0], matches[-1][0]] if matches else [None, None]
    return [
        len(words),
        len(matches),
        *first_last_positions,
        ",".join(sorted({label for _, label in matches})),
    ]


def assert_base_features(spark, data_dir: str, rows: list[tuple]) -> dict[int, dict]:
    actual = collect_records(queries.document_licenses(spark, data_dir))
    assert len(actual) == len(set(rows))
    assert {row["doc_id"]: list(row.values())[1:6] for row in actual} == {
        doc_id: expected_base_features(text) for doc_id, text in rows
    }
    return {row["doc_id"]: row for row in actual}


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_lcs_length_matches_recursive_reference(first, second):
    @cache
    def reference_lcs(a: str, b: str) -> int:
        if not a or not b:
            return 0
        return max(
            reference_lcs(a[1:], b[1:]) + (a[0] == b[0]),
            reference_lcs(a[1:], b),
            reference_lcs(a, b[1:]),
        )

    assert lcs_length(first, second) == reference_lcs(first, second)


def test_matches_phrases_in_edge_case_long_and_duplicate_rows(spark, tmp_path):
    texts = [
        "CC-BY cc_by; Cc\nBy cc cc by",
        "all rights, reserved: GNU Lesser General Public License",
        "general public licenſe, general publİc license, all\u00a0rights reserved, écc by, cc",
        "filler " * 300_000 + "Released under the MIT License. CC BY",
        *corpus.EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "cc by")]
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    records_by_id = assert_base_features(spark, str(tmp_path), rows)
    assert [
        (records_by_id[n]["labels"], records_by_id[n]["score"]) for n in range(4)
    ] == [
        ("cc-by", 1),
        ("gpl,lgpl,reserved", 1),
        ("", 0),
        ("cc-by,mit", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_records(scan_licenses(corpus.make_documents_df(spark, []))) == []


def test_document_licenses_on_sample_data(spark, sample_tables):
    rows = [(row["doc_id"], row["text"]) for row in sample_tables["documents"]]
    records_by_id = assert_base_features(spark, sample_tables.folder, rows)
    assert any(row["n_base"] for row in records_by_id.values())
