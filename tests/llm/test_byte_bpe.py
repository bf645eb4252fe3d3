import hashlib
import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from talkshelf.llm import memo, queries
from talkshelf.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from talkshelf.llm.frames import vocabulary_path
from talkshelf.llm.perfect_hash import PerfectHash
from tests.llm import corpus
from tests.support import collect_records


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, vocabulary_path(queries.TRAINING_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return corpus.load_reference_encoding(queries.TRAINING_VOCABULARY)


@pytest.fixture(scope="module")
def encode(spark, vocabulary):
    cache = memo.WorkerCache(spark)
    return lambda texts: vocabulary.encode(
        pa.array(texts, pa.string()), cache
    ).to_pylist()


@given(st.lists(st.binary(max_size=4), min_size=1, max_size=300, unique=True))
def test_hash_is_minimal_and_perfect(keys):
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    assert table.find([*keys, b"absent"]).tolist() == [*range(len(keys)), -1]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab '\ns1é"), max_size=5))
def test_token_ids_match_tiktoken(encode, library, texts):
    assert encode(texts) == [library.encode_ordinary(text) for text in texts]


def test_all_assigned_code_points_match_tiktoken(encode, library):
    code_points = "".join(map(chr, range(sys.maxunicode + 1)))
    texts = [f"{char}'s" for char in regex.findall(r"[^\p{Cn}\p{Cs}]", code_points)]
    mismatches = [
        t for t, ids in zip(texts, encode(texts)) if ids != library.encode_ordinary(t)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} characters, from U+{ord(mismatches[0][0]):X} on"


def test_recent_unicode_characters_encode_identically_alone_and_batched(
    encode, library
):
    text = "it\u0558's 1\U00011de0's \U000323b0\U000323b1're \ufffd's"
    assert (
        encode([text]) == encode([text, "plain"])[:1] == [library.encode_ordinary(text)]
    )


def test_cache_eviction_does_not_change_results(encode, library, monkeypatch):
    monkeypatch.setattr(memo, "MAX_ENTRIES", 3)
    for seed in range(3):
        text = " ".join(corpus.random_words(seed, 500))
        assert encode([text]) == [library.encode_ordinary(text)]


def test_long_keys_are_not_cached(spark):
    cache = memo.WorkerCache(spark)
    assert len(cache.covering(["x" * 999, "short", "y" * 99], lambda keys: keys)) == 3
    assert list(cache.covering([], lambda keys: keys)) == ["short"]


def test_edge_case_long_and_duplicate_rows_round_trip(spark, vocabulary, library):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "".join(corpus.random_words(0, 20_000)),
        "word " * 500_000,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows)
    ).selectExpr("*", "0 AS ids")
    actual = collect_records(decode_ids(encode_texts(docs_df, vocabulary), vocabulary))
    assert len(actual) == len(rows) and corpus.preserves_conflicting_columns(actual)
    for row in actual:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_invalid_ids_decode_to_null(spark, vocabulary, library):
    id_lists = [
        library.encode_ordinary("hi"),
        [],
        None,
        [5, None],
        [-1],
        [50_256],
        [2**31 - 1],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids ARRAY<INT>")
    assert [
        row["decoded"] for row in collect_records(decode_ids(ids_df, vocabulary))
    ] == [
        b"hi",
        b"",
        *[None] * 5,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_records(
            encode_texts(
                corpus.make_documents_df(spark, []), vocabulary, round_trip=True
            )
        )
        == []
    )


def test_sample_documents_match_tiktoken(spark, sample_tables, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {
        row["doc_id"]: [len(ids), digest(",".join(map(str, ids))), digest(row["text"])]
        for row in sample_tables["documents"]
        for ids in [library.encode_ordinary(row["text"])]
    }
    actual = queries.token_round_trips(spark, sample_tables.folder).collect()
    assert {doc_id: rest for doc_id, *rest in actual} == expected
