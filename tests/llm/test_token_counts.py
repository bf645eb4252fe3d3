from functools import cache
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from talkshelf.llm import queries
from talkshelf.llm.frames import vocabulary_path
from talkshelf.llm.token_counts import (
    SentencePieceEncoder,
    PreTokenEncoder,
    count_tokens,
    count_tokens_chunked,
)
from tests.llm import corpus
from tests.support import collect_records

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"the cat's we'll ' l 's 1234 , ... <|endoftext|> <|".split(),
    *"İ ß e\u0301 \u0301 漢字 😀 ▁".split(),
    *[" ", " ", " ", "\n", "\t", "\u00a0", " " * 40, "a" * 90, "!" * 50],
]


@cache
def encoder(name: str):
    encoder_cls = SentencePieceEncoder if name.endswith(".model") else PreTokenEncoder
    return encoder_cls(Path(vocabulary_path(name)).read_bytes())


@cache
def library_count(name: str):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(name))
        return lambda text: len(model.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(st.randoms(use_true_random=True), st.integers(1, 80), st.integers(0, 150))
def test_chunked_count_matches_full_text_count(name, rng, overlap, extra_chars):
    text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(150)))
    assert count_tokens_chunked(
        encoder(name), text, overlap + extra_chars, overlap
    ) == library_count(name)(text)


def test_overlap_expands_only_as_needed(monkeypatch):
    bpe_encoder = encoder(TOKENIZER_FILES[0])
    chunk_lengths = []
    original_encode = bpe_encoder.encode
    monkeypatch.setattr(
        bpe_encoder,
        "encode",
        lambda chunk: chunk_lengths.append(len(chunk)) or original_encode(chunk),
    )
    text = "some words " * 90 + "z" * 1500 + " more words" * 3000
    assert count_tokens_chunked(bpe_encoder, text, 1000, 100) == library_count(
        TOKENIZER_FILES[0]
    )(text)
    assert 2500 < max(chunk_lengths) < 4000 and chunk_lengths[-2] == 1100


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_in_edge_case_long_and_duplicate_rows(spark, name):
    texts = [*corpus.EDGE_CASE_TEXTS, " ".join(corpus.random_words(0, 20_000))]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    actual = collect_records(
        count_tokens(docs_df, Path(vocabulary_path(name)).as_uri(), 500, 60)
    )
    assert len(actual) == len(rows) and corpus.preserves_conflicting_columns(actual)
    assert all(
        row["n_tokens"] == library_count(name)(row["text"] or "") for row in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(
            count_tokens(
                corpus.make_documents_df(spark, []), vocabulary_path(TOKENIZER_FILES[0])
            )
        )
        == []
    )


def test_document_token_counts_on_sample_data(spark, sample_tables):
    expected = {
        row["doc_id"]: [len(row["text"].encode()), n_tokens, n_tokens > 1024]
        for row in sample_tables["documents"]
        for n_tokens in [library_count(TOKENIZER_FILES[0])(row["text"])]
    }
    actual = queries.document_token_counts(spark, sample_tables.folder).collect()
    assert {doc_id: values for doc_id, *values in actual} == expected
