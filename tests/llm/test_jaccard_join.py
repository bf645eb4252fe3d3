import random

import numpy as np
import pyarrow as pa

from talkshelf.llm import jaccard_join as joining
from talkshelf.llm import queries
from talkshelf.llm.minhash import SimilarityConfig
from tests.llm import corpus
from tests.support import collect_records


def classes_by_doc_id(result_df) -> dict[int, tuple]:
    return {
        r["doc_id"]: (r["class_id"], r["n_links"]) for r in collect_records(result_df)
    }


def pruning_survival_rate(num_shared: int, num_unique: int) -> float:
    """Return the fraction of 300 pairs kept by pruning, given shared and unique words per text."""
    texts = [
        " ".join(
            [f"{n}.{i}" for i in range(num_shared)]
            + [f"{side}{n}.{i}" for i in range(num_unique)]
        )
        for n in range(300)
        for side in "ab"
    ]
    config = SimilarityConfig()
    left = np.arange(0, 600, 2)
    signatures = config.signatures(pa.array(texts))
    return len(config.plausible(signatures, left, left + 1, np.zeros(300))[0]) / 300


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    assert pruning_survival_rate(84, 10) == 1
    assert pruning_survival_rate(34, 35) == 0


def test_threshold_is_inclusive_and_classes_are_transitive(spark):
    words = corpus.random_words(0, 200)
    # The documents have 125, 100, 80 and 63 shingles, each a subset of the previous one.
    rows = [
        (n, " ".join(words[:length])) for n, length in enumerate([129, 104, 84, 67])
    ]
    actual = classes_by_doc_id(
        joining.jaccard_join(corpus.make_documents_df(spark, rows))
    )
    assert actual == {0: (0, 1), 1: (0, 2), 2: (0, 1), 3: (3, 0)}


def test_drop_near_duplicates_keeps_one_full_row_per_class(spark):
    text, other_text = (" ".join(corpus.random_words(seed, 50)) for seed in (1, 2))
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (None, other_text),
        (5, "apart"),
    ]
    rows += [(6, None), (7, None), (8, " ")]
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    deduped_df = joining.drop_near_duplicates(docs_df)
    actual = collect_records(deduped_df)
    assert (
        deduped_df.columns == docs_df.columns
        and corpus.preserves_conflicting_columns(actual)
    )
    assert len(actual) == 6
    assert {(row["doc_id"], row["text"]) for row in actual} == {rows[0], *rows[4:]}


def test_empty_input_returns_no_classes(spark):
    assert (
        classes_by_doc_id(joining.jaccard_join(corpus.make_documents_df(spark, [])))
        == {}
    )


def test_sample_documents_match_reference(spark, sample_tables):
    rows = [(row["doc_id"], row["text"]) for row in sample_tables["documents"]]
    result_df = queries.near_duplicate_classes(spark, sample_tables.folder)
    assert classes_by_doc_id(result_df) == corpus.expected_jaccard_classes(rows)
