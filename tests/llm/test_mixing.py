import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from talkshelf.llm import queries
from talkshelf.llm.mixing import (
    MixtureConfig,
    apportion,
    mix_documents,
    plan_mixture,
    weights_by_name,
)
from tests.llm import corpus
from tests.support import get_physical_plan, collect_records

SMALL_SHARD_MIXTURE = replace(queries.TRAINING_MIXTURE, block_words=4, shard_words=1500)


def expected_target_sizes(source_sizes: dict) -> dict:
    """Allocate 150% of the total size across sources using cyclic weights 3, 1, 2.

    Each source is capped at twice its size, and the excess is redistributed until all fit.
    """
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: [3, 1, 2][index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(source_sizes.values()) - sum(
            capped.values()
        )
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 2 * source_sizes[name]
            for name in shares
            if shares[name] > 2 * source_sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def assert_matches_targets(
    actual: list[dict], rows: list[tuple], tolerance: int
) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(corpus.split(text))
    targets = expected_target_sizes(source_sizes)
    assert Counter((row["doc_id"], row["size"]) for row in actual) == Counter(
        (row[0], len(corpus.split(row[1]))) for row in rows
    )
    for row in actual:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= tolerance
        for source in source_sizes
    )


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(0)
    sources = (
        ["Zed"] * 30 + ["hot"] * 200 + ["é"] * 80 + [""] * 70 + [None] * 40 + ["😀"] * 3
    )
    texts = [
        " ".join(corpus.random_words(n, rng.randint(1, 90)))
        for n in range(len(sources))
    ]
    rows = [
        (n, text, None, source) for n, (text, source) in enumerate(zip(texts, sources))
    ]
    rows += [
        (-1 - n, text, None, "hot") for n, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id", None, ""),
        (900, None, None, "void"),
        (901, "w " * 9000, None, "é"),
    ]
    return rows


def test_apportion_matches_sainte_lague_reference(spark):
    rng, rows, expected = random.Random(1), [], {}
    for group_id in range(60):
        votes = [
            rng.choice([0, 1, 5, 5, 15, rng.randrange(2000)])
            for _ in range(group_id % 25)
        ] + [5]
        total_seats, seats = rng.randrange(400), [0] * len(votes)
        for _ in range(total_seats):
            seats[
                max(
                    range(len(votes)),
                    key=lambda n: Fraction(votes[n], 2 * seats[n] + 1),
                )
            ] += 1
        rows += [
            (group_id, party, count, total_seats, total_seats)
            for party, count in enumerate(votes)
        ]
        expected |= {(group_id, party): count for party, count in enumerate(seats)}
    parties_df = spark.createDataFrame(
        rows, ["house", "party", "votes", "capacity", "house_seats"]
    )
    actual = collect_records(apportion(parties_df, ["house"], col("party")))
    assert {(row["house"], row["party"]): row["seats"] for row in actual} == expected


def test_mixed_documents_match_mixture_plan(spark, uneven_rows):
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, uneven_rows + uneven_rows[:9])
    )
    words_by_id = {row[0]: corpus.split(row[1]) for row in uneven_rows}
    expected = Counter(
        (row["doc_id"], *words_by_id[row["doc_id"]][span["start"] : span["stop"]])
        for row in collect_records(plan_mixture(docs_df, SMALL_SHARD_MIXTURE))
        for span in row["pieces"]
    )
    mixed_df = mix_documents(docs_df, SMALL_SHARD_MIXTURE)
    actual = collect_records(mixed_df)
    assert (
        Counter((row["doc_id"], *corpus.split(row["text"])) for row in actual)
        == expected
    )
    assert mixed_df.columns == docs_df.columns and corpus.preserves_conflicting_columns(
        actual
    )
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)


def test_zero_weight_source_is_not_sampled_when_others_are_exhausted(spark):
    docs_df = corpus.make_documents_df(
        spark, [(1, "a b c", None, "x"), (2, "d e", None, "y"), (3, "f")]
    )
    plan_df = plan_mixture(
        docs_df, MixtureConfig(weights_by_name({"x": 1}), scale=9, max_epochs=3)
    )
    assert {row["doc_id"]: row["taken"] for row in collect_records(plan_df)} == {
        1: 9,
        2: 0,
        3: 0,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_samples_no_words(spark, rows):
    actual = collect_records(
        plan_mixture(corpus.make_documents_df(spark, rows), SMALL_SHARD_MIXTURE)
    )
    assert [(row["target"], row["taken"]) for row in actual] == [(0, 0)] * len(rows)


def test_source_mixture_on_sample_data(spark, sample_tables):
    rows = [tuple(row.values())[:4] for row in sample_tables["documents"]]
    assert_matches_targets(
        collect_records(queries.source_mixture(spark, sample_tables.folder)), rows, 16
    )
