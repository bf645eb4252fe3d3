import math
from collections import Counter

import numpy as np
import pytest

from talkshelf.llm import kd_search, queries
from talkshelf.llm.kd_search import ShardIndex, quantize, top_inner_products
from talkshelf.llm.multiprobe import HashFamily, nearest_by_cosine
from tests.llm import corpus
from tests.support import session_settings

INVALID_VECTORS = [
    None,
    [],
    [1.0, None],
    [math.nan, 1.0],
    [-math.inf, 1.0],
    [1.0, 2.0, 3.0],
]


def make_vectors_df(spark, rows):
    table = spark.createDataFrame(list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return corpus.with_conflicting_columns(table).selectExpr(
        "*", "0 AS id", "0 AS vector"
    )


def quantize_embeddings(table):
    return table.withColumn("embedding", quantize("embedding", 1024))


def collect_hits(result) -> list[tuple]:
    return sorted(map(tuple, result.collect()))


def brute_force_top_k(scores: np.ndarray, step: int, k: int) -> list[tuple]:
    """The top lists of every ``step``-th row of a square table of scores."""
    return [
        (query, rank, item, scores[query, item].item())
        for query in range(0, len(scores), step)
        for order in [np.argsort(-scores[query], kind="stable")]
        for rank, item in enumerate(order[order != query][:k].tolist(), 1)
    ]


def cosine_similarity_matrix(points: np.ndarray) -> np.ndarray:
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    return (units @ units.T).round(13)


def recall(found: list[tuple], scores: np.ndarray, step: int) -> float:
    truth = brute_force_top_k(scores, step, 5)
    assert [row[:2] for row in found] == [row[:2] for row in truth]
    assert all(
        score == pytest.approx(scores[q, item], abs=1e-12)
        for q, _, item, score in found
    )
    assert found == sorted(found, key=lambda row: (row[0], -row[3], row[2]))
    return len({row[::2] for row in found} & {row[::2] for row in truth}) / len(truth)


def test_exact_search_over_many_shards_with_ties(spark, monkeypatch):
    for name, value in dict(SHARD_VALUES=600, BLOCK_QUERIES=40, LEAF_ITEMS=4).items():
        monkeypatch.setattr(kd_search, name, value)
    points = np.random.default_rng(0).normal(size=(900, 3))
    points[::3] = [2.5, -1, 0.5]
    table = quantize_embeddings(make_vectors_df(spark, enumerate(points.tolist())))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        found = collect_hits(
            top_inner_products(table, table.filter("vec_id % 7 = 0"), 10)
        )
    whole = np.floor(points * 1024).astype(int)
    assert found == brute_force_top_k(whole @ whole.T, 7, 10)


def test_boxes_below_the_floor_are_not_opened(monkeypatch):
    points = np.random.default_rng(0).integers(-999, 999, (50_000, 3))
    index = ShardIndex(np.arange(len(points)), points)
    scored = []
    monkeypatch.setattr(
        kd_search,
        "_exact_product",
        lambda *_: lambda a, b: scored.append(len(b)) or a @ b.T,
    )
    _, _, scores = index.search(points[:1], np.array([-(2**63)]), 10)
    assert scores.tolist() == sorted(points @ points[0], reverse=True)[:10]
    assert sum(scored) < len(points) / 20


def test_exact_search_with_odd_huge_and_repeated_rows(spark):
    rows = [
        (1, [1.0, -0.0001]),
        (1, [1.0, -0.0001]),
        (2, [2.0**35, 1.0]),
        (3, [0.0, 0.0]),
    ]
    rows += [(4, [1e300, 0.0]), (None, [1.0, 1.0]), *enumerate(INVALID_VECTORS, 10)]
    table = quantize_embeddings(make_vectors_df(spark, rows))
    assert collect_hits(
        top_inner_products(table, table.filter("vec_id NOT IN (2, 3, 4)"), 10)
    ) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 2, 2**55 - 1024),
        (1, 3, 3, 0),
    ]


def test_probes_reach_the_wanted_recall_through_few_buckets():
    rng = np.random.default_rng(0)
    family = HashFamily(32, tables=8, hashes=16, seed=0)
    asked = rng.normal(size=(300, 32))
    near = asked + rng.normal(size=asked.shape)
    cosine = np.diag(cosine_similarity_matrix(np.vstack([asked, near]))[:300, 300:])
    probed = {
        *zip(*family.own_buckets(asked)),
        *zip(*family.probes(asked, cosine, 0.95)),
    }
    assert (
        len({query for query, *_ in probed & {*zip(*family.own_buckets(near))}})
        >= 0.9 * 300
    )
    unrelated = Counter(family.keys(rng.normal(size=(1000, 32))).ravel())
    assert sum(unrelated[key] for *_, key in probed) / 300 < 150


def test_approximate_search_returns_all_candidates_when_there_are_few(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [-1e-200, 0.0]), (3, [0.0, -0.0])]
    rows += [
        (4, [0.0, 1e200]),
        (5, [0.0, -3.0]),
        (None, [1.0, 1.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    table = make_vectors_df(spark, rows)
    found = nearest_by_cosine(
        table, table.filter("vec_id NOT IN (2, 4, 5)"), 5, tables=1
    )
    assert collect_hits(found) == [(1, 1, 4, 0.0), (1, 2, 5, 0.0), (1, 3, 2, -1.0)]


def test_empty_tables_give_no_hits(spark):
    nothing = make_vectors_df(spark, [])
    assert collect_hits(nearest_by_cosine(nothing, nothing, 5)) == []
    assert (
        collect_hits(
            top_inner_products(
                quantize_embeddings(nothing), quantize_embeddings(nothing), 5
            )
        )
        == []
    )


def test_the_sample_embeddings(spark, large_tables):
    rows = sorted(large_tables["embeddings"], key=lambda row: row["vec_id"])
    points = np.array([row["embedding"] for row in rows])
    whole = np.floor(points * 1024).astype(int)
    exact = queries.exact_neighbours(spark, large_tables.folder)
    assert collect_hits(exact) == brute_force_top_k(whole @ whole.T, 100, 10)
    approximate = queries.approximate_neighbours(spark, large_tables.folder)
    assert (
        recall(collect_hits(approximate), cosine_similarity_matrix(points), 50) >= 0.9
    )
