"""Exact top-k inner product search using one KD-tree per item shard.

Each query first searches a single shard. Its k-th best score there becomes the score threshold
(``floor``) for all other shards, where bounding boxes that cannot reach it are pruned.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from talkshelf.functions.expressions import ColumnOrName
from talkshelf.llm.arrays import to_matrix
from talkshelf.llm.frames import materialize
from talkshelf.llm.neighbours import (
    HITS_SCHEMA,
    top_k_indices,
    filter_to_modal_dimension,
    rank_top_k,
    search_groups,
    filter_valid_vectors,
    with_kth_score,
)

# Vector components per shard, queries per task against a shard, and items per leaf.
SHARD_VALUES = 2**20
BLOCK_QUERIES = 250_000
LEAF_ITEMS = 128

# Nearby queries traverse the tree as a group, so each step is a single matrix multiplication.
QUERIES_PER_GROUP = 128

_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Map each component to ``floor(scale * x)`` as a 64-bit integer, or null if x is not finite."""

    def quantize_component(x: Column) -> Column:
        x = x.cast("double")
        return when(F.abs(x) < float("inf"), floor(x * scale))

    return transform(vector, quantize_component)


def top_inner_products(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` items by inner product as ``query_id, rank, vec_id, score``.

    Vectors must be integer arrays, such as those from ``quantize``, so scores are exact. Scores
    that overflow 64 bits are clamped. Ties are broken by the smaller id. With ``skip_own_id``, a
    query never matches the item with the same id.

    A row is dropped if its id is null, or if its vector is null, empty, contains a null or differs
    from the most common item dimension. Duplicate ids are deduplicated, keeping the smallest
    vector. Other columns are ignored. If either input is empty, the output is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    for df in (items, queries):
        if not isinstance(df.schema[vector_col].dataType.elementType, IntegralType):
            raise TypeError(f"{vector_col} must hold integers; quantize it first")
    items = materialize(filter_valid_vectors(items, id_col, vector_col), "items")
    items, num_items, dimension = filter_to_modal_dimension(items)
    valid_queries = filter_valid_vectors(queries, id_col, vector_col).filter(
        size("vector") == dimension
    )
    valid_queries = materialize(valid_queries, "queries")
    num_shards = max(math.ceil(num_items * dimension / SHARD_VALUES), 1)
    num_blocks = max(math.ceil(valid_queries.count() / BLOCK_QUERIES), 1)
    assigned_shard = pmod(F.hash("id"), lit(num_shards))
    items = items.withColumn("shard", assigned_shard)
    search = partial(
        search_groups,
        searcher=partial(_make_shard_searcher, k=k, skip_own_id=skip_own_id),
        schema=HITS_SCHEMA.format(score="BIGINT"),
    )

    first_pass_queries = valid_queries.withColumns(
        {"shard": assigned_shard, "floor": lit(None).cast("long")}
    )
    first_pass_hits = rank_top_k(search(items, first_pass_queries, ["shard"]), k)
    if num_shards == 1:
        return first_pass_hits
    first_pass_hits = materialize(first_pass_hits, "first_hits")
    second_pass_queries = with_kth_score(valid_queries, first_pass_hits, k).withColumn(
        "shard", _explode_range(num_shards)
    )
    second_pass_queries = second_pass_queries.filter(col("shard") != assigned_shard)
    second_pass_hits = search(
        items.withColumn("block", _explode_range(num_blocks)),
        second_pass_queries.withColumn(
            "block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")
        ),
        ["shard", "block"],
    )
    return rank_top_k(first_pass_hits.drop("rank").unionByName(second_pass_hits), k)


class KdTree:
    """A KD-tree that recursively splits points at the median of their widest dimension.

    Node ``n`` holds the points ``order[spans[n]]``. Their tight bounding box is ``boxes[n]``,
    stored as the maxima followed by the minima. Node 0 is the root, and leaves have no ``children``.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.order = np.arange(len(points))
        self.spans = [slice(0, len(points))]
        self.children: list[list[int]] = []
        boxes = []
        for span in self.spans:
            node_points = points[self.order[span]]
            high = node_points.max(axis=0)
            low = node_points.min(axis=0)
            boxes.append(np.concatenate([high, low]))
            if len(node_points) <= leaf_size:
                self.children.append([])
                continue
            split_dim = np.argmax(high.astype(float) - low.astype(float))
            half = len(node_points) // 2
            self.order[span] = self.order[span][
                np.argpartition(node_points[:, split_dim], half)
            ]
            self.children.append([len(self.spans), len(self.spans) + 1])
            middle = span.start + half
            self.spans += [slice(span.start, middle), slice(middle, span.stop)]
        self.boxes = np.array(boxes)

    def leaves(self) -> Iterator[np.ndarray]:
        """Yield the point indices of each leaf."""
        return (
            self.order[span]
            for span, children in zip(self.spans, self.children)
            if not children
        )


class ShardIndex:
    """A KD-tree index over the items of one shard."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self._tree = KdTree(points, LEAF_ITEMS)
        self._ids, self._points = ids[self._tree.order], points[self._tree.order]

    def search(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        own_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` hits that meet its threshold as (query index, id, score).

        Uses best-first search: the node with the highest upper bound for any query is visited
        next, for the queries whose threshold it can still meet. Each query's threshold is raised
        to its ``k``-th best score as leaves are scanned.
        """
        tree = self._tree
        inner_product = _exact_product(queries, tree.boxes[0])
        # A box's score is bounded above by its furthest corner in the query's direction.
        directions = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        thresholds = thresholds.copy()
        top_hits = np.empty((3, 0), np.int64)
        heap = [(0, 0, np.arange(len(queries)), np.full(len(queries), _INT64_INFO.max))]
        while heap:
            _, node, query_idx, bounds = heapq.heappop(heap)
            query_idx = query_idx[bounds >= thresholds[query_idx]]
            if not len(query_idx):
                continue
            if children := tree.children[node]:
                for child, bounds in zip(
                    children, inner_product(tree.boxes[children], directions[query_idx])
                ):
                    heapq.heappush(heap, (-int(bounds.max()), child, query_idx, bounds))
                continue
            ids = self._ids[tree.spans[node]]
            scores = inner_product(queries[query_idx], self._points[tree.spans[node]])
            is_hit = scores >= thresholds[query_idx, None]
            if own_ids is not None:
                is_hit &= ids != own_ids[query_idx, None]
            row, column = np.nonzero(is_hit)
            if len(row):
                top_hits = np.hstack(
                    [top_hits, [query_idx[row], ids[column], scores[row, column]]]
                )
                top_hits = top_hits[:, top_k_indices(*top_hits, k)]
                hit_counts = np.bincount(top_hits[0], minlength=len(queries))
                thresholds[hit_counts == k] = top_hits[
                    2, np.cumsum(hit_counts)[hit_counts == k] - 1
                ]
        return tuple(top_hits)


def _exact_product(
    queries: np.ndarray, bounding_box: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a pairwise inner product function that uses doubles if exact, else big integers."""
    max_abs_score = (
        np.abs(queries.astype(float)).sum(axis=1).max()
        * np.abs(bounding_box.astype(float)).max()
    )
    if max_abs_score < 2**52:
        return lambda a, b: (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return lambda a, b: (
        (a.astype(object) @ b.T.astype(object))
        .clip(-_INT64_INFO.max, _INT64_INFO.max)
        .astype(np.int64)
    )


def _make_shard_searcher(
    items: pa.RecordBatch, k: int, skip_own_id: bool
) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    index = ShardIndex(items["id"].to_numpy(), _to_int_matrix(items["vector"]))

    def search_batch(queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = queries["id"].to_numpy()
        vectors = _to_int_matrix(queries["vector"])
        thresholds = queries["floor"].fill_null(_INT64_INFO.min).to_numpy()
        for group in KdTree(vectors, QUERIES_PER_GROUP).leaves():
            own_ids = ids[group] if skip_own_id else None
            query_idx, item_ids, scores = index.search(
                vectors[group], thresholds[group], k, own_ids
            )
            yield pa.record_batch(
                {"query_id": ids[group][query_idx], "vec_id": item_ids, "score": scores}
            )

    return search_batch


def _to_int_matrix(vectors: pa.ListArray) -> np.ndarray:
    return to_matrix(vectors).astype(np.int64)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
