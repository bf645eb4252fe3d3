"""Cluster vectors into cells with k-means. Every iteration of a fit scans all vectors."""

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    get,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from talkshelf.functions.expressions import array_literal
from talkshelf.functions.vectors import mean_vector, squared_lengths, to_matrix
from talkshelf.sources.settings import get_embedding_dim
from talkshelf.sources.tables import collect_bounded

# Centroids are sent to every task, so requests for more cells than this are rejected.
MAX_CELLS = 2**19

SEED = 17

# Topics need accurate centroids. An index only needs balanced cells, but a large number of them.
TOPIC_RUNS, TOPIC_PASSES = 3, 20
INDEX_PASSES = 3

_MAX_PAIRS_PER_BATCH = 1 << 22


class CentroidLevel(NamedTuple):
    """One level of centroids, sorted by ``parents``, their parent cells in the level above."""

    centres: np.ndarray
    parents: np.ndarray


def fit_topics(vectors: DataFrame, cells: int) -> list[CentroidLevel]:
    """Fit one level of at most ``cells`` centroids on ``embedding``, keeping the lowest-cost run."""
    spark = vectors.sparkSession
    _validate_cell_count(cells)
    if vectors.isEmpty():
        return [
            CentroidLevel(np.zeros((1, get_embedding_dim(spark))), np.zeros(1, int))
        ]
    points = vectors.select(array_to_vector("embedding").alias("features"))

    def fit(run: int) -> KMeansModel:
        # The block solver fails when duplicate initial centroids leave fewer than k clusters.
        options = {"maxIter": TOPIC_PASSES, "solver": "row"}
        return KMeans(k=cells, seed=SEED + run, tol=1e-3, **options).fit(points)

    with ThreadPoolExecutor(TOPIC_RUNS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), n)
            for n in range(TOPIC_RUNS)
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = np.array(best_model.clusterCenters())
    return [CentroidLevel(centroids, np.zeros(len(centroids), int))]


def fit_two_levels(
    vectors: DataFrame, num_vectors: int, cells: int
) -> list[CentroidLevel]:
    """Fit hierarchical k-means: about sqrt(cells) coarse cells split into about ``cells`` fine ones.

    Each vector is compared with the coarse centroids and then with the children of the nearest one,
    so an iteration costs 2 * sqrt(cells) comparisons per vector instead of ``cells``.
    """
    _validate_cell_count(cells)
    levels, sizes = [], np.array([num_vectors])
    centroids = np.zeros((1, get_embedding_dim(vectors.sparkSession)))
    for target_cells in (math.sqrt(cells), cells):
        branch_counts = np.maximum(
            np.rint(sizes * target_cells / max(num_vectors, 1)), 1
        ).astype(int)
        level = _seeds(vectors, levels, centroids, branch_counts)
        for _ in range(INDEX_PASSES):
            means = compute_centroids(
                vectors.withColumn("cell", nearest_cell([*levels, level]))
            )
            means = collect_bounded(means, len(level.centres), "cells")
            centroids = level.centres.copy()
            sizes = np.zeros(len(level.centres))
            if means.num_rows:
                occupied = means["cell"].to_numpy()
                centroids[occupied], sizes[occupied] = (
                    to_matrix(means["centre"]),
                    means["members"],
                )
            level = CentroidLevel(centroids, level.parents)
        levels.append(level)
    return levels


def compute_centroids(assigned: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by ``cell``: mean vector (``centre``), count (``members``) and ``extra_aggs``."""
    centroid = mean_vector("embedding", get_embedding_dim(assigned.sparkSession)).alias(
        "centre"
    )
    return assigned.groupBy("cell").agg(
        centroid, count("*").alias("members"), *extra_aggs
    )


def iter_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the squared distances to every centroid, one batch of points at a time."""
    squared_norms = squared_lengths(centroids)
    batch_size = max(1, _MAX_PAIRS_PER_BATCH // len(centroids))
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        yield np.maximum(
            squared_lengths(batch)[:, None] + squared_norms - 2 * batch @ centroids.T, 0
        )


def nearest_cell(levels: Sequence[CentroidLevel]) -> Column:
    """Assign ``embedding`` to a cell by following the nearest centroid at each level."""
    levels = list(levels)

    @arrow_udf("bigint")
    def find_cell(embeddings: pa.Array) -> pa.Array:
        points = to_matrix(embeddings)
        cells = np.zeros(len(embeddings), np.int64)
        for centroids, parents in levels:
            parent_cells = cells.copy()
            for parent in np.unique(parent_cells):
                rows = np.flatnonzero(parent_cells == parent)
                start, stop = np.searchsorted(parents, [parent, parent + 1])
                distances = iter_squared_distances(points[rows], centroids[start:stop])
                cells[rows] = start + np.concatenate(
                    [batch.argmin(axis=1) for batch in distances]
                )
        return pa.array(cells)

    return find_cell("embedding") if levels else lit(0).cast("long")


def distance_to_centroid(centroids: pa.Table) -> Column:
    """Return the squared distance from ``embedding`` to the ``centre`` of the row's ``cell``."""

    @arrow_udf("double")
    def squared_distance(cells: pa.Array, embeddings: pa.Array) -> pa.Array:
        assigned_centroids = centroids["centre"].take(
            pc.index_in(cells, centroids["cell"])
        )
        return pa.array(
            squared_lengths(to_matrix(embeddings) - to_matrix(assigned_centroids))
        )

    return squared_distance("cell", "embedding")


def _seeds(
    vectors: DataFrame,
    levels: Sequence[CentroidLevel],
    parent_centroids: np.ndarray,
    branch_counts: np.ndarray,
) -> CentroidLevel:
    """Sample up to ``branch_counts`` distinct members of each parent cell as initial centroids.

    An empty parent cell keeps its own centroid.
    """
    hashed = vectors.select(
        "embedding",
        nearest_cell(levels).alias("parent"),
        xxhash64("embedding").alias("draw"),
    )
    num_branches = get(
        array_literal(branch_counts.tolist(), "bigint"), col("parent").cast("int")
    )
    seeds = hashed.groupBy("parent", pmod("draw", num_branches).alias("branch"))
    seeds = seeds.agg(min_by("embedding", "draw").alias("centre"))
    seeds = collect_bounded(seeds, int(branch_counts.sum()), "cells").sort_by("branch")
    parents = seeds["parent"].to_numpy()
    empty_cells = np.setdiff1d(np.arange(len(parent_centroids)), parents)
    centroids = (
        np.vstack([to_matrix(seeds["centre"]), parent_centroids[empty_cells]])
        if len(parents)
        else parent_centroids
    )
    parents = np.concatenate([parents, empty_cells])
    order = np.argsort(parents, kind="stable")
    return CentroidLevel(centroids[order], parents[order])


def _validate_cell_count(cells: int) -> None:
    if not 2 <= cells <= MAX_CELLS:
        raise ValueError(f"cells must be from 2 to {MAX_CELLS:,}")
