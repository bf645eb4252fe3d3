"""Shared helpers for exact and approximate vector search."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, lit, row_number, size, struct

from talkshelf.llm.arrays import changes, find_runs

HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score {score}"

# Takes all items in a group and returns a function that searches them for a batch of queries.
SearcherFactory = Callable[
    [pa.RecordBatch], Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
]


class VectorCollection(NamedTuple):
    """A DataFrame of ``id`` and ``vector``, with its row count and vector dimension."""

    rows: DataFrame
    count: int
    dimensions: int


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a non-empty, finite vector.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = df.filter(col("id").isNotNull() & (size("vector") > 0) & is_finite)
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def filter_to_modal_dimension(vectors: DataFrame) -> VectorCollection:
    """Keep vectors of the most common dimension (largest on a tie); others are not comparable."""
    dimension_counts = vectors.groupBy(size("vector").alias("length")).count()
    count, dimensions = dimension_counts.agg(F.max(struct("count", "length"))).first()[
        0
    ] or (0, 1)
    return VectorCollection(
        vectors.filter(size("vector") == dimensions), count, dimensions
    )


def search_groups(
    items: DataFrame,
    queries: DataFrame,
    group: Sequence[str],
    searcher: SearcherFactory,
    schema: str,
) -> DataFrame:
    """Load each group's items into memory and stream its queries through ``searcher`` in batches."""

    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_batches, search_fn = [], None
        for batch in batches:
            query_batch = batch.filter(batch["is_query"])
            if len(query_batch) < len(batch):
                if search_fn is not None:
                    raise RuntimeError("a group's items must arrive before its queries")
                item_batches.append(batch.filter(pc.invert(batch["is_query"])))
            if len(query_batch) and item_batches:
                search_fn = search_fn or searcher(pa.concat_batches(item_batches))
                yield from search_fn(query_batch)

    combined_df = items.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True)), allowMissingColumns=True
    )
    sorted_df = combined_df.repartition(*group).sortWithinPartitions(*group, "is_query")
    return sorted_df.groupBy(*group).applyInArrow(search_group, schema)


def top_k_indices(
    query_ids: np.ndarray, item_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` distinct items, by query and then best first."""
    order = np.lexsort([item_ids, -scores, query_ids])
    order = order[changes(query_ids[order], item_ids[order])]
    run_starts, run_lengths = find_runs(changes(query_ids[order]))
    return order[np.arange(len(order)) - np.repeat(run_starts, run_lengths) < k]


def rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits with a 1-based ``rank``, breaking ties by smaller id."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def with_kth_score(queries: DataFrame, ranked_hits: DataFrame, k: int) -> DataFrame:
    """Add a ``floor`` column: the query's ``k``-th best score so far, or null with fewer hits."""
    kth_scores = ranked_hits.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    return queries.join(kth_scores, "id", "left")
