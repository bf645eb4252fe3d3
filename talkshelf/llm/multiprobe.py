"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

Unit vectors are hashed into several tables by quantizing Gaussian projections into slots (Datar et
al., "Locality-sensitive hashing scheme based on p-stable distributions", 2004). A query first
probes its own bucket in each table. The k-th best similarity found there bounds the distance to
its true neighbours. It then probes perturbed buckets, most likely first (Lv et al., "Multi-probe
LSH", 2007), until a neighbour at that distance would be found with the target probability. The
number of probes therefore adapts to each query, and nothing is fitted on a sample.

Buckets are partitioned into cells of bounded size, and each query is routed only to the cells it
probes.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from talkshelf.llm.arrays import (
    MAX_PAIRS_PER_SLICE,
    changes,
    to_list_array,
    to_matrix,
    segment_ids,
    find_runs,
)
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
from talkshelf.operators.joins import lookup_join

# Number of indexed vector components per task, and number of queries per probe-selection batch.
VALUES_PER_CELL = 2**21
QUERY_BATCH_SIZE = 32

# Slot width in standard deviations of a projection, and the resulting entropy of one hash in bits.
SLOT_WIDTH = 2.5
BITS_PER_HASH = 0.85

# Upper bound on the rounding difference between a matrix-product cosine and one computed directly.
_EPSILON = 1e-9


def nearest_by_cosine(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    tables: int = 8,
    bucket_items: int = 64,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest items as ``query_id, rank, vec_id, score``.

    Each true neighbour is found with a probability of about ``recall`` or more. The index stores
    every item once in each of ``tables`` hash tables, with about ``bucket_items`` per bucket.
    Scores are exact cosine similarities in double precision, with ties broken by the smaller id.
    A query whose own buckets contain fewer than ``k`` items falls back to a full scan of one hash
    table, so it always gets ``k`` results if that many exist. With ``skip_own_id``, the item with
    the same id as the query is excluded.

    A row is dropped if its id is null, or its vector is null, empty, all zeros, contains a null or
    non-finite component, or differs from the most common item dimension. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if min(k, tables, bucket_items) < 1 or not 0 < recall < 1:
        raise ValueError(
            "k, tables and bucket_items must be positive, and recall between 0 and 1"
        )
    items, valid_queries = (
        filter_valid_vectors(
            df.filter(exists(vector_col, lambda x: x != 0)), id_col, vector_col
        )
        for df in (items, queries)
    )
    items, num_items, dimensions = filter_to_modal_dimension(items)
    valid_queries = materialize(
        valid_queries.filter(size("vector") == dimensions), "queries"
    )
    hashes = math.ceil(
        math.log2(max(num_items / max(bucket_items, k), 2)) / BITS_PER_HASH
    )
    family = HashFamily(dimensions, tables, hashes, seed)
    cells = max(math.ceil(num_items * dimensions / VALUES_PER_CELL), 1)
    index, skewed_cells = _build_index(
        items, family, cells, max(VALUES_PER_CELL // dimensions, 1)
    )

    def search_probes(probes: DataFrame) -> DataFrame:
        """Score the probed buckets, replicating probes to every salted part of a skewed cell."""
        probes = lookup_join(probes, skewed_cells, ["cell"], ["id"], "left")
        salt = explode(sequence(lit(0), coalesce("parts", lit(1)) - 1))
        return search_groups(
            index,
            probes.withColumn("part", salt).drop("parts"),
            ["cell", "part"],
            partial(_CellSearcher, k=k, skip_own_id=skip_own_id),
            HITS_SCHEMA.format(score="DOUBLE"),
        )

    def build_probes(df: DataFrame, choose: Callable) -> DataFrame:
        schema = f"{df.schema.toDDL()}, cell BIGINT, buckets ARRAY<BIGINT>"
        return df.mapInArrow(
            partial(_route_queries, choose=choose, cells=cells), schema
        )

    unbounded = valid_queries.withColumn("floor", lit(None).cast("double"))
    first_hits = search_probes(
        build_probes(unbounded, lambda vectors, _: family.own_buckets(vectors))
    )
    first_hits = materialize(rank_top_k(first_hits.distinct(), k), "first_hits")
    valid_queries = with_kth_score(valid_queries, first_hits, k)
    extra_probes = build_probes(
        valid_queries.filter("floor IS NOT NULL"), partial(family.probes, recall=recall)
    )
    first_table_cells = explode(sequence(lit(0), lit(cells - 1).cast("long")))
    full_scans = valid_queries.filter("floor IS NULL").withColumn(
        "cell", first_table_cells
    )
    extra_hits = search_probes(
        extra_probes.unionByName(full_scans, allowMissingColumns=True)
    )
    return rank_top_k(first_hits.drop("rank").unionByName(extra_hits).distinct(), k)


class HashFamily:
    """``tables`` times ``hashes`` LSH functions ``floor(a · v / w + b)`` of a unit vector ``v``.

    A bucket key is a randomly weighted sum of its slots, so perturbations are additive in the key.
    Buckets are returned as three parallel arrays: vector index, table index and key.
    """

    def __init__(self, dimensions: int, tables: int, hashes: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.tables = tables
        self._directions = (
            rng.standard_normal((dimensions, tables, hashes)) / SLOT_WIDTH
        )
        self._shifts = rng.random((tables, hashes))
        self._factors = rng.integers(-(2**63), 2**63, (tables, hashes), np.int64)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        slots = np.floor(self._project(vectors) + self._shifts).astype(np.int64)
        return (slots * self._factors).sum(axis=2)

    def own_buckets(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the unperturbed buckets that the vectors hash to."""
        vector_idx, table_idx = np.divmod(
            np.arange(len(vectors) * self.tables), self.tables
        )
        return vector_idx, table_idx, self.keys(vectors).ravel()

    def probes(
        self, vectors: np.ndarray, cosines: np.ndarray, recall: float
    ) -> tuple[np.ndarray, ...]:
        """Return enough perturbed buckets to find a neighbour at each cosine with ``recall``.

        Given a query's projection p, the projection of a neighbour at cosine c is normal, with
        mean c p and variance 1 - c^2. This gives each slot's success probability, and a bucket's
        probability is the product over its slots. Central slots are likely for any vector and so
        hold more items. Buckets are therefore ranked by their probability divided by the square
        root of the fraction of all vectors that they hold.
        """
        cosines = np.clip(cosines, 0, 1 - 1e-12)[:, None, None, None]
        means = cosines * self._project(vectors)[..., None] + self._shifts[..., None]
        edges = np.floor(means) + np.arange(-1, 3)
        probs = _normal_interval_probs(
            (edges - means) * SLOT_WIDTH / np.sqrt(1 - cosines**2)
        )
        probs /= probs.sum(axis=-1, keepdims=True)
        occupancy = _normal_interval_probs(
            (edges - self._shifts[..., None]) * SLOT_WIDTH
        )
        priorities = probs / np.sqrt(occupancy + 1e-12)
        key_terms = edges[..., :-1].astype(np.int64) * self._factors[..., None]
        table_recall = 1 - (1 - recall) ** (1 / self.tables)
        row, key = _select_probe_buckets(
            *map(np.concatenate, (priorities, probs, key_terms)), table_recall
        )
        is_perturbed = key != self.keys(vectors).ravel()[row]
        return *np.divmod(row[is_perturbed], self.tables), key[is_perturbed]

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        vectors, norms = _scale_and_compute_norms(vectors)
        return np.tensordot(vectors / norms[:, None], self._directions, 1)


def _normal_interval_probs(edges: np.ndarray) -> np.ndarray:
    """Return the standard normal probability between consecutive edges on the last axis."""
    return -np.diff(np.vectorize(math.erfc, otypes=[float])(edges / math.sqrt(2))) / 2


def _select_probe_buckets(
    priorities: np.ndarray,
    probs: np.ndarray,
    key_terms: np.ndarray,
    target_prob: float,
    beam_width: int = 32,
) -> tuple[np.ndarray, np.ndarray]:
    """Select each row's top-priority bucket keys until their probabilities sum to ``target_prob``.

    Inputs are indexed by row, hash and slot. A beam search keeps the best ``beam_width`` slot
    combinations after each hash; rows that need more buckets are retried with a wider beam.
    """
    row_idx = np.arange(len(priorities))[:, None]
    priority = np.ones(row_idx.shape)
    prob = np.ones(row_idx.shape)
    key = np.zeros(row_idx.shape, np.int64)
    for hash_idx in range(priorities.shape[1]):
        candidates = (priorities[:, hash_idx, :, None] * priority[:, None, :]).reshape(
            len(priorities), -1
        )
        best = np.argsort(-candidates, axis=1, kind="stable")[:, :beam_width]
        slot, parent = np.divmod(best, priority.shape[1])
        priority = candidates[row_idx, best]
        prob = prob[row_idx, parent] * probs[row_idx, hash_idx, slot]
        key = key[row_idx, parent] + key_terms[row_idx, hash_idx, slot]
    cumulative_prob = np.cumsum(prob, axis=1)
    is_done = (cumulative_prob[:, -1] >= target_prob) | (prob.shape[1] < beam_width)
    row, beam_idx = np.nonzero(
        (cumulative_prob - prob < target_prob) & is_done[:, None]
    )
    rows, keys = [row], [key[row, beam_idx]]
    for retry_rows in np.array_split(np.flatnonzero(~is_done), 2):
        if len(retry_rows):
            row, key = _select_probe_buckets(
                priorities[retry_rows],
                probs[retry_rows],
                key_terms[retry_rows],
                target_prob,
                4 * beam_width,
            )
            rows.append(retry_rows[row])
            keys.append(key)
    return np.concatenate(rows), np.concatenate(keys)


def _build_index(
    items: DataFrame, family: HashFamily, cells: int, items_per_cell: int
) -> tuple[DataFrame, DataFrame]:
    """Return the index (one row per item and table) and the skewed cells that were salted."""

    @arrow_udf("ARRAY<BIGINT>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            family.keys(to_matrix(vectors)).ravel(),
            np.full(len(vectors), family.tables),
        )

    hashed = materialize(items.withColumn("keys", compute_keys("vector")), "hashed")
    entries = hashed.select("id", "vector", posexplode("keys").alias("table", "bucket"))
    cell = col("table").cast("long") * cells + pmod(
        shiftright("bucket", 16), lit(cells)
    )
    entries = entries.select("id", "vector", "bucket", cell.alias("cell"))
    part_counts = entries.groupBy("cell").agg(
        floor(count("*") / items_per_cell).alias("parts")
    )
    skewed_cells = materialize(part_counts.filter("parts > 1"), "crowded")
    entries = lookup_join(entries, skewed_cells, ["cell"], ["id"], "left")
    salt = pmod(xxhash64("id"), coalesce("parts", lit(1)))
    return entries.withColumn("part", salt).drop("parts"), skewed_cells


def _route_queries(
    batches: Iterator[pa.RecordBatch], choose: Callable, cells: int
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to the cells containing the buckets that ``choose`` selects for it."""
    for batch in batches:
        for start in range(0, len(batch), QUERY_BATCH_SIZE):
            queries = batch.slice(start, QUERY_BATCH_SIZE)
            min_scores = queries["floor"].to_numpy(zero_copy_only=False)
            query_idx, table_idx, key = choose(to_matrix(queries["vector"]), min_scores)
            cell = table_idx * cells + (key >> 16) % cells
            order = np.lexsort([cell, query_idx])
            run_starts, run_lengths = find_runs(changes(query_idx[order], cell[order]))
            routed = queries.take(query_idx[order[run_starts]]).append_column(
                "cell", cell[order[run_starts]]
            )
            yield routed.append_column(
                "buckets", to_list_array(key[order], run_lengths)
            )


class _CellSearcher:
    """One cell's items, sorted by bucket. Call it with a batch of queries to yield their hits."""

    def __init__(self, items: pa.RecordBatch, k: int, skip_own_id: bool) -> None:
        items = items.select(["bucket", "id", "vector"]).sort_by("bucket")
        self._buckets = items["bucket"].to_numpy()
        self._ids = items["id"].to_numpy()
        self._vectors, self._norms = _scale_and_compute_norms(
            to_matrix(items["vector"])
        )
        self._k, self._skip_own_id = k, skip_own_id

    def __call__(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = queries["id"].to_numpy()
        min_scores = queries["floor"].fill_null(-math.inf).to_numpy()
        vectors, norms = _scale_and_compute_norms(to_matrix(queries["vector"]))
        for query_idx, item_idx in self._contenders(
            queries["buckets"], vectors / norms[:, None], min_scores
        ):
            # Rescore row by row so equal vectors score equally at any position, as tie-breaking requires.
            dot_products = np.einsum(
                "ij,ij->i", vectors[query_idx], self._vectors[item_idx]
            )
            hits = (
                ids[query_idx],
                self._ids[item_idx],
                dot_products / (norms[query_idx] * self._norms[item_idx]),
            )
            if self._skip_own_id:
                hits = [column[hits[0] != hits[1]] for column in hits]
            top_k = top_k_indices(*hits, self._k)
            yield pa.record_batch(
                [column[top_k] for column in hits], ["query_id", "vec_id", "score"]
            )

    def _contenders(
        self, buckets: pa.ListArray, unit_vectors: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate (query, item) pairs that pass a matrix-product prefilter."""
        candidates, num_candidates = [], 0
        for query_idx, item_slice in self._visits(buckets):
            approx_scores = (
                unit_vectors[query_idx]
                @ self._vectors[item_slice].T
                / self._norms[item_slice]
            )
            cutoff = min_scores[query_idx]
            if approx_scores.shape[1] > self._k:
                cutoff = np.maximum(
                    cutoff, np.partition(approx_scores, ~self._k)[:, ~self._k]
                )
            row, column = np.nonzero(approx_scores >= cutoff[:, None] - _EPSILON)
            candidates.append([query_idx[row], item_slice.start + column])
            if (num_candidates := num_candidates + len(row)) >= MAX_PAIRS_PER_SLICE:
                yield np.concatenate(candidates, axis=1)
                candidates, num_candidates = [], 0
        if num_candidates:
            yield np.concatenate(candidates, axis=1)

    def _visits(self, buckets: pa.ListArray) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield query batches and the item slice they probe; a null bucket list scans all items."""
        keys = buckets.flatten().to_numpy()
        full_scan_idx = np.flatnonzero(buckets.is_null().to_numpy(zero_copy_only=False))
        query_idx = np.append(
            segment_ids(buckets.value_lengths().fill_null(0).to_numpy()), full_scan_idx
        )
        start = np.append(
            self._buckets.searchsorted(keys), np.zeros_like(full_scan_idx)
        )
        stop = self._buckets.searchsorted(keys, "right")
        stop = np.append(stop, np.full_like(full_scan_idx, len(self._ids)))
        order = np.lexsort([stop, start])
        query_idx, start, stop = np.array([query_idx, start, stop])[
            :, order[stop[order] > start[order]]
        ]
        for run_start, run_length in zip(*find_runs(changes(start, stop))):
            batch_size = max(
                MAX_PAIRS_PER_SLICE // (stop[run_start] - start[run_start]), 1
            )
            for offset in range(run_start, run_start + run_length, batch_size):
                yield query_idx[
                    offset : min(offset + batch_size, run_start + run_length)
                ], slice(start[run_start], stop[run_start])


def _scale_and_compute_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, scaled by powers of two to avoid overflow, and their L2 norms."""
    vectors = vectors.astype(float)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
