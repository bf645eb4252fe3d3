"""Near-duplicate detection and clustering by Jaccard similarity of word shingles.

Exact duplicates collapse into one *node*, keyed by its first document. Nodes that share a MinHash
signature band go into the same LSH bucket, and large buckets are split into *tiles*: pairs of
blocks that each fit in a task. Candidate pairs are generated within a tile and never materialized
as rows. Each tile is processed twice: first with signatures only, to find the nodes that have a
candidate pair, and then with the texts of only those nodes, to verify the pairs exactly.
"""

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from talkshelf.llm.arrays import (
    SLICE_BYTES,
    changes,
    to_list_array,
    offsets,
    segment_ids,
    iter_index_pairs,
    slice_by_weight,
)
from talkshelf.llm.frames import document_key, map_texts, materialize, sanitize_text
from talkshelf.llm.minhash import SimilarityConfig
from talkshelf.llm.words import WORD_PATTERN
from talkshelf.operators.graph import connected_components
from talkshelf.operators.joins import NUM_SALTS, prefilter_by_keys

# Target text size per block. Each node counts as at least 1/BLOCK_NODES of a block.
BLOCK_BYTES = 2 * 2**20
BLOCK_NODES = 512

# Number of salts per bucket, limited to what fits in a 64-bit bitmask.
_NUM_BUCKET_SALTS = 64

_KEY_COLS = ["doc", "variant"]
_TILE_COLS = ["band", "bucket", "low", "high"]
_MEMBER_COLS = ["on_right", *_KEY_COLS, "signature", "copies"]


class _SimilarityGraph(NamedTuple):
    """All ``documents``, their deduplicated ``nodes``, per-tile ``links`` and component ``roots``.

    ``roots`` maps each node to the smallest node in its connected component. The root nodes
    themselves are omitted.
    """

    documents: DataFrame
    nodes: DataFrame
    links: DataFrame
    roots: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster similar documents and return ``doc_id``, ``class_id`` and ``n_links`` per document.

    ``n_links`` is the number of other similar documents, including exact duplicates. A class is a
    connected component of the similarity graph, and ``class_id`` is its smallest document id.

    Texts are compared in full regardless of length, and the threshold is inclusive. A null or blank
    text has no shingles, so it forms a singleton class. Rows with the same id and text count as one
    document. If every id in a class is null, its ``class_id`` is the surrogate id from
    ``frames.document_key``. Other columns are ignored. Empty input gives empty output.
    """
    documents, nodes, links, roots = _build_similarity_graph(
        docs, similarity, id_col, text_col
    )
    node_attrs = nodes.select(
        *_KEY_COLS, "digest", "salts", (col("copies") - 1).alias("links")
    )
    for df in (links.drop("root"), roots):
        node_attrs = node_attrs.unionByName(df, allowMissingColumns=True)
    node_stats = node_attrs.groupBy(*_KEY_COLS).agg(
        *(F.max(name).alias(name) for name in ("digest", "salts", "root")),
        F.sum("links").alias("n_links"),
    )
    classes_by_digest = node_stats.filter("n_links > 0").selectExpr(
        "digest",
        "explode(salts) AS salt",
        "coalesce(root.doc, doc) AS class_id",
        "n_links",
    )
    return documents.join(classes_by_digest, ["digest", "salt"], "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id from each ``jaccard_join`` class, preserving all columns.

    Documents with null or blank text are all kept. Rows with the same id and text are deduplicated.
    """
    documents, nodes, _, roots = _build_similarity_graph(
        docs, similarity, id_col, text_col
    )
    blank_keys = documents.filter("signature IS NULL").select(*_KEY_COLS)
    canonical_keys = (
        nodes.select(*_KEY_COLS)
        .unionByName(blank_keys)
        .join(roots, _KEY_COLS, "left_anti")
    )
    keyed_docs = docs.select(*document_key(id_col, text_col), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(_KEY_COLS)
        .join(canonical_keys, _KEY_COLS)
        .select("row.*")
    )


def _build_similarity_graph(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> _SimilarityGraph:
    texts = docs.select(
        *document_key(id_col, text_col),
        col(id_col).alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    documents = materialize(_compute_signatures(texts, similarity), "sketches")
    nodes = materialize(_build_nodes(documents), "nodes")
    candidates = materialize(_filter_candidate_members(nodes, similarity), "candidates")
    links = materialize(_verify_candidates(candidates, texts, similarity), "links")
    roots = connected_components(links.select(struct(*_KEY_COLS).alias("node"), "root"))
    return _SimilarityGraph(documents, nodes, links, roots.select("node.*", "root"))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's digest, byte length and signature (null if it has no words)."""

    def compute_minhash(batch: pa.Array) -> pa.Array:
        return to_list_array(
            similarity.signatures(batch).ravel(), np.full(len(batch), similarity.bands)
        )

    has_words = col("text").rlike(WORD_PATTERN)
    # Spark evaluates Python UDFs on every row, even inside when(), so rows without words need a
    # placeholder word.
    udf_input = when(has_words, col("text")).otherwise("-")
    return texts.select(
        *_KEY_COLS,
        "doc_id",
        unhex(F.left(sha2("text", 256), lit(32))).alias("digest"),
        pmod(F.hash(*_KEY_COLS), lit(NUM_SALTS)).alias("salt"),
        octet_length("text").alias("bytes"),
        when(
            has_words, map_texts(udf_input, lambda: compute_minhash, "ARRAY<BIGINT>")
        ).alias("signature"),
    ).distinct()


def _build_nodes(documents: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its document count and those documents' salts."""
    grouped = documents.filter("signature IS NOT NULL").groupBy(
        "digest", "bytes", "signature"
    )
    nodes = grouped.agg(
        F.min(struct(*_KEY_COLS)).alias("first"),
        count("*").alias("copies"),
        collect_set("salt").alias("salts"),
    )
    return nodes.select("first.*", "digest", "bytes", "signature", "copies", "salts")


def _filter_candidate_members(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of each tile that have a candidate pair in that tile after pruning."""
    members = _bucket_members(nodes).join(nodes, _KEY_COLS)
    own_block = pmod(xxhash64(*_KEY_COLS, "band"), col("blocks"))
    other_block = col("other")
    tile_members = members.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_members = tile_members.withColumns(
        {
            "low": least(own_block, other_block),
            "high": greatest(own_block, other_block),
            "on_right": own_block > other_block,
        }
    ).select(*_TILE_COLS, *_MEMBER_COLS)
    tiles = _group_by_tile(tile_members, lit(8 * similarity.bands))
    return tiles.mapInArrow(
        partial(_prune_tile_batches, similarity=similarity), tile_members.schema
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each bucket with more than one node, plus the bucket's block count."""
    block_fraction = least(
        greatest(col("bytes") / BLOCK_BYTES, lit(1 / BLOCK_NODES)), lit(1)
    )
    entries = nodes.select(
        *_KEY_COLS,
        pmod(F.hash(*_KEY_COLS), lit(_NUM_BUCKET_SALTS)).alias("salt"),
        block_fraction.alias("share"),
        posexplode("signature").alias("band", "bucket"),
    )
    buckets = entries.groupBy("band", "bucket").agg(
        count("*").alias("size"),
        ceil(F.sum("share")).alias("blocks"),
        expr("bit_or(shiftleft(1L, salt))").alias("salts"),
    )
    all_salts = sequence(lit(0), lit(_NUM_BUCKET_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: bit_get("salts", salt) == 1)
    salted_buckets = buckets.filter("size > 1").withColumn("salt", explode(used_salts))
    members = entries.join(
        salted_buckets.hint("shuffle_hash"), ["band", "bucket", "salt"]
    )
    return members.select(*_KEY_COLS, "band", "bucket", "blocks")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs exactly and return one row per tile and linked node.

    ``links`` is the number of documents the node is linked to, and ``root`` is a node in its class.
    """
    candidate_texts = prefilter_by_keys(
        texts.select(*_KEY_COLS, "text"), candidates, _KEY_COLS
    ).dropDuplicates(_KEY_COLS)
    return _group_by_tile(
        candidates.join(candidate_texts, _KEY_COLS), octet_length("text")
    ).mapInArrow(
        partial(_verify_tile_batches, similarity=similarity),
        "doc BIGINT, variant INT, root STRUCT<doc: BIGINT, variant: INT>, links BIGINT",
    )


def _group_by_tile(tile_members: DataFrame, weight: Column) -> DataFrame:
    """Return one row per tile, with its members and their total size in bytes."""
    members = collect_list(struct(*tile_members.drop(*_TILE_COLS).columns)).alias(
        "members"
    )
    return (
        tile_members.repartition(*_TILE_COLS)
        .groupBy(*_TILE_COLS)
        .agg(members, F.sum(weight).alias("weight"))
    )


class _Tiles:
    """The flattened members of a batch of tiles, sorted by tile with the left block first."""

    def __init__(self, tiles: pa.RecordBatch) -> None:
        sizes = tiles["members"].value_lengths().to_numpy()
        members = pa.RecordBatch.from_struct_array(tiles["members"].flatten())
        self.rows, self.tile = tiles, segment_ids(sizes)
        on_right = members["on_right"].to_numpy(zero_copy_only=False)
        order = np.lexsort([on_right, self.tile])
        self.members = members.take(order)

        # In a single-block tile, pair each node with the nodes after it. In a two-block tile, pair
        # each left node with every right node.
        self._stops = offsets(sizes)[1:][self.tile]
        right_sizes = np.bincount(self.tile[on_right], minlength=len(tiles))[self.tile]
        is_single_block = (tiles["low"].to_numpy() == tiles["high"].to_numpy())[
            self.tile
        ]
        cross_block_starts = self._stops - np.where(on_right[order], 0, right_sizes)
        self._starts = np.where(
            is_single_block, np.arange(len(order)) + 1, cross_block_starts
        )

    @classmethod
    def each_in(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Tiles"]:
        for batch in batches:
            for batch_slice in slice_by_weight(
                batch["weight"].to_numpy(), SLICE_BYTES // 2
            ):
                yield cls(batch[batch_slice])

    def plausible_pairs(
        self, similarity: SimilarityConfig
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        signatures = (
            self.members["signature"].flatten().to_numpy().reshape(-1, similarity.bands)
        )
        band = self.rows["band"].to_numpy()[self.tile]
        for left, right in iter_index_pairs(self._starts, self._stops):
            yield similarity.plausible(signatures, left, right, band[left])


def _prune_tile_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for tiles in _Tiles.each_in(batches):
        is_candidate = np.zeros(len(tiles.members), bool)
        for left, right in tiles.plausible_pairs(similarity):
            is_candidate[left] = is_candidate[right] = True
        tile_keys = tiles.rows.select(_TILE_COLS).take(tiles.tile[is_candidate])
        members = tiles.members.filter(is_candidate)
        yield pa.record_batch(
            tile_keys.columns + members.columns, _TILE_COLS + _MEMBER_COLS
        )


def _verify_tile_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for tiles in _Tiles.each_in(batches):
        left, right = _find_similar_pairs(tiles, similarity)
        keys = tiles.members.select(_KEY_COLS)
        doc_counts = tiles.members["copies"].to_numpy()
        link_counts = np.zeros(len(keys), np.int64)
        np.add.at(link_counts, left, doc_counts[right])
        np.add.at(link_counts, right, doc_counts[left])
        _, first_rows, node_ids = np.unique(
            np.column_stack(keys.columns),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        root_keys = keys.take(
            first_rows[
                _label_components(len(first_rows), node_ids[left], node_ids[right])
            ][node_ids]
        )
        result = keys.append_column("root", root_keys.to_struct_array()).append_column(
            "links", link_counts
        )
        yield result.filter(link_counts > 0)


def _find_similar_pairs(tiles: _Tiles, similarity: SimilarityConfig) -> np.ndarray:
    """Return the member pairs whose exact similarity meets the threshold, as a 2 x n array."""
    shingle_ids, shingle_offsets = similarity.shingles(tiles.members["text"])

    @cache
    def get_shingle_set(row: int) -> np.ndarray:
        sorted_ids = np.sort(
            shingle_ids[shingle_offsets[row] : shingle_offsets[row + 1]]
        )
        return sorted_ids[changes(sorted_ids)]

    pairs = []
    for left, right in tiles.plausible_pairs(similarity):
        shingle_sets = (map(get_shingle_set, rows.tolist()) for rows in (left, right))
        is_similar = np.fromiter(
            map(similarity.reached, *shingle_sets), bool, len(left)
        )
        pairs.append([left[is_similar], right[is_similar]])
    return np.concatenate(pairs, axis=1)


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        edge_labels = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*edge_labels), np.minimum(*edge_labels))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
