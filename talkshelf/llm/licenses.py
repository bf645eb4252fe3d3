"""License text detection using n-gram matching and diagonal voting.

Every word n-gram in a document is hashed and joined to its positions in the templates. Each hit
votes for a diagonal: its document position minus its template position. An exact copy of a
template puts all its votes on one diagonal, while inserted or deleted words shift later votes to a
nearby one. Nearby diagonals are merged, and each group with enough votes becomes a candidate span
that is verified against the document's words.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    posexplode_outer,
    sort_array,
    struct,
)

from talkshelf.llm.arrays import (
    to_list_array,
    segment_ids,
    concat_ranges,
    split_batches,
)
from talkshelf.llm.frames import document_key, map_texts, materialize, sanitize_text
from talkshelf.llm.license_texts import TEMPLATES, LicenseTemplate
from talkshelf.llm.words import TokenizedTexts, to_binary_array, to_buffer_and_offsets
from talkshelf.operators.joins import prefilter_by_keys

# Words per n-gram. A shorter template is treated as a single n-gram of its own length.
NGRAM_SIZE = 3

# Templates are sent to every task, so their total size is capped.
MAX_TEMPLATE_WORDS = 1_000_000

_KEY_COLS = ["doc", "variant"]
_MATCH_SCHEMA = "start BIGINT, stop BIGINT, label STRING, template BIGINT, score DOUBLE"

# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_BYTE_NORMALIZATION_TABLE[
    [b for b in range(128) if chr(b) not in string.ascii_letters + string.digits]
] = ord(" ")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and ``matches`` sorted by position.

    A word is a run of ASCII letters (case-insensitive), digits and non-ASCII characters.
    Each match has zero-based ``start`` and ``stop`` word offsets, a ``label``, the ``template``
    index and a ``score``: the length of the longest common subsequence of the span and the
    template, divided by the length of the longer one. For templates that require an exact match,
    every occurrence is reported, including overlapping ones.

    Null or empty text has no words and no matches. Rows are deduplicated by id and text. Other
    columns are ignored, and empty input produces no rows.
    """
    texts = docs.select(
        *document_key(id_col, text_col),
        col(id_col).alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    spans = materialize(
        _find_candidate_spans(
            _count_diagonal_hits(texts, _build_template_ngrams(templates))
        ),
        "spans",
    )
    candidates = prefilter_by_keys(
        texts.select(*_KEY_COLS, "text"), spans, _KEY_COLS
    ).dropDuplicates(_KEY_COLS)
    matches = candidates.join(spans, _KEY_COLS).mapInArrow(
        partial(_verify_spans, templates=templates),
        f"doc BIGINT, variant INT, matches ARRAY<STRUCT<{_MATCH_SCHEMA}>>",
    )
    n_words = map_texts("text", lambda: _count_words, "BIGINT").alias("n_words")
    word_counts = texts.select(*_KEY_COLS, "doc_id", n_words).distinct()
    return word_counts.join(matches, _KEY_COLS, "left").select(
        "doc_id", "n_words", coalesce(sort_array("matches"), array()).alias("matches")
    )


def lcs_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence length using Hyyrö's bit-parallel algorithm (2004)."""
    position_masks = Counter()
    for position, word in enumerate(second):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(second)) - 1
    for word in first:
        matched = unmatched & position_masks[word]
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(second) - unmatched.bit_count()


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = to_buffer_and_offsets(texts)
    return TokenizedTexts(to_binary_array(_BYTE_NORMALIZATION_TABLE[data], offsets))


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(_tokenize(texts).counts)


def _build_template_ngrams(templates: Sequence[LicenseTemplate]) -> pa.Table:
    """Build a lookup table of template n-grams with their positions and match thresholds."""
    words = _tokenize(pa.array([template.text for template in templates], pa.string()))
    min_scores = np.array([template.min_score for template in templates], float)
    if not 0 < words.counts.sum() <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_WORDS:,} words"
        )
    if not ((words.counts > 0) & (min_scores > 0.5) & (min_scores <= 1)).all():
        raise ValueError(
            "every template needs words, and a least score above 0.5 and at most 1"
        )
    ngram_sizes = np.minimum(words.counts, NGRAM_SIZE)
    ngram_counts = words.counts - ngram_sizes + 1
    # Each edit shifts the diagonal by at most one and invalidates at most n n-grams.
    max_edits = np.floor(words.counts * (1 / min_scores - 1) + 1e-9).astype(np.int64)
    template_ids = segment_ids(ngram_counts)
    word_indices = concat_ranges(words.firsts, ngram_counts)
    hashes = words.grams(*range(1, NGRAM_SIZE + 1))
    return pa.table(
        {
            "gram": hashes[word_indices, ngram_sizes[template_ids] - 1].view(np.int64),
            "template": template_ids,
            "template_place": word_indices - words.firsts[template_ids],
            "size": ngram_sizes[template_ids],
            "drift": max_edits[template_ids],
            "min_votes": np.maximum(ngram_counts - max_edits * ngram_sizes, 1)[
                template_ids
            ],
        }
    )


def _count_diagonal_hits(texts: DataFrame, known: pa.Table) -> DataFrame:
    """Aggregate the n-gram hit count and word span per document, template and diagonal."""
    sizes = known["size"].unique().to_pylist()

    def hash_ngrams(batch: pa.Array) -> pa.Array:
        words = _tokenize(batch)
        return to_list_array(
            words.grams(*sizes).ravel().view(np.int64), words.counts * len(sizes)
        )

    # A non-outer explode would make Spark hash every text a second time to filter out empty arrays.
    exploded = posexplode_outer(map_texts("text", lambda: hash_ngrams, "ARRAY<BIGINT>"))
    ngrams = texts.select(*_KEY_COLS, exploded.alias("number", "gram"))
    hits = ngrams.join(broadcast(texts.sparkSession.createDataFrame(known)), "gram")
    hits = hits.withColumn("place", expr(f"number div {len(sizes)}"))
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    return hits.groupBy(*_KEY_COLS, "template", "drift", "min_votes", diagonal).agg(
        count("*").alias("votes"),
        F.min("place").alias("start"),
        F.max(col("place") + col("size")).alias("stop"),
    )


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """Merge diagonals within the edit tolerance and collect spans with enough votes per document."""
    window = Window.partitionBy(*_KEY_COLS, "template").orderBy("diagonal")
    is_new_group = col("diagonal") - lag("diagonal").over(window) > col("drift")
    grouped = votes.withColumn("apart", is_new_group).withColumn(
        "group", count_if("apart").over(window)
    )
    merged = grouped.groupBy(*_KEY_COLS, "template", "min_votes", "group").agg(
        F.sum("votes").alias("votes"),
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
    )
    spans = collect_list(struct("template", "start", "stop")).alias("spans")
    return merged.filter("votes >= min_votes").groupBy(*_KEY_COLS).agg(spans)


def _verify_spans(
    batches: Iterator[pa.RecordBatch], templates: Sequence[LicenseTemplate]
) -> Iterator[pa.RecordBatch]:
    """Keep the candidate spans whose LCS similarity meets their template's ``min_score``."""
    template_tokens = [
        _tokenize(pa.array([template.text])).spellings().to_pylist()
        for template in templates
    ]
    labels = pa.array([template.label for template in templates])
    min_scores = np.array([template.min_score for template in templates], float)

    def lcs_similarity(candidate: pa.Array, reference: list[bytes]) -> float:
        return lcs_length(candidate.to_pylist(), reference) / max(
            len(candidate), len(reference)
        )

    for batch in split_batches(batches):
        words, spans = _tokenize(batch["text"]), batch["spans"]
        row_ids, tokens = (
            segment_ids(spans.value_lengths().to_numpy()),
            words.spellings(),
        )
        template_ids, starts, stops = (
            field.to_numpy() for field in spans.flatten().flatten()
        )
        token_ranges = zip(
            words.firsts[row_ids] + starts, words.firsts[row_ids] + stops, template_ids
        )
        scores = np.array(
            [
                lcs_similarity(tokens[lo:hi], template_tokens[idx])
                for lo, hi, idx in token_ranges
            ]
        )
        is_match = scores >= min_scores[template_ids]
        matches = pa.StructArray.from_arrays(
            [starts, stops, labels.take(template_ids), template_ids, scores],
            ["start", "stop", "label", "template", "score"],
        )
        doc_matches = to_list_array(
            matches.filter(is_match),
            np.bincount(row_ids[is_match], minlength=len(batch)),
        )
        yield batch.select(_KEY_COLS).append_column("matches", doc_matches)
