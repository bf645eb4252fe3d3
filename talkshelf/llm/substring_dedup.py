"""Substring deduplication: remove repeated passages from a corpus, keeping the first occurrence.

Shuffling every word window would move many times the size of the corpus. Instead:

1. Exact duplicates of an earlier text are skipped, since all of their windows are repeats.
2. Recompression assigns each window an anchor, a high-level symbol shared by equal windows. About
   one anchor per eight words is shuffled, and windows with a unique anchor are ruled out.
3. The remaining candidate windows are verified using 128-bit fingerprints of all their words.

Both shuffles move records packed into binary blocks. Each task first resolves duplicates locally
and emits one record per hash, so a very common passage does not create a hot key.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from talkshelf.llm.arrays import (
    changes,
    to_list_array,
    segment_ids,
    concat_ranges,
    find_runs,
    mix64,
    split_batches,
)
from talkshelf.llm.frames import document_key, materialize, sanitize_text
from talkshelf.llm.recompression import compute_window_anchors
from talkshelf.llm.words import (
    TokenizedTexts,
    to_binary_array,
    ngram_hashes,
    to_buffer_and_offsets,
)

# Bytes of input text per shuffle bucket, and the maximum number of windows processed at once.
BUCKET_TEXT_BYTES = 4 * 2**20
WINDOWS_AT_ONCE = 2**17

# Record layouts: a span of consecutive windows in a document, a span with its anchor hash, and a
# single window with its fingerprint.
_POSITION_FIELDS = [("doc", "<i8"), ("variant", "<i4"), ("start", "<i4")]
_SPAN_DTYPE = np.dtype([*_POSITION_FIELDS, ("count", "<i4")])
_ANCHOR_DTYPE = np.dtype([("name", "<u8"), *_POSITION_FIELDS, ("count", "<i4")])
_WINDOW_DTYPE = np.dtype([("name", "<u8"), ("check", "<u8"), *_POSITION_FIELDS])

_KEY_COLS = ["doc", "variant"]
_BLOCK_SCHEMA = "bucket BIGINT, settled BOOLEAN, block BINARY"

# Maps records to (unresolved records, one per hash; duplicate spans found).
DuplicateResolver = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    An occurrence is earlier if it has a smaller id or starts earlier in the same text. All windows
    are evaluated against the original input. Every row is returned with its remaining text, spacing
    preserved, plus ``n_words``, ``n_removed`` and ``removed``, the ``(start, stop)`` ranges of the
    removed words.

    Null texts stay null, and texts shorter than a window are unchanged. Rows with the same id and
    text are treated as one document and get the same result. ``frames.document_key`` orders rows
    with duplicate or null ids. Input columns named like the three new columns are replaced, all
    others are preserved, and empty input gives empty output.
    """
    if not 1 <= window < 2**16:
        raise ValueError("a window must have between 1 and 65,535 words")
    renamed = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    id_alias, text_alias = (
        renamed.columns[docs.columns.index(name)] for name in (id_col, text_col)
    )
    other_cols = [name for name in renamed.columns if name != text_alias]
    keyed = renamed.select(
        *document_key(id_alias, text_alias),
        sanitize_text(text_alias).alias("text"),
        isnull(text_alias).alias("was_null"),
        *other_cols,
    )
    originals = materialize(_first_doc_per_text(keyed), "originals")
    num_buckets = (
        1 + (originals.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_TEXT_BYTES
    )

    # All three passes over the texts read the same columns, so they reuse a single shuffle.
    texts = keyed.join(
        originals.select(*_KEY_COLS, lit(True).alias("original")), _KEY_COLS, "left"
    )
    candidates = _find_duplicate_spans(
        texts,
        partial(_emit_anchor_records, window=window),
        _resolve_anchors,
        _ANCHOR_DTYPE,
        num_buckets,
    )
    duplicates = _find_duplicate_spans(
        texts.join(candidates, _KEY_COLS, "left"),
        partial(_emit_window_records, window=window),
        _resolve_windows,
        _WINDOW_DTYPE,
        num_buckets,
    )
    added_schema = StructType.fromDDL(
        "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
    )
    deduped = texts.join(duplicates, _KEY_COLS, "left").mapInArrow(
        lambda batches: (
            _remove_windows(batch, window) for batch in split_batches(batches)
        ),
        StructType([*keyed.schema, *added_schema]),
    )
    deduped = deduped.withColumn(text_alias, when(~col("was_null"), col("text")))
    col_mapping = zip(renamed.columns, docs.columns)
    return deduped.select(
        *(
            col(alias).alias(name)
            for alias, name in col_mapping
            if name.lower() not in added_schema.names
        ),
        *added_schema.names,
    )


def _first_doc_per_text(keyed: DataFrame) -> DataFrame:
    """Return the earliest document key and the byte length of each distinct text."""
    texts = keyed.select(
        unhex(sha2("text", 256)).alias("digest"),
        struct(*_KEY_COLS, octet_length("text").alias("bytes")).alias("first"),
    )
    return texts.groupBy("digest").agg(F.min("first").alias("first")).select("first.*")


def _find_duplicate_spans(
    texts: DataFrame,
    emit_records: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    resolve: DuplicateResolver,
    dtype: np.dtype,
    num_buckets: int,
) -> DataFrame:
    """Shuffle records by hash and return the duplicate spans found in each document."""

    def pack_resolved(spans: np.ndarray) -> pa.RecordBatch:
        return _pack_records(
            spans, mix64(spans["doc"].view(np.uint64)) % num_buckets, True
        )

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            is_new_document = changes(*(batch[name].to_numpy() for name in _KEY_COLS))
            for records in emit_records(batch.filter(is_new_document)):
                unresolved, spans = resolve(records)
                yield _pack_records(unresolved, unresolved["name"] % num_buckets, False)
                yield pack_resolved(spans)

    def resolve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = [np.empty(0, dtype)]
        for batch in batches:
            yield batch.filter(batch["settled"])
            pending.append(
                _unpack_records(
                    batch["block"].filter(pc.invert(batch["settled"])), dtype
                )
            )
            if sum(map(len, pending)) > 2 * len(pending[0]) + BUCKET_TEXT_BYTES // 4:
                unresolved, spans = resolve(np.concatenate(pending))
                pending = [unresolved]
                yield pack_resolved(spans)
        yield pack_resolved(resolve(np.concatenate(pending))[1])

    blocks = texts.mapInArrow(resolve_partition, _BLOCK_SCHEMA).groupBy("bucket")
    span_blocks = blocks.applyInArrow(resolve_bucket, _BLOCK_SCHEMA).groupBy("bucket")
    return span_blocks.applyInArrow(
        _group_spans_by_document,
        "doc BIGINT, variant INT, starts ARRAY<INT>, counts ARRAY<INT>",
    )


def _emit_anchor_records(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    """Yield a record per span of windows sharing an anchor, skipping exact duplicate texts."""
    batch = batch.filter(batch["original"])
    words = TokenizedTexts(batch["text"])
    word_hashes = words.names()[0]
    text_ends = words.firsts + words.counts
    for offset in range(0, len(word_hashes), WINDOWS_AT_ONCE):
        # An anchor depends only on its window, so texts can be concatenated and parsed in chunks.
        anchors, anchor_positions = compute_window_anchors(
            word_hashes[offset : offset + WINDOWS_AT_ONCE + window - 1], window
        )
        positions = offset + np.arange(len(anchors))
        rows = np.searchsorted(text_ends, positions, "right")
        in_bounds = positions + window <= text_ends[rows]
        anchors = anchors[in_bounds]
        positions = positions[in_bounds]
        rows = rows[in_bounds]
        run_starts, counts = find_runs(changes(anchors, anchor_positions[in_bounds]))
        records = _build_records(
            _ANCHOR_DTYPE,
            batch,
            rows[run_starts],
            positions[run_starts] - words.firsts[rows[run_starts]],
        )
        records["name"], records["count"] = mix64(anchors[run_starts]), counts
        yield records


def _resolve_anchors(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per anchor, and all spans whose anchor occurs more than once.

    A repeated anchor is retained as a zero-length record so later occurrences still match it.
    """
    records = records.take(np.argsort(records["name"]))
    run_starts, run_lengths = find_runs(changes(records["name"]))
    duplicates = records[
        np.repeat(run_lengths > 1, run_lengths) & (records["count"] > 0)
    ]
    unresolved = records.take(run_starts)
    unresolved["count"][run_lengths > 1] = 0
    return unresolved, _build_spans(duplicates, duplicates["count"])


def _emit_window_records(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    """Yield a fingerprinted record for each window in the candidate spans."""
    batch = batch.filter(pc.is_valid(batch["starts"]))
    words = TokenizedTexts(batch["text"])
    word_hashes = words.names()
    rows, starts, counts = _flatten_spans(batch)
    rows, positions = np.repeat(rows, counts), concat_ranges(
        words.firsts[rows] + starts, counts
    )
    for offset in range(0, word_hashes.shape[1], WINDOWS_AT_ONCE):
        chunk = slice(*np.searchsorted(positions, [offset, offset + WINDOWS_AT_ONCE]))
        fingerprints = ngram_hashes(
            word_hashes[:, offset : offset + WINDOWS_AT_ONCE + window - 1], window
        )
        records = _build_records(
            _WINDOW_DTYPE,
            batch,
            rows[chunk],
            positions[chunk] - words.firsts[rows[chunk]],
        )
        records["name"], records["check"] = fingerprints[:, positions[chunk] - offset]
        yield records


def _resolve_windows(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest window per fingerprint, and spans for its duplicates at other positions."""
    records = records.take(
        np.lexsort([records[field] for field in reversed(_WINDOW_DTYPE.names)])
    )
    is_earliest = changes(records["name"], records["check"])
    is_new_position = changes(records["doc"], records["variant"], records["start"])
    return records[is_earliest], _build_spans(
        records[~is_earliest & is_new_position], 1
    )


def _group_spans_by_document(blocks: pa.Table) -> pa.Table:
    """Return one row per document, with its spans sorted and adjacent spans merged."""
    spans = _unpack_records(blocks["block"].combine_chunks(), _SPAN_DTYPE)
    spans = spans.take(np.lexsort([spans["start"], spans["variant"], spans["doc"]]))
    doc_starts, span_counts = find_runs(changes(spans["doc"], spans["variant"]))
    rows, starts, stops = _merge_ranges(
        segment_ids(span_counts), spans["start"], spans["start"] + spans["count"]
    )
    span_counts = np.bincount(rows)
    return pa.table(
        {
            "doc": spans["doc"][doc_starts],
            "variant": spans["variant"][doc_starts],
            "starts": to_list_array(starts, span_counts),
            "counts": to_list_array(stops - starts, span_counts),
        }
    )


def _remove_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Remove the duplicate windows from each text, and every window from exact duplicate texts."""
    words = TokenizedTexts(batch["text"])
    rows, starts, counts = _flatten_spans(batch)
    is_duplicate = pc.is_null(batch["original"]).to_numpy(zero_copy_only=False)
    duplicate_rows = np.flatnonzero(is_duplicate & (words.counts >= window))
    insert_at = np.searchsorted(rows, duplicate_rows)
    rows, starts, stops = _merge_ranges(
        np.insert(rows, insert_at, duplicate_rows),
        np.insert(starts, insert_at, 0),
        np.insert(
            starts + counts + window - 1, insert_at, words.counts[duplicate_rows]
        ),
    )
    removed = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    passthrough = batch.drop_columns(["original", "starts", "counts"])
    return pa.record_batch(
        {
            **dict(zip(passthrough.column_names, passthrough.columns)),
            "text": words.without(rows, starts, stops),
            "n_words": words.counts,
            "n_removed": np.bincount(rows, stops - starts, len(batch)).astype(np.int64),
            "removed": to_list_array(removed, np.bincount(rows, minlength=len(batch))),
        }
    )


def _merge_ranges(
    text: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping ranges per text. Both starts and stops must be sorted."""
    is_new_range = changes(text)
    is_new_range[1:] |= starts[1:] > stops[:-1]
    run_starts, run_lengths = find_runs(is_new_range)
    return text[run_starts], starts[run_starts], stops[run_starts + run_lengths - 1]


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the row index, start and count of every span in the batch."""
    starts, counts = batch["starts"], batch["counts"]
    rows = segment_ids(starts.value_lengths().fill_null(0).to_numpy())
    return (
        rows,
        starts.flatten().to_numpy().astype(np.int64),
        counts.flatten().to_numpy(),
    )


def _build_records(
    dtype: np.dtype, batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    records = np.empty(len(rows), dtype)
    records["doc"] = batch["doc"].to_numpy()[rows]
    records["variant"] = batch["variant"].to_numpy()[rows]
    records["start"] = starts
    return records


def _build_spans(records: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    spans = np.empty(len(records), _SPAN_DTYPE)
    for field, _ in _POSITION_FIELDS:
        spans[field] = records[field]
    spans["count"] = counts
    return spans


def _pack_records(
    records: np.ndarray, bucket: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Return one row per bucket, with its records serialized into a single binary block."""
    order = np.argsort(bucket, kind="stable")
    bucket_starts, _ = find_runs(changes(bucket[order]))
    byte_offsets = np.append(bucket_starts, len(records)) * records.itemsize
    return pa.record_batch(
        {
            "bucket": bucket[order[bucket_starts]].astype(np.int64),
            "settled": np.full(len(bucket_starts), settled),
            "block": to_binary_array(
                records.take(order).view(np.uint8), byte_offsets
            ).cast(pa.binary()),
        }
    )


def _unpack_records(blocks: pa.Array, dtype: np.dtype) -> np.ndarray:
    return to_buffer_and_offsets(blocks)[0].view(dtype)
