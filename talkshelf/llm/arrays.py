"""NumPy and Arrow helpers for vectorized batch processing with bounded task memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits on the text bytes and row pairs that a task processes at once.
SLICE_BYTES = 2 * 2**20
MAX_PAIRS_PER_SLICE = 2**15


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices that total at most ``max_weight`` or contain a single item."""
    cumulative_weights = offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split an array of texts into slices of about ``SLICE_BYTES``."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` of the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def iter_index_pairs(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each ``i`` with ``range(starts[i], stops[i])``, about ``MAX_PAIRS_PER_SLICE`` at a time."""
    lengths = stops - starts
    for row_slice in slice_by_weight(lengths, MAX_PAIRS_PER_SLICE):
        yield row_slice.start + segment_ids(lengths[row_slice]), concat_ranges(
            starts[row_slice], lengths[row_slice]
        )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_changed


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into segments of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_matrix(rows: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers that mixes all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single 64-bit hash."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)
