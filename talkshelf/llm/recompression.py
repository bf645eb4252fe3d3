"""Recompression of a word sequence, used to select an anchor symbol for each sliding window.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016)
alternates two steps. Run compression replaces each run of equal symbols with a new symbol. Pair
compression partitions the symbols into left and right sets, and replaces each adjacent left-right
pair with a new symbol.

A symbol's ``name`` is a hash of what it replaces, and one bit of that hash determines its side.
Hashes are therefore globally consistent: every task assigns the same hash to the same run or pair
without a shared dictionary.

Identical passages are parsed identically except near their boundaries. To bound this effect, each
symbol records its *support*: the span of words read to produce it. Every occurrence of those words
produces the same symbol with the same support. The symbols whose support lies inside a window are
its *interior*, and identical windows have identical interiors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from talkshelf.llm.arrays import changes, combine_hashes, find_runs

_NO_ANCHOR = np.iinfo(np.uint64).max


class Symbols(NamedTuple):
    """Symbol hashes with inclusive word spans (``first``, ``last``) and supports (``low``, ``high``)."""

    name: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_window_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's anchor, a high-level interior symbol.

    The choice depends only on the window's words, so identical windows have the same anchor hash
    at the same relative offset. The hash covers the symbol's support. Adjacent windows usually
    share an anchor. A window with no interior symbol wide enough to be rare, such as one inside a
    long run, falls back to using the whole window as its anchor.
    """
    num_windows = max(len(word_hashes) - window + 1, 0)
    # The padding at each end is outside every window, so symbols that read it are never interior.
    padded = np.pad(word_hashes, 1)
    prefix_sums = np.cumsum(padded)
    anchors = prefix_sums[window : window + num_windows] - prefix_sums[:num_windows]
    positions = np.arange(num_windows)
    symbols = Symbols(*map(np.concatenate, zip(*_interior_symbols(padded, window))))
    anchor_hashes = (
        symbols.name + prefix_sums[symbols.high] - prefix_sums[symbols.low - 1]
    )

    # Prefer the narrowest support, which fits the most windows. Break ties by hash, then position.
    width = (symbols.high - symbols.low).astype(np.uint64)
    sort_key = (width << np.uint64(48)) | (
        anchor_hashes >> np.uint64(48) << np.uint64(32)
    )
    min_keys = _range_minimum(
        sort_key | np.arange(len(sort_key), dtype=np.uint64),
        np.maximum(symbols.high - window, 0),
        np.minimum(symbols.low, num_windows),
        num_windows,
    )
    has_anchor = min_keys != _NO_ANCHOR
    symbol_idx = min_keys[has_anchor].astype(np.uint32)
    anchors[has_anchor], positions[has_anchor] = (
        anchor_hashes[symbol_idx],
        symbols.first[symbol_idx] - 1,
    )
    return anchors, positions


def _interior_symbols(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each step's new symbols whose support fits in a window and covers over a third of it."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions, positions, positions)
    for level in range(window.bit_length() + 1):
        run_symbols, is_new_run = _compress_runs(symbols, word_hashes)
        symbols, is_new_pair = _compress_pairs(run_symbols, level)
        for candidates, is_new in ((run_symbols, is_new_run), (symbols, is_new_pair)):
            width = candidates.high - candidates.low + 1
            in_bounds = (candidates.low > 0) & (candidates.high < len(word_hashes) - 1)
            selected = np.flatnonzero(
                is_new & in_bounds & (width > window // 3) & (width <= window)
            )
            yield Symbols(*(field[selected] for field in candidates))


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge each run of equal symbols, returning the result and a mask of the new symbols."""
    start, length = find_runs(changes(symbols.name))
    end, is_new = start + length - 1, length > 1
    hashes = symbols.name[start]
    first = symbols.first[start]
    last = symbols.last[end]
    hashes[is_new] = combine_hashes(hashes[is_new], length[is_new].astype(np.uint64))

    # The adjacent word usually proves the run has ended; otherwise the adjacent symbol is needed.
    max_pos = len(word_hashes) - 1
    prev_pos = np.maximum(first - 1, 0)
    next_pos = np.minimum(last + 1, max_pos)
    low = symbols.low.take(
        start - (word_hashes[prev_pos] == word_hashes[last]), mode="clip"
    )
    high = symbols.high.take(
        end + (word_hashes[next_pos] == word_hashes[first]), mode="clip"
    )
    return (
        Symbols(
            hashes, first, last, np.minimum(low, prev_pos), np.maximum(high, next_pos)
        ),
        is_new,
    )


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair, returning the result and a mask of the new symbols."""
    is_left = (symbols.name & np.uint64(1 << level)) != 0
    start, length = find_runs(np.concatenate([[True], is_left[1:] | ~is_left[:-1]]))
    end, is_new = start + length - 1, length > 1
    hashes = symbols.name[start]
    pair_idx = np.flatnonzero(is_new)
    hashes[pair_idx] = combine_hashes(hashes[pair_idx], symbols.name[end[pair_idx]])

    # An unpaired symbol depends on the neighbour it failed to pair with, so extend its support.
    low = symbols.low.take(start - ~is_left[start], mode="clip")
    high = symbols.high.take(end + is_left[end], mode="clip")
    return Symbols(hashes, symbols.first[start], symbols.last[end], low, high), is_new


def _range_minimum(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the minimum value among the ranges that contain it.

    Uses a reverse sparse table: each range is inserted as two overlapping power-of-two intervals,
    which are then repeatedly halved.
    """
    minima = np.full(size, _NO_ANCHOR)
    levels = np.frexp(stops - starts)[1] - 1
    for level in range(levels.max(initial=0), -1, -1):
        range_idx = np.flatnonzero(levels == level)
        np.minimum.at(minima, starts[range_idx], values[range_idx])
        np.minimum.at(minima, stops[range_idx] - 2**level, values[range_idx])
        if half := 2**level // 2:
            minima[half:] = np.minimum(minima[half:], minima[:-half])
    return minima
