"""Word tokenization and n-gram hashing. A word is a run of anything but ASCII whitespace."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from talkshelf.functions.expressions import ColumnOrName
from talkshelf.llm.arrays import combine_hashes, offsets, concat_ranges

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Return the number of words, or 0 for a null text."""
    return coalesce(regexp_count(text, lit(pattern)), lit(0)).cast("long")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "))


def to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the buffer slices between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def to_buffer_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and byte offsets of the strings; the inverse of ``to_binary_array``."""
    strings = strings.cast(pa.large_binary())
    _, byte_offsets, data = strings.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, starting at index ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._text_edges = to_buffer_and_offsets(texts)
        self._in_word = (self._data != 0x20) & (
            (self._data < 0x09) | (self._data > 0x0D)
        )
        continues_word = np.zeros(len(self._data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self._text_edges] = False
        self._starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self._stops = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(self._starts, self._text_edges)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        return to_binary_array(
            self._data[self._in_word], offsets(self._stops - self._starts)
        )

    def names(self) -> np.ndarray:
        """Return the 128-bit hash of each word, as two rows of 64-bit halves."""
        encoded = self.spellings().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hash_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, distinct_words)), "<u8"
        )
        return hash_halves.reshape(-1, 2).T.take(encoded.indices.to_numpy(), axis=1)

    def grams(self, *sizes: int) -> np.ndarray:
        """Hash the n-gram of each size starting at each word, zero-padding past a text's end."""
        padding = max(sizes) - 1
        positions = concat_ranges(
            self.firsts + padding * np.arange(len(self.counts)), self.counts
        )
        padded = np.zeros(len(positions) + padding * len(self.counts), np.uint64)
        padded[positions] = self.names()[0]
        return np.column_stack(
            [ngram_hashes(padded, size)[positions] for size in sizes]
        )

    def without(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Array:
        """Return the texts with the given word ranges and their trailing whitespace removed.

        The ranges must be sorted and disjoint.
        """
        byte_starts = self._starts[self.firsts[rows] + starts]
        next_word_starts = np.append(self._starts, len(self._data))[
            self.firsts[rows] + stops
        ]
        byte_stops = np.minimum(next_word_starts, self._text_edges[rows + 1])
        boundaries = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_stops]).ravel(), [len(self._data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        lengths = np.diff(self._text_edges)
        np.subtract.at(lengths, rows, byte_stops - byte_starts)
        return to_binary_array(self._data[keep_mask], offsets(lengths)).cast(
            pa.string()
        )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine every ``size`` consecutive hashes along the last axis, using prefix doubling."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        hashes = combine_hashes(hashes[..., :-step], hashes[..., step:])
        covered += step
    return hashes
