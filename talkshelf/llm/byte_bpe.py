"""Byte-level BPE encoding and decoding from a ranks file, matching ``tiktoken`` output.

Text is split into pre-tokens, which are encoded in one of two ways. Most are already in the
vocabulary and are found with a single minimal perfect hash lookup. The rest go through BPE merging,
using a linked list of bytes and a heap of adjacent pairs, which takes O(n log n) for n bytes.

Letter and digit classes follow Unicode 16.0, as in ``tiktoken``. Characters added in later versions
are split as symbols.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from talkshelf.llm.arrays import to_list_array, offsets, concat_ranges
from talkshelf.llm.frames import map_texts, read_vocabulary, expand_struct
from talkshelf.llm.memo import WorkerCache
from talkshelf.llm.perfect_hash import PerfectHash

# Pre-tokenization pattern for GPT-2 and compatible vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_PIECES_PER_BATCH = 2**18

# Letters and digits added after Unicode 16.0 that the ``regex`` package recognises.
_UNSUPPORTED_UNICODE_CHARS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)


class Vocabulary:
    """A byte-level BPE vocabulary. Each token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._split = regex.compile(split_pattern)
        if self._split.groups:
            raise ValueError("a split pattern must not have capturing groups")
        self._whole = PerfectHash(list(ranks))
        self._ids = np.fromiter(ranks.values(), np.int32)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, split_pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        fields = read_vocabulary(spark, path).split()
        ranks = zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        return cls(dict(ranks), split_pattern)

    def encode(self, texts: pa.Array, cache: WorkerCache) -> pa.ListArray:
        """Return the token ids of each text.

        A single-text batch may hold a very large text, so it is pre-tokenized incrementally.
        """
        has_unsupported = pc.match_substring_regex(
            texts, _UNSUPPORTED_UNICODE_CHARS
        ).to_pylist()
        if len(texts) == 1:
            pieces = self._pre_tokens(texts[0].as_py(), has_unsupported[0])
            id_chunks = [self._ids[:0]]
            while batch := list(islice(pieces, MAX_PIECES_PER_BATCH)):
                id_chunks.append(self._resolve(batch, cache)[0])
            return to_list_array(np.concatenate(id_chunks), [sum(map(len, id_chunks))])
        pieces_by_text = [
            (
                list(self._pre_tokens(text, needs_masking))
                if needs_masking
                else self._split.findall(text)
            )
            for text, needs_masking in zip(texts.to_pylist(), has_unsupported)
        ]
        ids, sizes = self._resolve(list(chain.from_iterable(pieces_by_text)), cache)
        return to_list_array(
            ids,
            np.diff(
                offsets(sizes)[
                    offsets([len(text_pieces) for text_pieces in pieces_by_text])
                ]
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        joined = pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def _pre_tokens(self, text: str, has_unsupported: bool) -> Iterator[str]:
        """Yield pre-tokens lazily, masking post-Unicode 16.0 characters so they match as symbols."""
        masked = (
            regex.sub(_UNSUPPORTED_UNICODE_CHARS, "\ufffd", text)
            if has_unsupported
            else text
        )
        return (
            text[match.start() : match.end()] for match in self._split.finditer(masked)
        )

    def _resolve(
        self, pieces: list[str], cache: WorkerCache
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and the id count per pre-token, encoding each distinct one once."""
        dict_encoded = pa.array(pieces, pa.large_binary()).dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        positions = self._whole.find(distinct)
        is_miss = positions < 0
        misses = distinct[is_miss].tolist()
        cached = cache.covering(misses, lambda uncached: map(self._merge, uncached))
        merged = [cached[piece] for piece in misses]

        # Gather from a single buffer: the vocabulary ids, then the ids of the merged pre-tokens.
        id_buffer = np.concatenate(
            [self._ids, np.frombuffer(b"".join(merged), np.int32)]
        )
        sizes = np.ones(len(distinct), np.int64)
        sizes[is_miss] = np.fromiter(map(len, merged), np.int64) // id_buffer.itemsize
        positions[is_miss] = len(self._ids) + offsets(sizes[is_miss])[:-1]
        indices = dict_encoded.indices.to_numpy()
        return (
            id_buffer[concat_ranges(positions[indices], sizes[indices])],
            sizes[indices],
        )

    def _merge(self, piece: bytes) -> bytes:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        Returns the ids as packed 32-bit integers. Each part is identified by its start offset.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, pos, pos + 1, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(piece[pos : pos + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, left, right, stop = heapq.heappop(heap)
            if next_pos[left] != right or next_pos[right] != stop:
                continue
            next_pos[left], next_pos[right], prev_pos[stop] = stop, -1, left
            prev_start = prev_pos[left]
            next_stop = next_pos[stop]
            if (
                prev_start >= 0
                and (rank := get_rank(piece[prev_start:stop])) is not None
            ):
                heapq.heappush(heap, (rank, prev_start, left, stop))
            if stop < size and (rank := get_rank(piece[left:next_stop])) is not None:
                heapq.heappush(heap, (rank, left, stop, next_stop))
        ids, pos = array("i"), 0
        while pos < size:
            ids.append(get_rank(piece[pos : next_pos[pos]]))
            pos = next_pos[pos]
        return ids.tobytes()


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, empty for null or empty text.

    Special tokens are not supported. With ``round_trip``, the same pass also adds ``decoded``, the
    ids decoded back to bytes. Duplicate rows are each encoded. Existing columns with those names
    are overwritten and all others are preserved. Empty input gives empty output.
    """
    cache = WorkerCache(docs.sparkSession)

    def encode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts, cache)
        fields = (
            {"ids": ids, "decoded": vocabulary.decode(ids)}
            if round_trip
            else {"ids": ids}
        )
        return pa.record_batch(fields).to_struct_array()

    schema = "ids ARRAY<INT>, decoded BINARY" if round_trip else "ids ARRAY<INT>"
    return expand_struct(docs, map_texts(text_col, lambda: encode, schema))


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add a binary ``decoded`` column, null if the id list is null or has a null or unknown id."""

    @arrow_udf("BINARY")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return df.withColumn("decoded", decode(ids_col))
