"""Exact token counts for texts of any length, without encoding a very long text all at once.

A tokenizer needs hundreds of bytes of memory per character, so long texts are encoded in
overlapping chunks. Adjacent chunks are spliced at a *stable boundary* that both report: a position
that no token can span and across which the tokenizer carries no state. The left chunk is correct
from its own splice point onward, which proves that the full text has the same boundary. From there,
the right chunk must produce the same tokens as the full text. If an overlap contains no stable
boundary, it is widened.
"""

import json
import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from talkshelf.llm.arrays import changes
from talkshelf.llm.frames import map_texts, read_vocabulary, expand_struct
from talkshelf.llm.memo import WorkerCache

# Unicode White_Space characters, which is what \s matches in the byte-level split pattern.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_WITH_LEADING_SPACE = re.compile(
    f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)

# Maximum number of characters a split pattern or normalizer may look ahead to decide a boundary.
_LOOKAHEAD = 8


class EncodedChunk(NamedTuple):
    """A chunk's token count, its stable boundaries, and the token count before each boundary."""

    tokens: int
    boundaries: np.ndarray
    tokens_before: np.ndarray


class Encoder(Protocol):
    """Tokenizer interface.

    Boundaries within ``margin`` characters of a chunk edge may be artifacts of chunking.
    """

    margin: int

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each short text."""

    def encode(self, chunk: str) -> EncodedChunk:
        """Encode one chunk with offsets."""


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 2**15,
    overlap_chars: int = 256,
    text_col: str = "text",
) -> DataFrame:
    """Add an ``n_tokens`` column with the count the tokenizer library gives for the full text.

    ``tokenizer_path`` is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file. No
    special tokens are added, those already in the text get the library's default handling, and
    nothing is truncated or padded. Null and empty texts have 0 tokens. ``chunk_chars`` and
    ``overlap_chars`` affect only memory use and run time, never the count.

    Duplicate rows each get a count. An existing ``n_tokens`` column is replaced, all other columns
    are preserved, and empty input gives empty output.
    """
    if not 1 <= overlap_chars <= chunk_chars:
        raise ValueError(
            "an overlap must have at least one character and not exceed a chunk"
        )
    spark = docs.sparkSession
    model_bytes = read_vocabulary(spark, tokenizer_path)
    if tokenizer_path.endswith(".model"):
        load_encoder = partial(SentencePieceEncoder, model_bytes)
    else:
        load_encoder = partial(PreTokenEncoder, model_bytes, WorkerCache(spark))

    def build_counter() -> Callable[[pa.Array], pa.Array]:
        return partial(_count_batch_tokens, load_encoder(), chunk_chars, overlap_chars)

    return expand_struct(docs, map_texts(text_col, build_counter, "n_tokens BIGINT"))


def count_tokens_chunked(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> int:
    """Count a text's tokens using overlapping chunks that advance by ``chunk_chars`` characters."""
    left_start = 0
    right_start = chunk_chars
    overlap = overlap_chars
    left = encoder.encode(text[: right_start + overlap])
    # The full text's token count before the last splice point, minus the left chunk's count there.
    token_offset = 0
    while right_start + overlap < len(text):
        next_start = right_start + overlap - overlap_chars + chunk_chars
        right = encoder.encode(text[right_start : next_start + overlap_chars])
        common, left_idx, right_idx = np.intersect1d(
            left.boundaries + left_start - right_start,
            right.boundaries,
            return_indices=True,
        )
        safe_splices = np.flatnonzero(
            (common > encoder.margin) & (common < overlap - encoder.margin)
        )
        if len(safe_splices):
            splice = safe_splices[-1]
            token_offset += (
                left.tokens_before[left_idx[splice]]
                - right.tokens_before[right_idx[splice]]
            )
            left_start = right_start
            right_start = next_start
            overlap = overlap_chars
            left = right
        else:
            overlap *= 4
            left = encoder.encode(text[left_start : right_start + overlap])
    return int(token_offset + left.tokens)


def _count_batch_tokens(
    encoder: Encoder, chunk_chars: int, overlap_chars: int, some: pa.Array
) -> pa.Array:
    """Count tokens per text. Single-chunk texts need no offsets, so they are counted together."""
    texts = some.to_pylist()
    is_short = [len(text) <= chunk_chars + overlap_chars for text in texts]
    short_counts = iter(
        encoder.count([text for text, fits in zip(texts, is_short) if fits])
    )
    counts = [
        (
            next(short_counts)
            if fits
            else count_tokens_chunked(encoder, text, chunk_chars, overlap_chars)
        )
        for text, fits in zip(texts, is_short)
    ]
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])


class PreTokenEncoder:
    """Encoder for a ``tokenizers`` model.

    Pre-tokens are encoded independently, so the start of each one is a stable boundary.
    """

    def __init__(self, model_bytes: bytes, cache: WorkerCache | None = None) -> None:
        config = json.loads(model_bytes)
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = cache if _splits_on_whitespace(config) else None
        added_token_lengths = [
            len(token["content"]) for token in config["added_tokens"]
        ]
        self.margin = _LOOKAHEAD + max(added_token_lengths, default=0)

    def count(self, texts: list[str]) -> list[int]:
        if self._memo is None:
            return self._lengths(texts)
        counts = []
        for words in map(_WORD_WITH_LEADING_SPACE.findall, texts):
            counts.append(
                sum(map(self._memo.covering(words, self._lengths).__getitem__, words))
            )
        return counts

    def encode(self, chunk: str) -> EncodedChunk:
        encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
        starts, stops = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        is_stable = changes(np.array(encoding.word_ids))
        is_stable[1:] &= starts[1:] >= stops[:-1]
        return EncodedChunk(len(encoding), starts[is_stable], np.flatnonzero(is_stable))

    def _lengths(self, texts: list[str]) -> list[int]:
        return [
            len(self._tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]


def _splits_on_whitespace(config: dict) -> bool:
    """Return whether a new pre-token starts wherever whitespace follows non-whitespace."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(f"[{_WHITESPACE_CHARS}]", token["content"])
            for token in config["added_tokens"]
        )
    )


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model.

    A boundary is stable if the characters on either side are never adjacent in a vocabulary piece.
    """

    margin = _LOOKAHEAD

    def __init__(self, model_bytes: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes, num_threads=1
        )
        ids = list(range(self._model.vocab_size()))
        self._opaque = {
            i for i in ids if self._model.is_byte(i) or self._model.is_unknown(i)
        }
        self._adjacent = {
            pair
            for piece in self._model.id_to_piece(ids)
            for pair in zip(piece, piece[1:])
        }

    def count(self, texts: list[str]) -> list[int]:
        return [len(self._model.encode(text)) for text in texts]

    def encode(self, chunk: str) -> EncodedChunk:
        encoding = self._model.encode(chunk, out_type="offset_mapping")
        ids = encoding["ids"]
        pieces = encoding["pieces"]
        spans = encoding["offsets"]
        stable_indices = [
            i
            for i in range(1, len(ids))
            if (pieces[i - 1][-1], pieces[i][0]) not in self._adjacent
            and self._opaque.isdisjoint(ids[i - 1 : i + 1])
            and spans[i - 1][0] < spans[i][0] < spans[i][1]
        ]
        starts = [spans[i][0] for i in stable_indices]
        return EncodedChunk(
            len(ids), np.array(starts, np.int64), np.array(stable_indices, np.int64)
        )
