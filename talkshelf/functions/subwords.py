"""Arrow UDFs that count subword tokens and chunk full texts by token count."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from talkshelf.functions import chunks
from talkshelf.functions.batches import iter_text_batches
from talkshelf.functions.chunks import TokenBudget
from talkshelf.functions.expressions import ColumnOrName
from talkshelf.functions.text import WHITE_SPACE
from talkshelf.functions.wordpiece import MAX_WORD_CHARS, BoundedCache, Tokenizer

_TOKEN_COUNTS_TYPE = pa.struct([("tokens", pa.int64()), ("unknown_tokens", pa.int64())])
_CHUNKS_TYPE = pa.list_(
    pa.struct([("token_count", pa.int64()), ("chunk", pa.string())])
)

# Both patterns match a word and its trailing whitespace. ``_SPACED_WORD`` does not split on special
# spaces, such as a no-break space; ``_SPACED_PART`` does.
_SPECIAL_SPACES = "".join(space for space in WHITE_SPACE if space >= "\xa0")
_SPACED_WORD = re.compile(f"[^ \t\n\r]+[{WHITE_SPACE}]*")
_SPACED_PART = re.compile(f"[^ \t\n\r{_SPECIAL_SPACES}]+[{WHITE_SPACE}]*")


def token_counts(text: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Return a struct of ``tokens`` and ``unknown_tokens`` counts; null for null text."""

    def count_tokens(value: str) -> tuple[int, int]:
        token_ids = tokenizer.encode(value)
        return len(token_ids), token_ids.count(tokenizer.unknown_id)

    @arrow_udf("struct<tokens: bigint, unknown_tokens: bigint>")
    def count_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            yield pa.array(
                [None if t is None else count_tokens(t) for t in texts],
                _TOKEN_COUNTS_TYPE,
            )

    return count_subwords(text)


def chunk_by_subwords(
    text: ColumnOrName, tokenizer: Tokenizer, budget: TokenBudget = TokenBudget()
) -> Column:
    """Return an array of ``(token_count, chunk)`` from ``Chunker``; empty if null or blank."""
    chunker = Chunker(tokenizer, budget)

    @arrow_udf("array<struct<token_count: bigint, chunk: string>>")
    def cut_by_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            yield pa.array([list(chunker.cut(t or "")) for t in texts], _CHUNKS_TYPE)

    return cut_by_subwords(text)


class Chunker:
    """Splits text into verbatim, overlapping chunks that fit a token budget.

    A chunk ends at the highest-ranked boundary in the second half of its budget, and the next one
    repeats as many whole words as the overlap allows. Token counts are additive over words, so
    chunks are never re-tokenized. A word is split only if it exceeds the budget on its own.
    """

    def __init__(
        self, tokenizer: Tokenizer, budget: TokenBudget = TokenBudget()
    ) -> None:
        if budget.size <= MAX_WORD_CHARS:
            raise ValueError(
                f"a subword budget must exceed {MAX_WORD_CHARS} tokens to fit any word"
            )
        self._tokenizer = tokenizer
        self._budget = budget
        self._costs = BoundedCache(lambda word: len(tokenizer.encode_word(word)))
        self._ranks = BoundedCache(_boundary_rank)

    def cut(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield each chunk's token count and text."""
        size = self._budget.size
        overlap = self._budget.overlap
        min_size = self._budget.shortest
        pieces, token_lengths = self._pieces(text)
        offsets = [0, *accumulate(token_lengths)]
        start = end = 0
        while end < len(pieces):
            if end:
                overlap_offset = max(offsets[end] - overlap, offsets[end + 1] - size)
                start = bisect_left(offsets, overlap_offset, start + 1, end)
            max_end = bisect_right(offsets, offsets[start] + size) - 1
            if max_end == len(pieces):
                end = max_end
            else:
                min_end = bisect_left(
                    offsets, offsets[start] + min_size, end + 1, max_end
                )
                ranks = bytes(
                    map(self._ranks.__getitem__, pieces[min_end - 1 : max_end])
                )
                end = min_end + ranks.rindex(max(ranks))
            yield offsets[end] - offsets[start], "".join(pieces[start:end]).rstrip(
                WHITE_SPACE
            )

    def _pieces(self, text: str) -> tuple[list[str], list[int]]:
        """Split text into pieces that each fit the budget; return them with their token counts."""
        pieces = _SPACED_WORD.findall(text.strip(WHITE_SPACE))
        token_lengths = list(map(self._costs.__getitem__, pieces))
        for split in (_SPACED_PART.findall, self._tokenizer.split_between_units):
            if max(token_lengths, default=0) <= self._budget.size:
                break
            pieces = [
                part
                for piece, num_tokens in zip(pieces, token_lengths)
                for part in (
                    split(piece) if num_tokens > self._budget.size else [piece]
                )
            ]
            token_lengths = list(map(self._costs.__getitem__, pieces))
        return pieces, token_lengths


def _boundary_rank(piece: str) -> int:
    last_char = piece.rstrip(WHITE_SPACE)[-1]
    if "\n" in piece:
        return chunks.LINE_END
    if last_char in chunks.SENTENCE_MARKS:
        return chunks.SENTENCE_END
    return chunks.CLAUSE_END if last_char in chunks.CLAUSE_MARKS else chunks.ANY_GAP
