"""Split text into overlapping word chunks using built-in array functions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_size,
    btrim,
    concat,
    element_at,
    floor,
    greatest,
    least,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    struct,
    transform,
    when,
)

from talkshelf.functions.expressions import ColumnOrName, as_column, let
from talkshelf.functions.text import split_words

# Chunk boundary ranks, from least to most preferred.
ANY_GAP, CLAUSE_END, SENTENCE_END, LINE_END = range(4)
CLAUSE_MARKS = ";:,"
SENTENCE_MARKS = ".?!"


@dataclass(frozen=True)
class TokenBudget:
    """Maximum chunk size and maximum overlap with the previous chunk, in tokens."""

    size: int = 256
    overlap: int = 30

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"need 0 <= overlap < size, got {self.overlap} and {self.size}"
            )

    @property
    def stride(self) -> int:
        """Number of tokens between the starts of consecutive full-size chunks."""
        return self.size - self.overlap

    @property
    def shortest(self) -> int:
        """Minimum token count of a chunk that ends early at a better boundary."""
        return max(self.size // 2, self.overlap) + 1


def chunk_id(
    parent_id: ColumnOrName, chunk_number: ColumnOrName = "chunk_number"
) -> Column:
    """Build a chunk key such as ``42_3``, or null if either part is null."""
    parent, number = (
        as_column(part).cast("string") for part in (parent_id, chunk_number)
    )
    return concat(parent, lit("_"), number)


def chunk_by_word_windows(
    text: ColumnOrName, budget: TokenBudget = TokenBudget()
) -> Column:
    """Split text into fixed-size sliding word windows, as an array of ``(token_count, chunk)``.

    Words are joined by spaces. Chunking stops at the first window that reaches the last word, so no
    chunk consists only of overlap.
    """

    def build_windows(words: Column) -> Column:
        word_count = array_size(words)
        last_start = greatest(word_count - budget.overlap, lit(1))

        def build_window(start: Column) -> Column:
            return struct(
                least(word_count - start + 1, lit(budget.size))
                .cast("long")
                .alias("token_count"),
                array_join(F.slice(words, start, budget.size), " ").alias("chunk"),
            )

        starts = sequence(lit(1), last_start, lit(budget.stride))
        return when(word_count > 0, transform(starts, build_window))

    return let(split_words(text), build_windows)


def chunk_by_boundaries(
    text: ColumnOrName, budget: TokenBudget = TokenBudget()
) -> Column:
    """Split text into verbatim substrings, as an array of ``(first_word, token_count, chunk)``.

    Every chunk except the last ends at the highest-ranked boundary in the second half of its
    budget: a line break, then a sentence end, then a clause end. Ties go to the latest boundary.
    """
    num_candidates = budget.size - budget.shortest + 1

    def build_chunks(spaced_words: Column) -> Column:
        word_count = array_size(spaced_words)

        def find_chunk_end(start: Column) -> Column:
            candidates = F.slice(
                spaced_words, start + (budget.shortest - 1), num_candidates
            )
            offset_from_end = let(
                reverse(transform(candidates, _boundary_rank)),
                lambda ranks: array_position(ranks, array_max(ranks)).cast("int"),
            )
            window_end = start + budget.size
            return when(window_end > word_count, word_count).otherwise(
                window_end - offset_from_end
            )

        def build_span(start: Column) -> Column:
            return struct(start.alias("first"), find_chunk_end(start).alias("last"))

        def append_span(spans: Column, _: Column) -> Column:
            prev_end = element_at(spans, -1)["last"]
            next_span = array(build_span(prev_end - (budget.overlap - 1)))
            return when(prev_end < word_count, concat(spans, next_span)).otherwise(
                spans
            )

        def build_chunk(span: Column) -> Column:
            token_count = span["last"] - span["first"] + 1
            chunk_text = array_join(
                F.slice(spaced_words, span["first"], token_count), ""
            )
            return struct(
                span["first"].cast("long").alias("first_word"),
                token_count.cast("long").alias("token_count"),
                btrim(chunk_text, lit(" \t\n\x0b\f\r")).alias("chunk"),
            )

        iterations = sequence(
            lit(0), floor(word_count / (budget.shortest - budget.overlap))
        )
        spans = aggregate(iterations, array(build_span(lit(1))), append_span)
        return when(word_count > 0, transform(spans, build_chunk))

    return let(regexp_extract_all(text, lit(r"\S+\s*"), 0), build_chunks)


def _boundary_rank(spaced_word: Column) -> Column:
    return (
        when(spaced_word.contains("\n"), LINE_END)
        .when(spaced_word.rlike(rf"[{SENTENCE_MARKS}]\s"), SENTENCE_END)
        .when(spaced_word.rlike(rf"[{CLAUSE_MARKS}]\s"), CLAUSE_END)
        .otherwise(ANY_GAP)
    )
