"""Transformations on caption cues, one per row, which may be unordered and contain duplicates.

A cue is identified by ``(video_id, cue_pos)``; cues with null text are ignored. A single video may
account for much of the table, so all order-dependent operations use ``OrderedGroups``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from talkshelf.functions.chunks import TokenBudget
from talkshelf.functions.expressions import prevent_filter_pushdown
from talkshelf.functions.text import count_words, overlap_length, strip, split_words
from talkshelf.functions.webvtt import extract_cue_blocks, parse_cue_fields
from talkshelf.operators.ordered import OrderedGroups


def parse_captions(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Explode each WebVTT file into cues: ``cue_pos``, ``start_ms``, ``end_ms`` and ``text``."""
    other_cols = [name for name in files.columns if name != body_col]
    blocks = files.select(
        *other_cols, posexplode(extract_cue_blocks(body_col)).alias("_at", "_block")
    )
    return blocks.select(
        *other_cols, expr("_at + 1L AS cue_pos"), *parse_cue_fields("_block")
    )


def collapse_repeats(cues: DataFrame) -> DataFrame:
    """Merge each run of consecutive cues with equal text into one row covering its time range."""
    return (
        _order_cues(cues, "start_ms", "end_ms")
        .with_last_seen("run_start", when(_is_text_changed(), col("cue_pos")))
        .rows.groupBy("video_id", col("run_start").alias("cue_pos"), "text")
        .agg(
            count("*").alias("cues"),
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
        )
    )


def concat_cues(
    cues: DataFrame, key: Sequence[str] = ("video_id",), part_cues: int | None = None
) -> DataFrame:
    """Concatenate ordered cues into one ``transcript`` per key, dropping consecutive duplicates.

    Also returns the ``cues`` and ``kept_cues`` counts, ``first_cue`` and ``last_cue``. If
    ``part_cues`` is set, each transcript is split into parts of that many kept cues. Parts are not
    stripped, since their leading or trailing whitespace may be internal to the full transcript.
    """
    transcripts = _order_cues(cues, key=key).concat(
        "transcript",
        when(_is_text_changed(), col("text")),
        part_cues,
        cues=(F.sum, lit(1)),
        kept_cues=(F.sum, _is_text_changed().cast("int")),
        first_cue=(F.min, "cue_pos"),
        last_cue=(F.max, "cue_pos"),
    )
    return (
        transcripts
        if part_cues
        else transcripts.withColumn("transcript", strip("transcript"))
    )


def drop_carried_lines(cues: DataFrame) -> DataFrame:
    """Remove each cue's leading lines that repeat the end of the previous cue.

    Returns the remaining ``new_text`` and the number of removed lines as ``carried``. Cues with no
    new lines are dropped.
    """
    overlap = overlap_length("previous_lines", "lines")
    return (
        _order_cues(cues)
        .rows.withColumns(
            {
                "lines": split("text", "\n"),
                "previous_lines": split("previous_text", "\n"),
            }
        )
        .withColumn("carried", prevent_filter_pushdown(overlap))
        .filter("size(lines) > carried")
        .selectExpr(
            "video_id",
            "cue_pos",
            "bigint(carried) AS carried",
            r"array_join(slice(lines, carried + 1, size(lines)), '\n') AS new_text",
        )
    )


def chunk_cues_by_word_windows(
    cues: DataFrame, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Split each video's captions into fixed-size word windows, with their cue and time ranges.

    Cues are assigned to windows by a running word count, so a video's full text is never
    materialized and no group holds more cues than a window has words.
    """
    size, stride = budget.size, budget.stride
    cues_with_offsets = (
        _order_cues(cues, "start_ms", "end_ms")
        .transform(lambda df: df.filter(_is_text_changed() & col("text").rlike(r"\S")))
        .with_running_sum("words_through", count_words("text"))
        .rows.withColumn("words", split_words("text"))
        .withColumn("words_before", expr("words_through - size(words)"))
    )
    window_indices = sequence(
        expr(f"greatest(words_before - {budget.overlap}, 0) div {stride}"),
        expr(f"(words_through - 1) div {stride}"),
    )
    fragments = (
        cues_with_offsets.withColumn("number", explode(window_indices))
        .withColumn("skipped", expr(f"greatest(number * {stride} - words_before, 0)"))
        .withColumn(
            "taken",
            expr(
                f"least(number * {stride} + {size}, words_through) - words_before - skipped"
            ),
        )
        .withColumn(
            "share", expr("array_join(slice(words, int(skipped) + 1, int(taken)), ' ')")
        )
    )
    sorted_fragments = sort_array(collect_list(struct("cue_pos", "share")))["share"]
    return (
        fragments.groupBy("video_id", expr("number + 1 AS chunk_number"))
        .agg(
            F.sum("taken").alias("token_count"),
            array_join(sorted_fragments, " ").alias("chunk"),
            F.min("cue_pos").alias("first_cue"),
            F.max("cue_pos").alias("last_cue"),
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
        )
        .filter(f"chunk_number = 1 OR token_count > {budget.overlap}")
    )


def _order_cues(
    cues: DataFrame, *extra_cols: str, key: Sequence[str] = ("video_id",)
) -> OrderedGroups:
    text_cues = cues.filter("text IS NOT NULL").select(
        *key, "cue_pos", "text", *extra_cols
    )
    return (
        OrderedGroups.of(text_cues, key, ["cue_pos"])
        .transform(lambda df: df.distinct())
        .with_previous(previous_text="text")
    )


def _is_text_changed() -> Column:
    return expr("text IS DISTINCT FROM previous_text")
