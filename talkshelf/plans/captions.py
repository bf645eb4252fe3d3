"""Jobs over caption files and live caption cues."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, regexp_replace, when

from talkshelf.functions.expressions import prevent_filter_pushdown
from talkshelf.functions.urls import is_caption_url
from talkshelf.functions.webvtt import captions_to_text, is_webvtt
from talkshelf.operators.cues import (
    collapse_repeats,
    concat_cues,
    drop_carried_lines,
    parse_captions,
    chunk_cues_by_word_windows,
)
from talkshelf.operators.responses import (
    FETCH_ORDER,
    build_caption_history,
    get_latest_responses,
)
from talkshelf.sources.tables import load_table, repartition_if_small, write_stage


def convert_caption_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the plain text of each caption URL's latest download, or null if it is not WebVTT."""
    responses = load_table(spark, data_dir, "responses").filter(is_caption_url("url"))
    transcripts = get_latest_responses(
        responses.select("url", *FETCH_ORDER, "body")
    ).select(
        col("url").alias("vtt_url"),
        "fetch_id",
        captions_to_text("body").alias("transcript"),
    )
    return write_stage(transcripts, output_dir, "caption_transcripts")


def parse_caption_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every downloaded caption file into a table of timed cues."""
    files = load_table(spark, data_dir, "responses").filter(is_webvtt("body"))
    return parse_captions(files.select("fetch_id", "body").dropDuplicates(["fetch_id"]))


def caption_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of each caption file, which shows what needs reloading."""
    responses = repartition_if_small(load_table(spark, data_dir, "responses"))
    return write_stage(
        build_caption_history(responses), output_dir, "caption_revisions"
    )


def stale_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconvert the stored caption files and return the records whose transcript differs."""

    def remove_whitespace(column: str) -> Column:
        return regexp_replace(column, r"\s+", "")

    difference = (
        when(isnull("fresh_transcript"), "unreadable")
        .when(isnull("transcript"), "missing")
        .when(
            remove_whitespace("fresh_transcript") == remove_whitespace("transcript"),
            "spacing",
        )
        .otherwise("text")
    )
    return (
        repartition_if_small(load_table(spark, data_dir, "transcript_input"))
        .withColumn(
            "fresh_transcript", prevent_filter_pushdown(captions_to_text("vtt"))
        )
        .filter("fresh_transcript IS DISTINCT FROM transcript")
        .select(
            "record_id", "video_id", difference.alias("difference"), "fresh_transcript"
        )
    )


def collapse_repeated_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each run of identical consecutive live captions into one cue that spans it."""
    return collapse_repeats(load_table(spark, data_dir, "caption_cues"))


def cues_to_transcripts(
    spark: SparkSession, data_dir: str, part_cues: int | None = None
) -> DataFrame:
    """Assemble one transcript per broadcast from its live captions.

    An unbounded stream cannot fit in a single string. With ``part_cues``, each transcript is split
    into numbered parts of that many cues; joining them with spaces and stripping the result gives
    the full transcript.
    """
    cues = load_table(spark, data_dir, "caption_cues")
    return concat_cues(cues, part_cues=part_cues).drop("first_cue", "last_cue")


def merge_rolling_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that rolling captions carry over from one cue to the next."""
    return drop_carried_lines(load_table(spark, data_dir, "caption_cues"))


def timed_cue_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk live captions with timestamps, so a search hit can link to its time in the video."""
    return chunk_cues_by_word_windows(load_table(spark, data_dir, "caption_cues"))
