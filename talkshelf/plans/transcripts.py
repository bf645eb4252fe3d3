"""Jobs that build, update and analyze the transcript table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from talkshelf.functions.labels import UNKNOWN
from talkshelf.functions.text import content_hash
from talkshelf.functions.times import utc_midnight
from talkshelf.functions.urls import extract_id
from talkshelf.operators.catalog import LINK_ORDER
from talkshelf.operators.dedup import keep_last
from talkshelf.operators.joins import salted_join, update_by_key
from talkshelf.operators.transcripts import (
    kept_transcripts,
    latest_records,
    merge_records,
    sift_records,
    usable_records,
    video_families,
)
from talkshelf.sources.folders import checkpoint, new_unique_path
from talkshelf.sources.settings import page_prefix
from talkshelf.sources.stored_table import StoredTable
from talkshelf.sources.tables import SCHEMAS, load_table, write_stage


def build_transcripts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the validated transcript table, deduplicated by video, media file and text.

    Deduplicated records that violate the transcript contract go to ``transcript_quarantine`` with
    the rules they failed. Their text is omitted; look it up in the input by ``record_id``.
    """
    output_dir = output_dir or new_unique_path(spark)
    records = load_table(spark, data_dir, "transcript_input")
    deduplicated = checkpoint(sift_records(records, page_prefix(spark)).kept)
    transcripts = kept_transcripts(records, deduplicated, page_prefix(spark))
    quarantined = deduplicated.filter("verdict = 'quarantined'").drop(
        "verdict", "vtt", "transcript"
    )
    write_stage(quarantined, output_dir, "transcript_quarantine")
    return write_stage(transcripts, output_dir, "transcripts")


def transcript_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which step, if any, dropped each input record and which record was kept instead."""
    filter_result = sift_records(
        load_table(spark, data_dir, "transcript_input"), page_prefix(spark)
    )
    return filter_result.outcomes(of_kept=col("verdict")).selectExpr(
        "record_id", "video_id", "outcome", "lost_to.record_id AS lost_to"
    )


def upsert_transcripts(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    since: str = "2025-04-01",
) -> DataFrame:
    """Upsert the records saved on or after ``since``, flagging those that need rechunking.

    A missing table is initialized with each video's latest record from before that date.
    Returns every stored video with its merge action.
    """
    records = load_table(spark, data_dir, "transcript_input")
    is_new = col("saved_at") >= utc_midnight(since)
    table = StoredTable(
        spark,
        table_dir or new_unique_path(spark),
        SCHEMAS["transcript_input"],
        ["video_id"],
    )
    if not table.changes():
        table.replace(latest_records(records.filter(~is_new)))
    actions = merge_records(table, latest_records(records.filter(is_new)))
    return (
        table.read()
        .select("video_id", "record_id", "title", "mp4_url", "transcript")
        .join(actions, "video_id", "left")
        .fillna({"action": "kept", "needs_chunking": False})
    )


def update_labels_by_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records with the section and title from their video's latest scraped link."""
    links = (
        load_table(spark, data_dir, "scraped_links")
        .withColumn("video_id", extract_id("video_url"))
        .filter("video_id IS NOT NULL")
        .drop("video_url")
    )
    latest_links = keep_last(links, ["video_id"], ["scraped_at", *LINK_ORDER])
    updated = update_by_key(
        load_table(spark, data_dir, "transcript_input"),
        latest_links.select("video_id", "section", "title"),
        "video_id",
        salt_by=["record_id"],
    )
    return write_stage(updated, output_dir, "updated_records").select(
        "record_id", "video_id", "section", "title", "changed"
    )


def duplicate_transcript_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records whose transcript is duplicated across videos, and the video to keep."""
    records = checkpoint(
        usable_records(load_table(spark, data_dir, "transcript_input")).select(
            "record_id",
            "video_id",
            "preacher",
            content_hash("transcript").alias("text"),
        )
    )
    duplicate_groups = (
        records.groupBy("text")
        .agg(
            F.min("video_id").alias("kept_video_id"),
            count_distinct("video_id").alias("videos"),
            count("*").alias("records"),
            count_distinct(nullif("preacher", lit(UNKNOWN))).alias("preachers"),
        )
        .filter("videos > 1")
    )
    return salted_join(records, duplicate_groups, ["text"], ["record_id"]).drop(
        "text", "preacher"
    )


def duplicate_video_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group videos into connected components linked by shared media files or transcripts."""
    return video_families(load_table(spark, data_dir, "transcript_input"))
