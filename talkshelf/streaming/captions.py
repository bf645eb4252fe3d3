"""Streaming jobs for downloaded caption files and live caption cues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnull, struct

from talkshelf.functions.times import epoch_minute
from talkshelf.functions.urls import is_caption_url
from talkshelf.functions.webvtt import captions_to_text, is_webvtt
from talkshelf.operators.cues import concat_cues
from talkshelf.operators.joins import prefilter_by_keys
from talkshelf.operators.responses import FETCH_ORDER, get_latest_responses
from talkshelf.sources.folders import checkpoint
from talkshelf.sources.logs import DailyPartitionedLog
from talkshelf.sources.stored_table import StoredTable
from talkshelf.sources.tables import write_stage
from talkshelf.streaming.runner import StreamJob, run_stream, upsert


def stream_caption_transcripts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest transcript for each caption URL as downloads arrive."""
    return run_stream(
        spark, "responses", track_transcripts, data_dir, output_dir, landing_dir
    )


def stream_live_passages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Aggregate live captions into one searchable passage per video and minute."""
    return run_stream(
        spark, "caption_cues", assemble_passages, data_dir, output_dir, landing_dir
    )


def track_transcripts(responses: DataFrame, folder: str) -> StreamJob:
    """Upsert the transcript of each valid download that is newer than the stored one.

    Failures and error pages never overwrite a transcript, and only the upserted rows are parsed.
    """
    table = StoredTable(
        responses.sparkSession,
        f"{folder}/transcripts",
        "vtt_url STRING, fetch_id BIGINT, fetched_at TIMESTAMP, transcript STRING",
        key=["vtt_url"],
    )
    valid_df = responses.filter(
        is_caption_url("url") & (col("status") == 200) & is_webvtt("body")
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = get_latest_responses(batch_df).withColumnRenamed("url", "vtt_url")
        latest_df = write_stage(latest_df, None, "downloads")
        fetch_order = struct(*FETCH_ORDER)
        stored_df = table.read(
            narrow=lambda df: prefilter_by_keys(df, latest_df, ["vtt_url"])
        )
        joined_df = latest_df.join(
            stored_df.select("vtt_url", fetch_order.alias("stored")), "vtt_url", "left"
        )
        newer_df = joined_df.filter(isnull("stored") | (fetch_order > col("stored")))
        upsert(table, newer_df.withColumn("transcript", captions_to_text("body")))

    return StreamJob(
        valid_df.select("url", *FETCH_ORDER, "body"), write_batch, table.read, folder
    )


def assemble_passages(cues: DataFrame, folder: str) -> StreamJob:
    """Append each micro-batch of cues to a log and recompute the affected minutes' passages.

    Cues can arrive arbitrarily late, so all of them are retained. They are stored in Parquet,
    partitioned by day, instead of in streaming state; a micro-batch reads only its own cues' days.
    """
    spark = cues.sparkSession
    cue_log = DailyPartitionedLog(
        spark,
        f"{folder}/cues",
        "video_id BIGINT, minute BIGINT, cue_pos BIGINT, text STRING",
    )
    passages = StoredTable(
        spark,
        f"{folder}/passages",
        "video_id BIGINT, minute_start TIMESTAMP, passage STRING, cues BIGINT, first_cue BIGINT, "
        "last_cue BIGINT",
        key=["video_id", "minute_start"],
    )
    key_cols = ["video_id", "minute"]

    def write_batch(batch_df: DataFrame, _: int) -> None:
        day = floor(col("minute") / (24 * 60))
        cue_log.append(batch_df, day)
        keys_df = checkpoint(batch_df.select(*key_cols).distinct())
        affected_cues = checkpoint(
            prefilter_by_keys(cue_log.read_around(keys_df, day), keys_df, key_cols)
        )
        updated_passages = concat_cues(affected_cues, key_cols).selectExpr(
            "*",
            "transcript AS passage",
            "timestamp_seconds(minute * 60) AS minute_start",
        )
        upsert(passages, updated_passages)

    valid_cues = cues.filter("text IS NOT NULL").select(
        "video_id", epoch_minute("sent_at").alias("minute"), "cue_pos", "text"
    )
    return StreamJob(valid_cues, write_batch, passages.read, folder)
