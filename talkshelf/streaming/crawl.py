"""Streaming jobs over crawler responses: health metrics and page-to-caption matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, isnotnull, struct, unix_micros, when

from talkshelf.functions.times import MICROS_PER_SECOND, to_utc_date
from talkshelf.functions.urls import extract_host, is_caption_url, is_page_url
from talkshelf.functions.webvtt import is_webvtt
from talkshelf.operators.joins import prefilter_by_keys
from talkshelf.operators.ordered import OrderedGroups
from talkshelf.operators.pages import extract_media_urls
from talkshelf.sources.folders import checkpoint
from talkshelf.sources.logs import DailyPartitionedLog
from talkshelf.sources.settings import page_prefix
from talkshelf.sources.stored_table import StoredTable
from talkshelf.streaming.runner import StreamJob, drop_copies, run_stream, upsert

MAX_WAIT_MICROS = 3600 * MICROS_PER_SECOND


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Count fetch outcomes per host and day, including error pages served in place of captions."""
    return run_stream(
        spark, "responses", count_outcomes, data_dir, output_dir, landing_dir
    )


def stream_pair_page_and_captions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Match each fetched video page with the first download of its captions in the next hour."""
    return run_stream(
        spark, "responses", pair_downloads, data_dir, output_dir, landing_dir
    )


def count_outcomes(responses: DataFrame, folder: str) -> StreamJob:
    """Deduplicate fetches, count outcomes per host and UTC day, and upsert the changed counts."""
    table = StoredTable(
        responses.sparkSession,
        f"{folder}/fetch_health",
        "host STRING, day DATE, fetches BIGINT, ok BIGINT, redirects BIGINT, http_errors BIGINT, "
        "no_answer BIGINT, false_captions BIGINT",
        key=["host", "day"],
    )
    counts = (
        responses.select(
            "fetch_id",
            "status",
            extract_host("url").alias("host"),
            to_utc_date("fetched_at").alias("day"),
            (is_caption_url("url") & ~is_webvtt("body")).alias("lacks_captions"),
        )
        .transform(drop_copies, ["fetch_id"])
        .groupBy("host", "day")
        .agg(
            expr("count(*) AS fetches"),
            expr("count_if(status = 200) AS ok"),
            expr("count_if(status BETWEEN 300 AND 399) AS redirects"),
            expr("count_if(status >= 400) AS http_errors"),
            expr("count_if(status IS NULL) AS no_answer"),
            expr("count_if(status = 200 AND lacks_captions) AS false_captions"),
        )
    )
    return StreamJob(
        counts, lambda batch_df, _: upsert(table, batch_df), table.read, folder
    )


def pair_downloads(responses: DataFrame, folder: str) -> StreamJob:
    """Log page and caption fetches without their bodies and recompute the affected pairs.

    Either side may arrive days late, and a late download can replace a page's match, which a
    stream-stream join could not retract. A micro-batch reads only the day partitions within an
    hour of one of its rows.
    """
    spark = responses.sparkSession
    fetch_log = DailyPartitionedLog(
        spark,
        f"{folder}/fetches",
        "vtt_url STRING, micros BIGINT, fetch_id BIGINT, video_url STRING",
    )
    pairs = StoredTable(
        spark,
        f"{folder}/pairs",
        "page_fetch_id BIGINT, video_url STRING, vtt_url STRING, caption_fetch_id BIGINT, "
        "wait_seconds BIGINT",
        key=["page_fetch_id"],
    )
    is_page = is_page_url("url", page_prefix(spark))
    ok_responses = responses.filter("status = 200").select(
        "url",
        "fetch_id",
        unix_micros("fetched_at").alias("micros"),
        when(is_page, col("url")).alias("video_url"),
        when(is_page, col("body")).alias("body"),
    )
    fetches = (
        extract_media_urls(ok_responses)
        .selectExpr(
            "coalesce(vtt_url, url) AS vtt_url", "micros", "fetch_id", "video_url"
        )
        .filter(is_caption_url("vtt_url"))
    )

    def epoch_day(offset_micros: int) -> Column:
        return floor((col("micros") + offset_micros) / (24 * 3600 * MICROS_PER_SECOND))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        new_fetches = checkpoint(batch_df)
        fetch_log.append(new_fetches, epoch_day(0))
        candidates = fetch_log.read_around(
            new_fetches, epoch_day(-MAX_WAIT_MICROS), epoch_day(MAX_WAIT_MICROS)
        )
        upsert(
            pairs,
            _match_first_downloads(
                checkpoint(prefilter_by_keys(candidates, new_fetches, ["vtt_url"]))
            ),
        )

    return StreamJob(fetches, write_batch, pairs.read, folder)


def _match_first_downloads(fetches: DataFrame) -> DataFrame:
    """Forward as-of join each page fetch to the next download of its captions, within an hour.

    Sorts each URL's fetches by descending time and forward-fills the last download. This costs one
    sort, whereas a range join would pair every page with every download of a hot URL.
    """
    sort_cols = {
        "time_reversed": expr("-micros"),
        "is_page": isnotnull("video_url"),
        "id_reversed": expr("~fetch_id"),
    }
    return (
        OrderedGroups.of(fetches.withColumns(sort_cols), ["vtt_url"], list(sort_cols))
        .transform(lambda df: df.distinct())
        .with_last_seen("partner", when(~col("is_page"), struct("fetch_id", "micros")))
        .rows.filter(f"is_page AND partner.micros - micros <= {MAX_WAIT_MICROS}")
        .selectExpr(
            "fetch_id AS page_fetch_id",
            "video_url",
            "vtt_url",
            "partner.fetch_id AS caption_fetch_id",
            f"(partner.micros - micros) div {MICROS_PER_SECOND} AS wait_seconds",
        )
    )
