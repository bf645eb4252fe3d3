"""Streaming jobs that queue new videos, chunk their transcripts, or run incremental loads."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from talkshelf.functions.chunks import chunk_by_word_windows
from talkshelf.functions.labels import LabelRule
from talkshelf.functions.text import content_hash
from talkshelf.functions.urls import canonical_url, extract_id
from talkshelf.operators.catalog import LINK_ORDER, filter_allowed_links
from talkshelf.operators.chunking import explode_chunks
from talkshelf.operators.crawl import CrawlStore
from talkshelf.operators.dedup import keep_first
from talkshelf.operators.joins import prefilter_by_keys, skip_known
from talkshelf.operators.load import IncrementalLoader, get_stored_videos
from talkshelf.operators.transcripts import usable_records
from talkshelf.plans.loads import create_loader
from talkshelf.sources.folders import HadoopPath, new_unique_path
from talkshelf.sources.settings import load_rules, page_prefix
from talkshelf.sources.store import Store
from talkshelf.sources.stored_table import StoredTable
from talkshelf.sources.tables import load_table, write_stage
from talkshelf.streaming.runner import StreamJob, drop_copies, run_stream, upsert


def stream_ingest_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    crawl_dir: str | None = None,
) -> DataFrame:
    """Ingest new videos end to end, from incoming archive pages to stored chunks.

    ``output_dir`` is the store, which may already hold data from batch loads. If ``crawl_dir`` is
    set, responses come from the crawl log, and each batch reads only the part it needs.
    """
    output_dir = output_dir or new_unique_path(spark)
    crawl = CrawlStore(spark, crawl_dir) if crawl_dir else None
    job = partial(
        load_pages,
        loader=create_loader(Store(spark, output_dir), data_dir, crawl=crawl),
    )
    return run_stream(
        spark, "archive_pages", job, data_dir, output_dir, landing_dir
    ).select(
        "video_id",
        "page_id",
        "section",
        "preacher",
        "title",
        "mp4_url",
        "transcript",
        "chunks_count",
    )


def stream_new_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain a queue of videos not yet loaded from the stream of scraped links."""
    job = partial(
        queue_videos,
        rules=load_rules(spark, data_dir),
        known=load_table(spark, data_dir, "known_ids"),
    )
    return run_stream(spark, "scraped_links", job, data_dir, output_dir, landing_dir)


def stream_transcript_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Chunk incoming transcript records, skipping duplicate transcripts."""
    return run_stream(
        spark, "transcript_input", chunk_new_texts, data_dir, output_dir, landing_dir
    )


def load_pages(pages: DataFrame, folder: str, loader: IncrementalLoader) -> StreamJob:
    """Run each micro-batch of pages as one incremental load into the loader's store.

    The store tracks the ids, media files and transcripts already seen. Each batch first records
    its load number in a marker file, so a retry resumes that load instead of starting a new one.
    """
    loader = replace(loader, first_listing_wins=True)
    store = loader.store

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        marker_dir = f"{folder}/batches/{batch_number}"
        if recorded_loads := HadoopPath(store.spark, marker_dir).subfolders_with(
            "_LOAD"
        ):
            load_number = int(recorded_loads[0])
        else:
            load_number = store.last_load() + 1
            if load_number in store.listings.batches():
                raise RuntimeError(
                    f"another job left load {load_number} unfinished; run that again first"
                )
            HadoopPath(store.spark, f"{marker_dir}/{load_number}/_LOAD").touch()
        loader.run(batch_df, load_number)

    return StreamJob(
        pages.select("page_id", "html"),
        write_batch,
        lambda: get_stored_videos(store),
        folder,
    )


def queue_videos(
    links: DataFrame, folder: str, rules: Sequence[LabelRule], known: DataFrame
) -> StreamJob:
    """Count distinct links per video and upsert the videos that are not in ``known``."""
    queue = StoredTable(
        links.sparkSession,
        f"{folder}/queue",
        "video_id BIGINT, video_url STRING, links BIGINT, first_seen TIMESTAMP, "
        "last_seen TIMESTAMP",
        key=["video_id"],
    )
    link_stats_df = (
        filter_allowed_links(links, rules)
        .select(*LINK_ORDER, "scraped_at", extract_id("video_url").alias("video_id"))
        .filter("video_id IS NOT NULL")
        .transform(drop_copies, LINK_ORDER)
        .groupBy("video_id")
        .agg(
            count("*").alias("links"),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
        )
        .withColumn(
            "video_url", canonical_url("video_id", page_prefix(links.sparkSession))
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        upsert(queue, skip_known(batch_df, known, "video_id"))

    return StreamJob(link_stats_df, write_batch, queue.read, folder)


def chunk_new_texts(records: DataFrame, folder: str) -> StreamJob:
    """Append word-window chunks for the first record of each distinct transcript.

    Each chunk stores its transcript's hash, so the table doubles as the deduplication state. This
    avoids a second write that a failure could leave out of sync with the first.
    """
    table = StoredTable(
        records.sparkSession,
        f"{folder}/chunks",
        "record_id BIGINT, chunk_number BIGINT, video_id BIGINT, chunks_count BIGINT, "
        "token_count BIGINT, chunk STRING, transcript_hash STRING",
    )
    valid_df = usable_records(records).select(
        "record_id",
        "video_id",
        "transcript",
        content_hash("transcript").alias("transcript_hash"),
    )

    def build_new_chunks(batch_df: DataFrame) -> DataFrame:
        deduped_df = write_stage(
            keep_first(batch_df, ["transcript_hash"], ["record_id"]), None, "texts"
        )
        existing_df = prefilter_by_keys(
            table.read().filter("chunk_number = 1"), deduped_df, ["transcript_hash"]
        )
        new_df = skip_known(deduped_df, existing_df, "transcript_hash")
        parent_columns = ["record_id", "video_id", "transcript_hash"]
        return explode_chunks(
            new_df, chunk_by_word_windows("transcript"), parent_columns
        )

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        table.append_once(batch_number, lambda: build_new_chunks(batch_df))

    return StreamJob(
        valid_df, write_batch, lambda: table.read().drop("transcript_hash"), folder
    )
