"""Jobs that scrape the site's pages and process the crawler's response log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, lit

from talkshelf.functions.urls import (
    canonical_url,
    extract_id,
    is_caption_url,
    is_page_url,
    sibling_urls,
)
from talkshelf.functions.webvtt import is_webvtt
from talkshelf.operators.catalog import classify_links
from talkshelf.operators.crawl import CrawlStore
from talkshelf.operators.dedup import keep_last
from talkshelf.operators.joins import salted_join
from talkshelf.operators.pages import extract_links, diff_snapshots
from talkshelf.operators.responses import (
    FETCH_ORDER,
    ReplayFetcher,
    summarize_fetch_history,
    get_latest_media_urls,
    get_latest_responses,
    needs_fetch,
    resolve_redirects,
)
from talkshelf.sources.download import Downloader, Fetcher
from talkshelf.sources.folders import checkpoint, new_unique_path
from talkshelf.sources.page_files import (
    page_id_from_path,
    read_documents,
    write_documents,
)
from talkshelf.sources.settings import load_settings, page_prefix
from talkshelf.sources.tables import (
    load_archive_urls,
    load_table,
    repartition_if_small,
    write_stage,
)


def scrape_archive_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Extract every titled link and its section heading from a directory of saved archive pages.

    Without ``pages_dir``, the ``archive_pages`` table is first written out as HTML files. Files
    may have any name; ``page_id`` is the number in a name like ``42.html``, or a hash of the name.
    """
    if pages_dir is None:
        pages_dir = f"{output_dir or new_unique_path(spark)}/pages"
        write_documents(load_table(spark, data_dir, "archive_pages"), pages_dir)
    pages = read_documents(spark, pages_dir).select(
        page_id_from_path("file").alias("page_id"), "html"
    )
    return write_stage(extract_links(pages), output_dir, "links")


def scrape_archive_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the links from each archive URL's latest snapshot with non-null HTML."""
    pages = load_table(spark, data_dir, "archive_pages").filter("html IS NOT NULL")
    latest_pages = keep_last(pages, ["url"], ["fetched_at", "page_id"])
    links = extract_links(latest_pages.drop("fetched_at")).select(
        "url", "link_pos", "page_id", "section", "title", "video_url"
    )
    return write_stage(links, output_dir, "current_links")


def archive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the videos that were added, removed or renamed between snapshots of each page."""
    return diff_snapshots(
        repartition_if_small(load_table(spark, data_dir, "archive_pages"))
    )


def fetch_video_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest page response and the fetch attempt count for each listed video."""
    prefix = page_prefix(spark)
    videos = (
        load_table(spark, data_dir, "scraped_links")
        .select(extract_id("video_url").alias("video_id"))
        .dropna()
        .distinct()
        .withColumn("url", canonical_url("video_id", prefix))
    )
    responses = load_table(spark, data_dir, "responses").filter(
        is_page_url("url", prefix)
    )
    pages = (
        videos.join(get_latest_responses(responses), "url", "left")
        .join(summarize_fetch_history(responses), "url", "left")
        .selectExpr(
            "video_id",
            "url AS video_url",
            "fetch_id",
            "status",
            "body",
            "error",
            "coalesce(attempts, 0) AS attempts",
        )
    )
    return write_stage(pages, output_dir, "video_pages")


def resolve_media_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each video page's media URL and derive the audio and caption URLs from it."""
    media = get_latest_media_urls(
        load_table(spark, data_dir, "responses"), page_prefix(spark)
    )
    return write_stage(media, output_dir, "media")


def repair_sibling_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the correct audio and caption URLs when ``mp4`` also occurs before the extension.

    A load drops these videos; ``has_captions`` flags those whose captions are already in the log.
    """
    responses = load_table(spark, data_dir, "responses")
    affected_media = get_latest_media_urls(responses, page_prefix(spark)).filter(
        "mp4_url LIKE '%mp4%mp4'"
    )
    repaired = checkpoint(
        affected_media.withColumns(sibling_urls("mp4_url", at_end=True))
    )
    caption_responses = responses.filter(is_caption_url("url")).select(
        "url", *FETCH_ORDER, is_webvtt("body").alias("has_captions")
    )
    captions = get_latest_responses(caption_responses).selectExpr(
        "url AS vtt_url", "has_captions"
    )
    return (
        salted_join(repaired, captions, ["vtt_url"], ["video_url"], "left")
        .fillna({"has_captions": False})
        .select(*repaired.columns, "has_captions")
    )


def follow_redirects(
    spark: SparkSession, data_dir: str, max_hops: int = 30
) -> DataFrame:
    """Resolve each redirected URL to its final response, as an HTTP client would."""
    return resolve_redirects(load_table(spark, data_dir, "responses"), max_hops)


def fetch_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the URLs that the next crawl should fetch, with the count of videos pending on each.

    A catalogued video needs its page first, then its caption file once the page has been fetched.
    """
    responses = load_table(spark, data_dir, "responses")
    history = summarize_fetch_history(responses)
    media = get_latest_media_urls(responses, page_prefix(spark))
    pages = checkpoint(
        _get_new_video_page_urls(
            spark, data_dir, load_table(spark, data_dir, "scraped_links")
        )
        .join(history, "url", "left")
        .withColumns({"kind": lit("page"), "videos": lit(1).cast("long")})
    )
    captions = (
        pages.filter(~needs_fetch("last_status"))
        .join(media.withColumnRenamed("video_url", "url"), "url")
        .filter(is_caption_url("vtt_url"))
        .groupBy(lit("captions").alias("kind"), col("vtt_url").alias("url"))
        .agg(count("*").alias("videos"))
        .join(history, "url", "left")
    )
    backlog = (
        pages.unionByName(captions)
        .filter(needs_fetch("last_status"))
        .fillna({"attempts": 0})
        .select("kind", "url", "videos", "attempts", "last_status", "last_fetched_at")
    )
    return write_stage(backlog, output_dir, "fetch_backlog")


def crawl_live_site(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
    url: str | None = None,
    fetcher: Fetcher | None = None,
) -> DataFrame:
    """Fetch the archive pages, then the new videos' pages, then their captions, saving each phase.

    The crawl is seeded from ``archive_addresses``, or from the archive page at ``url``. Responses
    are appended to the logs in ``output_dir``. A later crawl in that directory refetches only the
    archive pages and URLs with no definitive response. Pass the directory to ``ingest_archive`` as
    ``crawl_dir`` to load the results. Requests are sent only with ``live`` or a ``fetcher``;
    otherwise the saved responses are replayed. Returns one row per required URL.
    """
    crawl_result = CrawlStore(spark, output_dir or new_unique_path(spark)).run(
        load_archive_urls(spark, data_dir, url),
        fetcher or create_fetcher(spark, data_dir, live),
        load_settings(spark, data_dir),
        load_table(spark, data_dir, "known_ids"),
    )
    phase_dfs = (
        df.withColumn("kind", lit(kind)) for kind, df in crawl_result._asdict().items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), phase_dfs).select(
        "kind",
        "url",
        "status",
        "error",
        length("body").cast("long").alias("characters"),
        needs_fetch().alias("still_open"),
    )


def create_fetcher(spark: SparkSession, data_dir: str, live: bool) -> Fetcher:
    """Return a downloader if ``live``, else a fetcher replaying the responses in ``data_dir``."""
    if live:
        return Downloader()
    archive_responses, responses = (
        load_table(spark, data_dir, n) for n in ("archive_responses", "responses")
    )
    return ReplayFetcher(archive_responses.unionByName(responses))


def _get_new_video_page_urls(
    spark: SparkSession, data_dir: str, links: DataFrame
) -> DataFrame:
    known_ids = load_table(spark, data_dir, "known_ids")
    classified_links = classify_links(
        links, load_settings(spark, data_dir), known_ids
    ).kept
    return classified_links.filter("verdict = 'kept'").selectExpr("video_url AS url")
