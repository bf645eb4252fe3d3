"""End-to-end ingestion jobs, from archive HTML to stored chunks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from talkshelf.functions.embedding import TextModel
from talkshelf.functions.markup import extract_titled_links
from talkshelf.functions.times import utc_midnight
from talkshelf.functions.wordpiece import Tokenizer
from talkshelf.operators.crawl import CrawlStore
from talkshelf.operators.dedup import keep_last
from talkshelf.operators.joins import lookup_join
from talkshelf.operators.load import (
    IncrementalLoader,
    audit_ledger,
    embed_pending_loads,
    get_stored_videos,
)
from talkshelf.operators.responses import ResponseResolver
from talkshelf.operators.sync import sync_store
from talkshelf.plans.scraping import create_fetcher
from talkshelf.sources.collections import open_collection
from talkshelf.sources.download import Downloader, Fetcher
from talkshelf.sources.folders import new_unique_path
from talkshelf.sources.models import open_model, open_tokenizer
from talkshelf.sources.settings import load_settings, load_tokenizer
from talkshelf.sources.store import Store
from talkshelf.sources.tables import load_archive_urls, load_table


def ingest_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings_dir: str | None = None,
    live: bool = False,
    crawl_dir: str | None = None,
    model: TextModel | str | None = None,
) -> DataFrame:
    """Load the archive's new videos into a store and return all stored videos.

    Rerunning on the same store resumes an interrupted load or adds new videos. Pages and responses
    come from the input tables, or from the output of ``crawl_live_site`` in ``crawl_dir``. With
    ``live``, pages and captions missing from the response log are downloaded. Chunking uses the
    tokenizer of ``model``, which may be a model directory, and defaults to ``wordpieces``.
    """
    store = Store(spark, store_dir or new_unique_path(spark))
    tokenizer = open_tokenizer(spark, settings_dir or data_dir, model)
    crawl = CrawlStore(spark, crawl_dir) if crawl_dir else None
    if crawl and not crawl.listings.changes():
        raise FileNotFoundError(f"no crawl in {crawl_dir}")
    loader = create_loader(store, data_dir, settings_dir, live, tokenizer, crawl)
    loader.run(
        crawl.listings.read() if crawl else load_table(spark, data_dir, "archive_pages")
    )
    return get_stored_videos(store).select(
        "video_id",
        "section",
        "preacher",
        "title",
        "video_url",
        "mp4_url",
        "transcript",
        "chunks_count",
    )


def ingest_from_addresses(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings_dir: str | None = None,
    live: bool = False,
    url: str | None = None,
    fetcher: Fetcher | None = None,
    model: TextModel | str | None = None,
) -> DataFrame:
    """Crawl the archive URLs, load the responses and embed the chunks into a searchable collection.

    See ``crawl_live_site`` for ``live``, ``url`` and ``fetcher``. Responses are saved in the
    store's ``crawl`` subdirectory, and the load uses only those responses. Pages of known or
    already processed videos are not requested. Returns the videos stored by this load, each with
    the URL of the archive page that listed it.
    """
    store_dir = store_dir or new_unique_path(spark)
    store = Store(spark, store_dir)
    crawl = CrawlStore(spark, f"{store_dir}/crawl")
    model = open_model(spark, settings_dir or data_dir, model)
    loader = create_loader(
        store, data_dir, settings_dir, tokenizer=model.tokenizer, crawl=crawl
    )
    fetcher = fetcher or create_fetcher(spark, data_dir, live)
    crawl.run(
        load_archive_urls(spark, data_dir, url),
        fetcher,
        loader.settings,
        loader.skipped_ids(),
    )

    pages = crawl.listings.read()
    load_number = replace(loader, site=ResponseResolver(crawl.responses.read())).run(
        pages
    )
    embed_pending_loads(store, open_collection(spark, f"{store_dir}/collection"), model)
    videos = get_stored_videos(store).filter(col("load_number") == load_number)
    archive_urls = pages.selectExpr("page_id", "url AS archive_url")
    return lookup_join(videos, archive_urls, ["page_id"], ["video_id"]).select(
        "video_id",
        "archive_url",
        "section",
        "preacher",
        "title",
        "mp4_url",
        "transcript",
        "chunks_count",
    )


def ingest_new_videos(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: str = "2025-04-01",
) -> DataFrame:
    """Load a store incrementally: pages fetched before ``since``, then those on or after it.

    The second batch is loaded twice to simulate a rerun, which must be idempotent. Returns the
    stored videos, each with the number of the load that added it.
    """
    loader = create_loader(Store(spark, store_dir or new_unique_path(spark)), data_dir)
    pages = load_table(spark, data_dir, "archive_pages")
    is_new = col("fetched_at") >= utc_midnight(since)
    for batch_filter in (~is_new, is_new, is_new):
        loader.run(pages.filter(batch_filter))
    return get_stored_videos(loader.store).select(
        "video_id",
        "load_number",
        "section",
        "preacher",
        "title",
        "mp4_url",
        "transcript",
        "chunks_count",
    )


def sync_store_with_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Atomically sync a store with the site and return the action taken for each video.

    Actions are ``added``, ``removed``, ``rechunked`` (the text changed), ``relabelled`` and
    ``unchanged``. The sync uses each URL's latest page with links and latest HTTP 200 response,
    so an outage deletes nothing. With ``until``, only data fetched before that date is used.
    """
    loader = create_loader(Store(spark, store_dir or new_unique_path(spark)), data_dir)
    before_cutoff = col("fetched_at") < utc_midnight(until) if until else lit(True)
    resolver = loader.site.only(before_cutoff & (col("status") == 200))
    listings = load_table(spark, data_dir, "archive_pages").filter(before_cutoff)
    listings = listings.filter(size(extract_titled_links("html")) > 0)
    latest_listings = keep_last(listings, ["url"], ["fetched_at", "page_id"])
    actions = sync_store(replace(loader, site=resolver), latest_listings)
    video_columns = [
        "section",
        "preacher",
        "title",
        "mp4_url",
        "transcript",
        "chunks_count",
    ]
    videos = get_stored_videos(loader.store).select("video_id", *video_columns)
    return actions.join(videos, "video_id", "left").fillna({"chunks_count": 0})


def embed_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection_dir: str | None = None,
    model: TextModel | str | None = None,
) -> DataFrame:
    """Load the archive's new videos and add their embedded chunks to a searchable collection.

    Chunking uses the model's tokenizer, and each load's chunks are embedded only once. Returns
    the collection, which is saved under the store directory unless ``collection_dir`` is given.
    """
    store_dir = store_dir or new_unique_path(spark)
    store = Store(spark, store_dir)
    model = open_model(spark, data_dir, model)
    loader = create_loader(store, data_dir, tokenizer=model.tokenizer)
    loader.run(load_table(spark, data_dir, "archive_pages"))
    collection = open_collection(spark, collection_dir or f"{store_dir}/collection")
    embed_pending_loads(store, collection, model)
    return collection.read().drop("gibberish", "written_at")


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of every video loaded into the store in ``data_dir``.

    Each outcome is listed with what is actually stored for the video, which exposes missing or
    duplicate rows.
    """
    store = Store(spark, data_dir)
    if not store.last_load():
        raise FileNotFoundError(f"no finished load in {data_dir}")
    return audit_ledger(store)


def create_loader(
    store: Store,
    data_dir: str,
    settings_dir: str | None = None,
    live: bool = False,
    tokenizer: Tokenizer | None = None,
    crawl: CrawlStore | None = None,
) -> IncrementalLoader:
    """Create a loader for the store from the known IDs and response log in ``data_dir``.

    If ``crawl`` is given, its response log is used instead. Rules, aliases, the lookup table and
    the vocabulary are read from ``settings_dir``, which defaults to ``data_dir``.
    """
    spark = store.spark
    responses = (
        crawl.responses.read() if crawl else load_table(spark, data_dir, "responses")
    )
    return IncrementalLoader(
        store,
        ResponseResolver(responses, Downloader() if live else None),
        load_settings(spark, settings_dir or data_dir),
        load_table(spark, data_dir, "known_ids"),
        tokenizer or load_tokenizer(spark, settings_dir or data_dir),
    )
