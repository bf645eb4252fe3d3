"""Crawl the site in three stages: archive pages, new video pages, and caption files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from talkshelf.functions.urls import has_valid_media_urls, is_caption_url
from talkshelf.operators.catalog import classify_links
from talkshelf.operators.joins import prefilter_by_keys
from talkshelf.operators.pages import extract_links, extract_media_urls
from talkshelf.operators.responses import (
    FETCH_ORDER,
    URL_BUCKET,
    ResponseResolver,
    partition_by_url_bucket,
    get_latest_responses,
    needs_fetch,
)
from talkshelf.sources.download import Fetcher
from talkshelf.sources.folders import checkpoint
from talkshelf.sources.logs import LogTable
from talkshelf.sources.settings import CatalogSettings
from talkshelf.sources.stored_table import StoredTable
from talkshelf.sources.tables import SCHEMAS, table_path


class CrawlWaves(NamedTuple):
    """The URLs required by each crawl stage, with their latest responses."""

    archive: DataFrame
    page: DataFrame
    captions: DataFrame


class CrawlStore:
    """Crawl state persisted in ``folder``: the response logs and the current listings.

    The logs follow the format of the input tables of the same names, so other jobs can read them.
    ``listings`` holds archive pages whose ``page_id`` is the first position of their URL in the
    input list, so the order of a video's listings never depends on when the responses arrived.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = SCHEMAS["responses"]
        self.archive_responses = LogTable(
            spark, table_path(folder, "archive_responses"), schema
        )
        self.responses = LogTable(
            spark, table_path(folder, "responses"), f"{schema}, {URL_BUCKET} INT"
        )
        self.listings = StoredTable(
            spark, f"{folder}/current_pages", SCHEMAS["archive_pages"]
        )

    def run(
        self,
        archive_urls: DataFrame,
        fetcher: Fetcher,
        settings: CatalogSettings,
        known: DataFrame,
    ) -> CrawlWaves:
        """Fetch all ``archive_urls``, then the pages and captions of videos not in ``known``.

        Each stage is persisted before it is read. Pages and caption files with a final response in
        the log are not requested again, so an interrupted crawl can safely be rerun.
        """
        page_ids = (
            archive_urls.dropna()
            .groupBy("url")
            .agg(F.min("address_id").alias("page_id"))
        )
        page_ids = checkpoint(page_ids)
        self.archive_responses.append(fetcher.download(page_ids.select("url")))
        archive = ResponseResolver(self.archive_responses.read()).attach_content(
            page_ids
        )
        self.listings.replace(archive.withColumnRenamed("body", "html"))

        links = extract_links(self.listings.read().select("page_id", "html"))
        videos = classify_links(links, settings, known).kept.filter("verdict = 'kept'")
        page_urls = self._fetch_missing(videos.selectExpr("video_url AS url"), fetcher)
        resolver = ResponseResolver(self.responses.read()).only(
            col("url").startswith(settings.page_prefix)
        )
        pages = resolver.attach_content(page_urls)

        media = extract_media_urls(pages.select("body")).filter(
            has_valid_media_urls("mp4_url")
        )
        caption_urls = self._fetch_missing(
            media.selectExpr("vtt_url AS url").distinct(), fetcher
        )
        resolver = ResponseResolver(self.responses.read()).only(is_caption_url("url"))
        return CrawlWaves(
            archive.drop("page_id"), pages, resolver.attach_content(caption_urls)
        )

    def _fetch_missing(self, urls: DataFrame, fetcher: Fetcher) -> DataFrame:
        urls = checkpoint(urls)
        statuses = self.responses.read().select("url", "status", *FETCH_ORDER)
        completed = get_latest_responses(
            prefilter_by_keys(statuses, urls, ["url"])
        ).filter(~needs_fetch())
        missing = checkpoint(urls.join(completed, "url", "left_anti"))
        self.responses.append(partition_by_url_bucket(fetcher.download(missing)))
        return urls
