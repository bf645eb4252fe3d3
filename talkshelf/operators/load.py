"""Incremental load pipeline: archive pages to catalog, media, captions and stored chunks."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from talkshelf.functions.chunks import TokenBudget
from talkshelf.functions.embedding import TextModel
from talkshelf.functions.expressions import first_matching_condition
from talkshelf.functions.text import content_hash, has_content
from talkshelf.functions.urls import has_valid_media_urls, is_caption_url
from talkshelf.functions.webvtt import captions_to_text, is_webvtt
from talkshelf.functions.wordpiece import Tokenizer
from talkshelf.operators.catalog import LINK_ORDER, classify_links
from talkshelf.operators.chunking import chunk_transcripts
from talkshelf.operators.collection import newly_embedded
from talkshelf.operators.contracts import (
    Contract,
    catalog_contract,
    chunk_contract,
    transcript_contract,
)
from talkshelf.operators.joins import salted_join
from talkshelf.operators.pages import extract_links, extract_media_urls
from talkshelf.operators.responses import ResponseResolver
from talkshelf.operators.sieve import FilterPipeline
from talkshelf.session import SMALL_ARROW_BATCH_CONF, unless_set
from talkshelf.sources.folders import checkpoint
from talkshelf.sources.settings import CatalogSettings
from talkshelf.sources.store import Store
from talkshelf.sources.stored_table import Check, StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalLoader:
    """Loads new videos from archive pages into a store without introducing duplicates.

    A video is new unless it is in ``known_ids`` or was catalogued by an earlier load, regardless of
    its outcome there. Among videos with the same media file or transcript, the one from the
    earliest load is kept, with ties broken by the lowest id.

    With ``first_listing_wins``, ties within a load are broken by listing order instead, and a
    video's first listing is final even if it never reached the catalog. The store's contents are
    then independent of how pages are batched into loads, which streaming requires.
    """

    store: Store
    site: ResponseResolver
    settings: CatalogSettings
    known_ids: DataFrame
    tokenizer: Tokenizer
    budget: TokenBudget = TokenBudget()
    first_listing_wins: bool = False

    def run(
        self, pages: DataFrame, load_number: int | None = None, with_chunks: bool = True
    ) -> int:
        """Run the load with the given ``load_number``, or the next one, and return its number.

        To resume an interrupted load, rerun it with the same pages: completed stages are reused and
        the rest are recomputed. Catalog or transcript contract violations fail the load; chunk
        contract violations only produce a warning.
        """
        store = self.store
        load_number = load_number or store.last_load() + 1
        store.refuse_if_begun(load_number, by_sync=True)

        def run_stage(
            table: StoredTable,
            build: Callable[[], DataFrame],
            check: Check | None = None,
        ) -> DataFrame:
            def build_with_load_number() -> DataFrame:
                log.info("load %d: writing %s", load_number, table.folder)
                return build().withColumn("load_number", lit(load_number))

            with unless_set(store.spark, SMALL_ARROW_BATCH_CONF):
                return table.append_once(load_number, build_with_load_number, check)

        listings = run_stage(store.listings, lambda: self._list_videos(pages))
        new_videos = listings.filter("verdict = 'kept'")
        if new_videos.isEmpty():
            run_stage(store.ledger, store.ledger.empty)
            return load_number

        prefix = self.settings.page_prefix
        catalog = run_stage(
            store.catalog,
            lambda: new_videos,
            _make_strict_check(catalog_contract(prefix)),
        )
        media = run_stage(store.media, lambda: self._find_media(catalog))
        captions = run_stage(store.captions, lambda: self._fetch_captions(media))
        get_outcomes = cache(lambda: checkpoint(self._decide(media, captions)))
        transcripts = run_stage(
            store.transcripts,
            lambda: _build_new_transcripts(get_outcomes(), captions),
            _make_strict_check(transcript_contract(prefix)),
        )
        if with_chunks:
            run_stage(
                store.chunks,
                lambda: chunk_transcripts(transcripts, self.tokenizer, self.budget),
                lambda chunks: chunk_contract().warn(chunk_contract().project(chunks)),
            )
        run_stage(store.ledger, get_outcomes)
        return load_number

    def skipped_ids(self) -> DataFrame:
        """Return the ``video_id`` of every video that the next load will skip as already seen."""
        store = self.store
        processed = store.read(
            store.listings if self.first_listing_wins else store.ledger
        )
        return self.known_ids.select("video_id").unionByName(
            processed.select("video_id")
        )

    def _list_videos(self, pages: DataFrame) -> DataFrame:
        links = extract_links(pages.select("page_id", "html"))
        return classify_links(links, self.settings, self.skipped_ids()).kept

    def _find_media(self, catalog: DataFrame) -> DataFrame:
        resolver = self.site.only(col("url").startswith(self.settings.page_prefix))
        pages = resolver.attach_content(catalog.withColumn("url", col("video_url")))
        return extract_media_urls(pages.select(*catalog.columns, "body"))

    def _fetch_captions(self, media: DataFrame) -> DataFrame:
        """Fetch and convert each caption file once, even if several videos reference it."""
        caption_urls = media.filter(has_valid_media_urls("mp4_url")).selectExpr(
            "vtt_url AS url"
        )
        return (
            self.site.only(is_caption_url("url"))
            .attach_content(checkpoint(caption_urls.distinct()))
            .filter(is_webvtt("body"))
            .selectExpr("url AS vtt_url", "body AS vtt")
            .withColumn("transcript", captions_to_text("vtt"))
            .withColumn("transcript_hash", content_hash("transcript"))
            .withColumn("has_content", has_content("transcript"))
        )

    def _decide(self, media: DataFrame, captions: DataFrame) -> DataFrame:
        """Assign each catalogued video an ``outcome``, using content hashes instead of full text."""
        caption_metadata = captions.select("vtt_url", "transcript_hash", "has_content")
        rejection_reason = first_matching_condition(
            {
                "no_media": isnull("mp4_url"),
                "bad_url": ~has_valid_media_urls("mp4_url"),
                "no_captions": isnull("transcript_hash"),
                "too_short": ~col("has_content"),
            }
        )
        videos = salted_join(media, caption_metadata, ["vtt_url"], ["video_id"], "left")
        stored_transcripts = self.store.read(self.store.transcripts)
        order_by = LINK_ORDER if self.first_listing_wins else ["video_id"]
        pipeline = (
            FilterPipeline(
                checkpoint(videos.withColumn("fault", rejection_reason)), ["video_id"]
            )
            .reject_for(col("fault"))
            .keep_first("mp4_url", order_by, "same_media")
        )
        if self.first_listing_wins:
            # As within a single load, a video rejected for duplicate text still claims its media file.
            claimed_media = self.store.read(self.store.ledger).filter(
                "outcome IN ('stored', 'same_text')"
            )
            pipeline = pipeline.skip_known(claimed_media, "mp4_url", "same_media")
            pipeline = pipeline.keep_first("transcript_hash", order_by, "same_text")
        else:
            pipeline = pipeline.keep_first("transcript_hash", order_by, "same_text")
            pipeline = pipeline.skip_known(stored_transcripts, "mp4_url", "same_media")
        pipeline = pipeline.skip_known(
            stored_transcripts, "transcript_hash", "same_text"
        )
        return pipeline.outcomes(of_kept=lit("stored"))


def embed_pending_loads(
    store: Store, collection: StoredTable, model: TextModel
) -> None:
    """Embed and apply the chunk changes of each completed load missing from the collection.

    Loads are identified only by number, so a collection can track only one store.
    """
    last_load = store.last_load()
    for load_number in sorted(store.chunks.batches() - collection.batches()):
        if load_number > last_load:
            break
        embed_chunks = partial(
            newly_embedded, store.chunks.read_batch(load_number), model
        )
        if (deleted := store.chunks.deleted_by(load_number)) is None:
            collection.append_once(load_number, embed_chunks)
        else:
            collection.merge(embed_chunks(), deleted, load_number)
    collection.compact_if_costly()


def get_stored_videos(store: Store) -> DataFrame:
    """Return the stored transcripts with their chunk counts."""
    chunk_counts = (
        store.read(store.chunks)
        .groupBy("video_id")
        .agg(count("*").alias("chunks_count"))
    )
    transcripts = store.read(store.transcripts)
    return transcripts.join(chunk_counts, "video_id", "left").fillna(
        {"chunks_count": 0}
    )


def audit_ledger(store: Store) -> DataFrame:
    """Return each catalogued video's outcome with its actual row counts, for reconciliation.

    ``transcript_rows`` and ``first_chunks`` should be 1 for a stored video and 0 otherwise.
    """

    def count_by_video(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("video_id").agg(count("*").alias(count_col))

    first_chunks = store.read(store.chunks).filter("chunk_number = 1")
    return (
        store.read(store.ledger)
        .drop("load_number")
        .join(
            count_by_video(store.read(store.transcripts), "transcript_rows"),
            "video_id",
            "left",
        )
        .join(count_by_video(first_chunks, "first_chunks"), "video_id", "left")
        .fillna({"transcript_rows": 0, "first_chunks": 0})
    )


def _build_new_transcripts(outcomes: DataFrame, captions: DataFrame) -> DataFrame:
    texts = captions.select("vtt_url", "vtt", "transcript")
    return transcript_contract().derive(
        texts.join(outcomes.filter("outcome = 'stored'"), "vtt_url")
    )


def _make_strict_check(contract: Contract) -> Check:
    return lambda df: contract.enforce(contract.project(df))
