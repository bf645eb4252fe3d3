"""Operators over the crawler's response log, where the latest response per URL takes precedence."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)

from talkshelf.functions.expressions import prevent_filter_pushdown
from talkshelf.functions.text import content_hash
from talkshelf.functions.urls import is_caption_url, is_page_url
from talkshelf.functions.webvtt import captions_to_text, is_webvtt
from talkshelf.operators.dedup import keep_last
from talkshelf.operators.graph import resolve_pointer_chains
from talkshelf.operators.joins import prefilter_by_keys, salted_join
from talkshelf.operators.ordered import OrderedGroups
from talkshelf.operators.pages import extract_media_urls
from talkshelf.sources.download import (
    MIN_SERVER_ERROR_STATUS,
    TOO_MANY_REQUESTS,
    Fetcher,
)
from talkshelf.sources.folders import checkpoint
from talkshelf.sources.tables import collect_bounded

FETCH_ORDER = ("fetched_at", "fetch_id")
REDIRECT_STATUSES = (301, 302, 303, 307, 308)

# The log may be clustered by this URL hash bucket, which lets scans skip most of the data.
URL_BUCKET, URL_BUCKETS = "url_bucket", 2**16


@dataclass(frozen=True)
class ResponseResolver:
    """Look up responses by URL in the log, falling back to an optional ``downloader``."""

    responses: DataFrame
    downloader: Fetcher | None = None

    def only(self, condition: Column) -> Self:
        """Return a resolver filtered by ``condition``, so the log scan can skip other URLs."""
        return replace(self, responses=self.responses.filter(condition))

    def attach_content(self, urls: DataFrame) -> DataFrame:
        """Left-join the latest response onto each row of ``urls``, which must be unique by URL.

        The response columns are null for a URL that was never fetched. An error page counts as
        content, but the downloader, if set, retries URLs whose latest response is a transient
        failure.
        """
        latest = get_latest_responses(
            prefilter_by_keys(self._buckets_of(urls), urls, ["url"])
        )
        if self.downloader is not None:
            cached = checkpoint(
                latest.join(urls.select("url"), "url").filter(~needs_fetch())
            )
            missing = urls.join(cached, "url", "left_anti")
            latest = cached.unionByName(checkpoint(self.downloader.download(missing)))
        return urls.join(latest, "url", "left")

    def _buckets_of(self, urls: DataFrame) -> DataFrame:
        if URL_BUCKET not in self.responses.columns:
            return self.responses
        buckets = collect_bounded(
            urls.select(_url_bucket()).distinct(), URL_BUCKETS, "buckets"
        )
        bucket_list = ", ".join(map(str, buckets[URL_BUCKET].to_pylist())) or "NULL"
        bucket_filter = f"{URL_BUCKET} IS NULL OR {URL_BUCKET} IN ({bucket_list})"
        return self.responses.filter(bucket_filter).drop(URL_BUCKET)


class ReplayFetcher:
    """A fetcher that replays responses from a log instead of sending HTTP requests.

    Each URL gets its latest response after following redirects. A URL that resolves to no
    response gets a null status and an ``error`` with the reason.
    """

    def __init__(self, responses: DataFrame) -> None:
        self._site = ResponseResolver(responses)
        self._moves = checkpoint(
            resolve_redirects(responses).select("url", "outcome", "final_url")
        )

    def download(self, urls: DataFrame) -> DataFrame:
        """Return one row per ``url``, in the schema of the response log."""
        resolved = urls.select("url").join(self._moves, "url", "left")
        resolved = checkpoint(
            resolved.selectExpr("url", "nvl2(outcome, final_url, url) AS final_url")
        )
        final_urls = resolved.selectExpr("final_url AS url").dropna().distinct()
        final_responses = self._site.attach_content(final_urls).withColumnRenamed(
            "url", "final_url"
        )
        error_message = when(isnull("final_url"), "too many redirects").otherwise(
            "never answered"
        )
        overrides = {
            "fetch_id": xxhash64("url", "fetch_id"),
            "fetched_at": coalesce("fetched_at", timestamp_seconds(lit(0))),
            "error": when(isnull("fetch_id"), error_message).otherwise(col("error")),
        }
        joined = salted_join(resolved, final_responses, ["final_url"], ["url"], "left")
        return joined.withColumns(overrides).select(*self._site.responses.columns)


def partition_by_url_bucket(responses: DataFrame) -> DataFrame:
    """Range-partition and sort by URL bucket, so ``ResponseResolver`` can skip data on read."""
    bucketed = checkpoint(responses).select("*", _url_bucket())
    return bucketed.repartitionByRange(URL_BUCKET, "fetch_id").sortWithinPartitions(
        URL_BUCKET
    )


def needs_fetch(status: str = "status") -> Column:
    """Return whether a URL should be fetched: its latest status is null or retryable."""
    status = col(status)
    return (
        status.isNull()
        | (status == TOO_MANY_REQUESTS)
        | (status >= MIN_SERVER_ERROR_STATUS)
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each URL, regardless of status."""
    return keep_last(responses, ["url"], FETCH_ORDER)


def summarize_fetch_history(responses: DataFrame) -> DataFrame:
    """Return the number of ``attempts``, ``last_status`` and ``last_fetched_at`` for each URL."""
    fetches = responses.select("url", "status", *FETCH_ORDER).distinct()
    return keep_last(fetches, ["url"], FETCH_ORDER, attempts=count("*")).selectExpr(
        "url", "attempts", "status AS last_status", "fetched_at AS last_fetched_at"
    )


def get_latest_media_urls(responses: DataFrame, page_prefix: str) -> DataFrame:
    """Return each video page's latest media URLs, parsing pages first to avoid shuffling HTML."""
    pages = responses.filter(is_page_url("url", page_prefix)).select(
        "url", *FETCH_ORDER, "body"
    )
    return get_latest_responses(extract_media_urls(pages)).selectExpr(
        "url AS video_url", "mp4_url", "mp3_url", "vtt_url"
    )


def resolve_redirects(responses: DataFrame, max_hops: int = 30) -> DataFrame:
    """Follow each redirect chain to its final URL and response.

    The ``outcome`` is ``resolved``, ``unfetched`` if the chain ends at a URL without a
    response, or ``too_many`` if it has not ended after ``max_hops``.
    """
    latest = get_latest_responses(
        responses.select("url", "status", "location", *FETCH_ORDER)
    )
    redirects = latest.filter(
        col("status").isin(*REDIRECT_STATUSES) & isnotnull("location")
    )
    chains = resolve_pointer_chains(
        redirects.selectExpr("url AS source", "location AS target"), max_hops
    )
    redirect_targets = chains.selectExpr(
        "source AS url",
        f"if(hops <= {max_hops}, target, NULL) AS final_url",
        f"if(hops <= {max_hops}, hops, NULL) AS hops",
    )
    final_responses = latest.selectExpr(
        "url AS final_url", "fetch_id AS final_fetch_id", "status AS final_status"
    )
    outcome = (
        when(isnull("hops"), "too_many")
        .when(isnull("final_fetch_id"), "unfetched")
        .otherwise("resolved")
    )
    return salted_join(
        redirect_targets, final_responses, ["final_url"], ["url"], "left"
    ).select(
        "url",
        outcome.alias("outcome"),
        "final_url",
        "hops",
        "final_fetch_id",
        "final_status",
    )


def build_caption_history(responses: DataFrame) -> DataFrame:
    """Return one row per version of each caption file, with its validity interval (SCD Type 2).

    A version is a run of consecutive downloads with the same transcript; failed downloads in
    between don't end it. Transcripts are hashed during the scan to avoid shuffling the text.
    """
    downloads = checkpoint(
        responses.filter(is_caption_url("url") & is_webvtt("body"))
        .select(
            "url",
            *FETCH_ORDER,
            prevent_filter_pushdown(captions_to_text("body")).alias("text"),
        )
        .withColumns(
            {"characters": length("text").cast("long"), "text": content_hash("text")}
        )
    )
    versioned = (
        OrderedGroups.of(downloads, ["url"], FETCH_ORDER)
        .transform(lambda df: df.distinct())
        .with_previous(previous_text="text")
        .with_running_sum("version", expr("int(text IS DISTINCT FROM previous_text)"))
        .rows
    )
    # Emit a new version's first download twice, so it also sets the previous version's valid_to.
    version_offsets = expr("if(text != previous_text, array(0, 1), array(0))")
    return (
        versioned.withColumn("ends_previous", explode(version_offsets))
        .groupBy(expr("url AS vtt_url"), expr("version - ends_previous AS version"))
        .agg(
            F.min("fetched_at").alias("valid_from"),
            expr("min(fetched_at) FILTER (WHERE ends_previous = 1) AS valid_to"),
            expr("count_if(ends_previous = 0) AS fetches"),
            expr("min(characters) FILTER (WHERE ends_previous = 0) AS characters"),
        )
    )


def _url_bucket() -> Column:
    return pmod(F.hash("url"), lit(URL_BUCKETS)).alias(URL_BUCKET)
