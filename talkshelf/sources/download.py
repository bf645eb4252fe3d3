"""Rate-limited downloading of a DataFrame of URLs on the executors."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

TOO_MANY_REQUESTS = 429
MIN_SERVER_ERROR_STATUS = 500

_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "location": pa.string(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


class Fetcher(Protocol):
    """Interface for fetching URLs from the site."""

    def download(self, urls: DataFrame) -> DataFrame:
        """Return one response log row per ``url``. The input URLs must be distinct."""


def http_get(url: str, timeout_seconds: float = 30) -> tuple[int, str]:
    """Return a URL's status code and body, following redirects. The scheme defaults to HTTPS."""
    encoded_url = quote(
        url if "://" in url else f"https://{url}", safe="%/:?#[]@!$&'()*+,;="
    )
    # URLs come from scraped pages, which must not be able to point at local files.
    if urlsplit(encoded_url).scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url}")
    request = Request(encoded_url, headers={"User-Agent": "talkshelf"})
    try:
        response = urlopen(request, timeout=timeout_seconds)
    except HTTPError as http_error:
        response = http_error
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return response.status, response.read().decode(charset, errors="replace")


@dataclass(frozen=True)
class Downloader:
    """Fetches URLs in at most ``connections`` tasks, each waiting ``pause_seconds`` per request.

    A request that gets no response, a 429 or a server error is tried up to ``attempts`` times,
    with exponential backoff.
    """

    get: Callable[[str], tuple[int, str]] = http_get
    connections: int = 8
    pause_seconds: float = 0.5
    attempts: int = 3

    def download(self, urls: DataFrame) -> DataFrame:
        """Return one response log row per ``url``. Save it before use: each action refetches."""

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for url in batch["url"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        [self._answer(url)], _RESPONSE_SCHEMA
                    )

        partitioned_urls = urls.select("url").repartition(self.connections, "url")
        responses = partitioned_urls.mapInArrow(
            fetch_batches, from_arrow_schema(_RESPONSE_SCHEMA)
        )
        return responses.select(xxhash64("url", "fetched_at").alias("fetch_id"), "*")

    def _answer(self, url: str) -> dict:
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * 2**attempt)
            try:
                status, body = self.get(url)
            except (OSError, HTTPException, LookupError, ValueError) as error:
                result = {"error": f"{type(error).__name__}: {error}"}
                continue
            result = {"status": status, "body": body}
            if status != TOO_MANY_REQUESTS and status < MIN_SERVER_ERROR_STATUS:
                break
        return {"url": url, "fetched_at": datetime.now(UTC), **result}
