"""Build, parse and validate the site's video page, media, audio and caption URLs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
)

from talkshelf.functions.expressions import ColumnOrName, as_column

# Default video page URL prefix, followed by the video id. The session can override it.
PAGE_PREFIX = "https://media.example.org/video.php?id="

# Matches a media URL up to its suffix: optional scheme, host, optional port, optional path. A host
# is labels joined by single hyphens or dots. Java recurses once per group repetition and would
# overflow the stack on a host with many labels, so a lookahead rejects doubled separators instead.
MEDIA_URL_PATTERN = (
    r"(https?://)?(?![a-zA-Z0-9.-]*[-.]{2})[a-zA-Z0-9][a-zA-Z0-9.-]*\.[a-zA-Z]{2,5}"
    r"(:[0-9]{1,5})?(/[^\n]*)?"
)


def page_url_pattern(prefix: str) -> str:
    """Return the regex for a video page URL."""
    return re.escape(prefix) + "[0-9]+"


def media_url_pattern(suffix: str) -> str:
    """Return the regex for a media URL ending in ``suffix``; no leading dot is required."""
    return MEDIA_URL_PATTERN + re.escape(suffix)


def is_full_match(value: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire value matches; unlike ``$``, this rejects a trailing newline."""
    return as_column(value).rlike(rf"\A(?:{pattern})\z")


def is_page_url(url: ColumnOrName, prefix: str) -> Column:
    """Check whether the URL is a video page. Only the prefix filter is pushed down to the scan."""
    return as_column(url).startswith(prefix) & is_full_match(
        url, page_url_pattern(prefix)
    )


def is_caption_url(url: ColumnOrName) -> Column:
    """Check whether the URL points to a caption file."""
    return as_column(url).endswith("vtt")


def extract_id(url: ColumnOrName) -> Column:
    """Extract the first numeric ``id=`` value; null if it is missing or overflows 64 bits."""
    return regexp_extract(url, "id=([0-9]+)", 1).try_cast("long")


def canonical_url(video_id: ColumnOrName, prefix: str) -> Column:
    """Build a video's page URL from its id, normalizing relative links and extra parameters."""
    return concat(lit(prefix), as_column(video_id).cast("string"))


def sibling_url(mp4_url: ColumnOrName, suffix: str, *, at_end: bool = False) -> Column:
    """Derive the URL of the same recording in another format.

    The first occurrence of ``mp4`` is replaced, so ``/mp4/1.mp4`` becomes ``/vtt/1.mp4``.
    With ``at_end``, only a trailing ``mp4`` is replaced.
    """
    if at_end:
        return regexp_replace(mp4_url, r"mp4\z", suffix)
    return regexp_replace(mp4_url, r"(?s)mp4(.*)", suffix + "$1")


def sibling_urls(mp4_url: ColumnOrName, *, at_end: bool = False) -> dict[str, Column]:
    """Return the ``mp3_url`` and ``vtt_url`` columns for ``DataFrame.withColumns``."""
    return {
        f"{suffix}_url": sibling_url(mp4_url, suffix, at_end=at_end)
        for suffix in ("mp3", "vtt")
    }


def has_valid_media_urls(mp4_url: ColumnOrName) -> Column:
    """Check whether the MP4 URL and its derived MP3 and VTT URLs are valid; false for null."""
    is_valid = is_full_match(mp4_url, media_url_pattern("mp4"))
    for suffix in ("mp3", "vtt"):
        is_valid &= is_full_match(
            sibling_url(mp4_url, suffix), media_url_pattern(suffix)
        )
    return coalesce(is_valid, lit(False))


def extract_host(url: ColumnOrName) -> Column:
    """Extract the lowercased host, with or without a scheme; empty for a root-relative path."""
    return lower(regexp_extract(url, r"\A(?:https?://)?([^/:?#]*)", 1))
