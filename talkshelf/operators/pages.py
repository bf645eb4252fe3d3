"""Extract links from archive pages and media URLs from video pages."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    explode,
    expr,
    isnull,
    lower,
    posexplode,
    split,
    transform,
    when,
)

from talkshelf.functions.entities import decode_entities
from talkshelf.functions.labels import normalize_title
from talkshelf.functions.markup import (
    TEXT_SEPARATOR,
    extract_attribute,
    extract_first_opening_tag,
    extract_titled_links,
)
from talkshelf.functions.text import strip
from talkshelf.functions.urls import extract_id, sibling_urls
from talkshelf.operators.dedup import keep_first
from talkshelf.operators.joins import salted_join
from talkshelf.operators.ordered import OrderedGroups
from talkshelf.sources.folders import checkpoint


def extract_links(
    pages: DataFrame, html_col: str = "html", separator: str = ""
) -> DataFrame:
    """Explode pages into one row per titled link.

    Adds ``link_pos``, ``section``, ``title`` and ``video_url``. The section is the last heading
    before the link, or null. Its text fragments are stripped and joined with ``separator``; the
    default concatenates them directly, which is what the label rules expect.
    """
    passthrough_cols = [name for name in pages.columns if name != html_col]
    links = pages.select(
        *passthrough_cols,
        posexplode(extract_titled_links(html_col)).alias("_at", "_link"),
    )
    decoded = _decode_html_entities(
        links.select(*passthrough_cols, "_at", "_link.*"), "heading", "title", "href"
    )
    heading_parts = array_remove(transform(split("heading", TEXT_SEPARATOR), strip), "")
    return decoded.select(
        *passthrough_cols,
        expr("_at + 1L AS link_pos"),
        lower(array_join(heading_parts, separator)).alias("section"),
        normalize_title("title").alias("title"),
        col("href").alias("video_url"),
    )


def extract_media_urls(pages: DataFrame, html_col: str = "body") -> DataFrame:
    """Replace the HTML column with ``mp4_url``, ``mp3_url`` and ``vtt_url``.

    The media URL is the ``src`` of the first ``<video>``, neither resolved nor validated. All
    three columns are null if the page has no media.
    """
    with_mp4_url = pages.withColumn(
        "mp4_url",
        extract_attribute(extract_first_opening_tag(html_col, "video"), "src"),
    )
    return _decode_html_entities(with_mp4_url.drop(html_col), "mp4_url").withColumns(
        sibling_urls("mp4_url")
    )


def _decode_html_entities(df: DataFrame, *columns: str) -> DataFrame:
    """Decode HTML entities, converting only the few values with an ampersand to Python strings."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in columns:
                values = batch[name]
                has_ampersand = pc.match_substring(values, "&").fill_null(False)
                decoded = [
                    decode_entities(value)
                    for value in values.filter(has_ampersand).to_pylist()
                ]
                values = pc.replace_with_mask(
                    values, has_ampersand, pa.array(decoded, values.type)
                )
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, values
                )
            yield batch

    return df.mapInArrow(decode_batches, df.schema)


def diff_snapshots(pages: DataFrame) -> DataFrame:
    """Return the videos ``added``, ``removed`` or ``retitled`` since each URL's previous snapshot.

    Snapshots that list no videos, such as error pages, are skipped.
    """
    links = (
        extract_links(pages.select("url", "fetched_at", "page_id", "html"))
        .withColumn("video_id", extract_id("video_url"))
        .filter("video_id IS NOT NULL")
        .drop("section", "video_url")
    )
    unique_links = checkpoint(keep_first(links, ["page_id", "video_id"], ["link_pos"]))
    snapshot_pairs = (
        OrderedGroups.of(
            unique_links.select("url", "fetched_at", "page_id"),
            ["url"],
            ["fetched_at", "page_id"],
        )
        .transform(lambda snapshots: snapshots.distinct())
        .with_previous(previous_page_id="page_id")
        .rows.filter("previous_page_id IS NOT NULL")
    )
    exploded_pairs = snapshot_pairs.select(
        "url",
        "page_id",
        "previous_page_id",
        explode(array("page_id", "previous_page_id")).alias("listed_on"),
    )
    titles = unique_links.selectExpr("page_id AS listed_on", "video_id", "title")
    change_type = (
        when(isnull("old_title"), "added")
        .when(isnull("new_title"), "removed")
        .otherwise("retitled")
    )
    group_cols = ["page_id", "video_id", "url", "previous_page_id"]
    return (
        salted_join(titles, exploded_pairs, ["listed_on"], ["video_id"])
        .groupBy(*group_cols)
        .agg(
            expr("max(title) FILTER (WHERE listed_on = previous_page_id) AS old_title"),
            expr("max(title) FILTER (WHERE listed_on = page_id) AS new_title"),
        )
        .filter("old_title IS DISTINCT FROM new_title")
        .select(*group_cols, change_type.alias("change"), "old_title", "new_title")
    )
