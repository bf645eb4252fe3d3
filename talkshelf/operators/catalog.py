"""Build the catalog from scraped links: one row per new video, with clean labels and a speaker."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, concat, isnull, lit, when

from talkshelf.functions.expressions import prevent_filter_pushdown
from talkshelf.functions.labels import (
    EVALUATE,
    UNKNOWN,
    SpeakerAlias,
    LabelRule,
    is_denied,
    is_speaker,
    resolve_alias,
    apply_rewrite_rules,
    rewrite_labels,
)
from talkshelf.functions.urls import canonical_url, extract_id
from talkshelf.operators.contracts import catalog_contract
from talkshelf.operators.dedup import keep_first
from talkshelf.operators.joins import lookup_join
from talkshelf.operators.sieve import FilterPipeline
from talkshelf.sources.settings import CatalogSettings

LINK_ORDER = ("page_id", "link_pos")


def deduplicate_links(links: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate links from redelivered pages. ``columns`` may include ``video_id``."""
    with_id = links.withColumn("video_id", extract_id("video_url"))
    return with_id.select(*LINK_ORDER, *columns).distinct()


def filter_allowed_links(links: DataFrame, rules: Sequence[LabelRule]) -> DataFrame:
    """Keep links whose raw section is non-null and not on the denylist."""
    return links.filter(~is_denied("section", rules))


def classify_links(
    links: DataFrame,
    settings: CatalogSettings,
    known: DataFrame,
    *,
    keep_unmapped: bool = False
) -> FilterPipeline:
    """Keep the first listing of each new video, label it and assign a ``verdict``.

    The verdict is ``kept`` for catalog rows, ``unmapped`` if the section is missing from the
    lookup, and ``quarantined`` if the row has ``broken_rules``. Deduplication runs before the
    lookup join, so an unmapped listing takes precedence over a later mapped one.

    With ``keep_unmapped``, the rewritten lookup keys are also matched, and a video that still has
    no match is kept with an unknown speaker. ``mapping`` records which case applied.
    """
    lookup = settings.lookup.selectExpr(
        "section", "preacher AS mapped_to", "'exact' AS mapping"
    )
    if keep_unmapped:
        lookup = _with_rewritten_keys(lookup, settings.rules)
    verdict = (
        when(isnull("mapping"), "unmapped")
        .when(array_size("broken_rules") > 0, "quarantined")
        .otherwise("kept")
    )

    def label_videos(videos: DataFrame) -> DataFrame:
        videos = videos.withColumns(rewrite_labels(settings.rules))
        videos = lookup_join(videos, lookup, ["section"], ["video_id"], "left")
        broken_rules = catalog_contract(settings.page_prefix).broken_rules()
        return (
            assign_speaker(videos, settings.aliases, otherwise=lit(UNKNOWN))
            .transform(
                lambda df: df.fillna({"mapping": "default"}) if keep_unmapped else df
            )
            .withColumn("video_url", canonical_url("video_id", settings.page_prefix))
            .withColumn("broken_rules", prevent_filter_pushdown(broken_rules))
            .withColumn("verdict", verdict)
        )

    listings = links.select(
        *LINK_ORDER, "section", "title", extract_id("video_url").alias("video_id")
    )
    return (
        FilterPipeline(listings, LINK_ORDER)
        .reject(
            no_section=isnull("section"),
            denied=is_denied("section", settings.rules),
            no_id=isnull("video_id"),
        )
        .keep_first("video_id", LINK_ORDER, "repeated")
        .skip_known(known, "video_id", "known")
        .transform(label_videos)
    )


def assign_speaker(
    df: DataFrame, aliases: Sequence[SpeakerAlias], otherwise: Column
) -> DataFrame:
    """Derive ``preacher`` from ``mapped_to``, the lookup value for the section.

    The title is searched for an alias only when the lookup value is ``EVALUATE``. If an alias
    matches, the title is replaced with the speaker followed by the section.
    """
    mapped_to = col("mapped_to")
    title_speaker = col("_named")
    labels = {
        "preacher": coalesce(
            title_speaker, when(is_speaker(mapped_to), mapped_to), otherwise
        ),
        "title": coalesce(concat(title_speaker, lit(" "), "section"), "title"),
    }
    alias_match = when(mapped_to == EVALUATE, resolve_alias("title", aliases))
    return (
        df.withColumn("_named", alias_match)
        .withColumns(labels)
        .drop("mapped_to", "_named")
    )


def _with_rewritten_keys(lookup: DataFrame, rules: Sequence[LabelRule]) -> DataFrame:
    """Add the rewritten form of each lookup key.

    On a collision, prefer the exact key, then the original key that sorts first.
    """
    exact = lookup.withColumn("original", col("section"))
    rewritten = exact.withColumns(
        {
            "section": apply_rewrite_rules("section", rules, "section"),
            "mapping": lit("rewritten"),
        }
    )
    order_by = [col("mapping") != "exact", "original"]
    return keep_first(exact.unionByName(rewritten), ["section"], order_by).drop(
        "original"
    )
