"""Jobs that build the catalog of new videos and audit its rules, lookup and aliases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    inline,
    min_by,
    sort_array,
    struct,
    when,
)

from talkshelf.functions.expressions import prevent_filter_pushdown
from talkshelf.functions.labels import (
    LabelRule,
    is_speaker,
    find_speakers,
    nearest_label,
    apply_rewrite_rules,
    rewrite_labels,
    trace_rewrite_rules,
)
from talkshelf.operators.catalog import (
    LINK_ORDER,
    filter_allowed_links,
    deduplicate_links,
    classify_links,
)
from talkshelf.operators.contracts import catalog_contract
from talkshelf.operators.joins import lookup_join
from talkshelf.operators.pages import extract_links
from talkshelf.operators.suggestions import propose_aliases, propose_lookup_entries
from talkshelf.sources.folders import checkpoint, new_unique_path
from talkshelf.sources.page_files import read_documents
from talkshelf.sources.settings import (
    MAX_SETTINGS_ROWS,
    load_aliases,
    load_rules,
    load_settings,
    unpivot_lookup,
    page_prefix,
)
from talkshelf.sources.tables import collect_bounded, load_table, write_stage


def build_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the catalog of new videos from scraped links, with normalized labels and a speaker.

    Videos whose labels violate the catalog contract are written to ``catalog_quarantine`` with
    their violations. Videos whose section is missing from the lookup are dropped.
    """
    return _save_catalog(
        load_table(spark, data_dir, "scraped_links"), data_dir, output_dir
    )


def catalog_from_saved_files(
    spark: SparkSession, data_dir: str, pages_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the catalog from a directory tree of saved archive pages, regardless of file name.

    Listings are ordered by file path. ``file`` and ``link_pos`` give the position of each
    video's first listing.
    """
    pages = read_documents(spark, pages_dir).withColumnRenamed("file", "page_id")
    position_columns = ["page_id AS file", "link_pos"]
    return _save_catalog(extract_links(pages), data_dir, output_dir, position_columns)


def catalog_with_unmapped(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the catalog, including videos whose section is missing from the lookup.

    ``mapping`` records how the section matched: ``exact`` for a lookup key, ``rewritten`` for a
    rewritten key, or ``default`` for no match, in which case the speaker is unknown.
    """
    links = load_table(spark, data_dir, "scraped_links")
    return _save_catalog(links, data_dir, output_dir, ["mapping"], keep_unmapped=True)


def catalog_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which step, if any, excluded each scraped link from the catalog."""
    links = checkpoint(load_table(spark, data_dir, "scraped_links").distinct())
    known_ids = load_table(spark, data_dir, "known_ids")
    classified = classify_links(links, load_settings(spark, data_dir), known_ids)
    return classified.outcomes(of_kept=col("verdict")).select(
        *LINK_ORDER, "video_id", "outcome"
    )


def unmapped_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sections missing from the lookup, with their video counts and the nearest key."""
    lookup = load_table(spark, data_dir, "section_lookup")
    keys = collect_bounded(lookup, MAX_SETTINGS_ROWS, "lookup keys")[
        "section"
    ].to_pylist()
    rules = load_rules(spark, data_dir)
    return (
        _clean_links(
            load_table(spark, data_dir, "scraped_links"),
            rules,
            "video_id",
            "scraped_at",
        )
        .groupBy("section")
        .agg(
            count("*").alias("links"),
            count_distinct("video_id").alias("videos"),
            F.min("scraped_at").alias("first_seen"),
        )
        .withColumn("nearest", prevent_filter_pushdown(nearest_label("section", keys)))
        .filter("nearest.edits IS DISTINCT FROM 0")
        .selectExpr(
            "* EXCEPT (nearest)",
            "nearest.label AS nearest_key",
            "bigint(nearest.edits) AS edits",
        )
    )


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links that each rule denies or rewrites, to find unused and overly broad rules."""
    rules = load_rules(spark, data_dir)
    rule_table = load_table(spark, data_dir, "label_rules")
    links = deduplicate_links(
        load_table(spark, data_dir, "scraped_links"), "section", "title"
    )

    def count_by_value(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(col(column).alias("value")).agg(count("*").alias("links"))

    deny_rules = rule_table.filter("kind = 'deny'").selectExpr(
        "pattern AS value", "priority"
    )
    hits = count_by_value(links, "section").join(deny_rules, "value")
    for kind in ("section", "title"):
        value_counts = count_by_value(filter_allowed_links(links, rules), kind)
        rewrites = value_counts.select(
            "links", inline(trace_rewrite_rules("value", rules, kind))
        )
        rewrite_hits = rewrites.groupBy("priority", "value").agg(
            F.sum("links").alias("links")
        )
        hits = hits.unionByName(rewrite_hits)
    totals = hits.groupBy("priority").agg(
        F.sum("links").alias("links"),
        count("*").alias("distinct_values"),
        F.min("value").alias("example"),
    )
    rule_counts = rule_table.select("priority", "kind").join(totals, "priority", "left")
    return rule_counts.fillna({"links": 0, "distinct_values": 0})


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that match multiple speakers and are resolved only by alias priority."""
    title = apply_rewrite_rules("title", load_rules(spark, data_dir), "title")
    candidates = find_speakers("title", load_aliases(spark, data_dir))
    return (
        deduplicate_links(load_table(spark, data_dir, "scraped_links"), "title")
        .groupBy(title.alias("title"))
        .agg(count("*").alias("links"))
        .withColumn("candidates", prevent_filter_pushdown(candidates))
        .filter("size(candidates) > 1")
        .selectExpr("title", "candidates[0] AS preacher", "candidates", "links")
    )


def listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos listed under multiple sections, and the speakers those sections map to.

    ``displaced`` marks videos dropped for an unmapped first listing although a later one is mapped.
    """
    links = load_table(spark, data_dir, "scraped_links")
    listings = (
        _clean_links(links, load_rules(spark, data_dir), "video_id")
        .filter("video_id IS NOT NULL")
        .groupBy("video_id", "section")
        .agg(count("*").alias("links"), F.min(struct(*LINK_ORDER)).alias("place"))
    )
    lookup = load_table(spark, data_dir, "section_lookup")
    speaker = when(is_speaker("preacher"), col("preacher"))
    return (
        lookup_join(listings, lookup, ["section"], ["video_id"], "left")
        .groupBy("video_id")
        .agg(
            F.sum("links").alias("links"),
            count("*").alias("sections"),
            min_by("section", "place").alias("first_section"),
            sort_array(collect_set(speaker)).alias("speakers"),
            expr(
                "min_by(preacher IS NULL, place) AND count(preacher) > 0 AS displaced"
            ),
        )
        .filter("sections > 1")
    )


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases and lookup entries that would attribute unknown-speaker or unmapped videos.

    ``kind`` identifies the target table of each ``entry``. The settings are not modified.
    """
    settings = load_settings(spark, data_dir)
    rewritten_keys = settings.lookup.withColumn(
        "section", apply_rewrite_rules("section", settings.rules, "section")
    )
    keys = collect_bounded(rewritten_keys, MAX_SETTINGS_ROWS, "lookup keys").sort_by(
        "preacher"
    )
    lookup = dict(zip(keys["section"].to_pylist(), keys["preacher"].to_pylist()))
    links = filter_allowed_links(
        load_table(spark, data_dir, "scraped_links"), settings.rules
    )
    links = (
        deduplicate_links(links, "section", "title", "video_id")
        .filter("video_id IS NOT NULL")
        .withColumns(rewrite_labels(settings.rules))
    )
    mapping = settings.lookup.withColumnRenamed("preacher", "mapped_to")
    links = checkpoint(lookup_join(links, mapping, ["section"], LINK_ORDER, "left"))
    aliases = propose_aliases(links, settings.aliases).selectExpr(
        "'alias' AS kind", "*"
    )
    entries = propose_lookup_entries(links, lookup, settings.aliases)
    return aliases.unionByName(entries.selectExpr("'lookup' AS kind", "*"))


def check_lookup(
    spark: SparkSession, data_dir: str, lookup_file: str | None = None
) -> DataFrame:
    """Count the links that match each lookup key, and flag keys the rules make unreachable.

    Pass ``lookup_file`` to check another lookup, given as a JSON object of section to speaker.
    """
    if lookup_file is None:
        lookup = load_table(spark, data_dir, "section_lookup")
    else:
        lookup = unpivot_lookup(
            spark.read.json(lookup_file, multiLine=True, mode="FAILFAST")
        )
    links = load_table(spark, data_dir, "scraped_links")
    return count_lookup_hits(lookup, links, load_rules(spark, data_dir))


def count_lookup_hits(
    lookup: DataFrame, links: DataFrame, rules: Sequence[LabelRule]
) -> DataFrame:
    """Return each lookup key with the number of links that match it.

    Links are joined after rewriting, so a key that the rules change (not ``stable``) is unreachable.
    """
    link_counts = (
        deduplicate_links(filter_allowed_links(links, rules), "section")
        .groupBy("section")
        .count()
        .groupBy(apply_rewrite_rules("section", rules, "section").alias("section"))
        .agg(F.sum("count").alias("links"))
    )
    return (
        lookup.withColumn("rewritten", apply_rewrite_rules("section", rules, "section"))
        .withColumn("stable", col("rewritten") == col("section"))
        .join(link_counts, "section", "left")
        .fillna({"links": 0})
    )


def _save_catalog(
    links: DataFrame,
    data_dir: str,
    output_dir: str | None,
    also: Sequence[str] = (),
    *,
    keep_unmapped: bool = False,
) -> DataFrame:
    spark = links.sparkSession
    output_dir = output_dir or new_unique_path(spark)
    classified = classify_links(
        links,
        load_settings(spark, data_dir),
        load_table(spark, data_dir, "known_ids"),
        keep_unmapped=keep_unmapped,
    )
    listings = checkpoint(classified.kept)
    contract = catalog_contract(page_prefix(spark))
    valid = listings.filter("verdict = 'kept'").selectExpr(*contract.columns, *also)
    catalog = write_stage(
        valid, output_dir, "catalog", lambda df: contract.enforce(contract.project(df))
    )
    quarantined = listings.filter("verdict = 'quarantined'").drop("verdict")
    write_stage(quarantined, output_dir, "catalog_quarantine")
    return catalog


def _clean_links(
    links: DataFrame, rules: Sequence[LabelRule], *columns: str
) -> DataFrame:
    """Drop denied links, deduplicate the rest and rewrite their sections."""
    deduplicated = deduplicate_links(
        filter_allowed_links(links, rules), "section", *columns
    )
    return deduplicated.withColumn(
        "section",
        prevent_filter_pushdown(apply_rewrite_rules("section", rules, "section")),
    )
