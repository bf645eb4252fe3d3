"""Propose alias and lookup entries for links that the current settings leave without a speaker.

Both kinds of proposal have an ``entry``, the ``preacher`` to map it to, a ``reason``, the number of
affected ``videos`` and an ``example`` title. ``links`` must have rewritten labels, a
``video_id``, and the lookup's value as ``mapped_to``.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    substring_index,
    try_element_at,
    when,
)

from talkshelf.functions.expressions import array_literal, first_matching_condition
from talkshelf.functions.labels import (
    EVALUATE,
    UNKNOWN,
    SpeakerAlias,
    nearest_label,
    resolve_alias,
)

# A name that matches no alias is proposed as a new speaker once this many videos mention it.
MIN_VIDEOS_FOR_NEW_SPEAKER = 2

# A section fuzzy-matches a lookup key if it has at most one edit per this many characters.
CHARS_PER_EDIT = 5

# Propose title matching for a section once this fraction of its titles mentions a known speaker.
MIN_SPEAKER_MENTION_RATIO = 0.25


def propose_aliases(links: DataFrame, aliases: Sequence[SpeakerAlias]) -> DataFrame:
    """Propose aliases from unmatched titles: known surnames, or any name after an honorific.

    The first and last words of the canonical names serve as honorifics and surnames.
    """
    name_parts = {alias.canonical: alias.canonical.split() for alias in aliases}
    name_parts = {name: parts for name, parts in name_parts.items() if len(parts) > 1}
    surname_counts = Counter(parts[-1] for parts in name_parts.values())
    by_surname = {
        parts[-1]: name
        for name, parts in name_parts.items()
        if surname_counts[parts[-1]] == 1
    }
    patterns = sorted(
        {re.escape(parts[0]) + r" \p{L}+" for parts in name_parts.values()}
    )
    patterns += sorted(map(re.escape, by_surname))
    mentions = regexp_extract_all(
        "title", lit(rf"(?U)\b(?:{'|'.join(patterns) or '(?!)'})\b"), 0
    )

    is_unattributed = (col("mapped_to") == EVALUATE) & resolve_alias(
        "title", aliases
    ).isNull()
    known_speaker = _map_lookup(substring_index("entry", " ", -1), by_surname)
    return (
        links.filter(is_unattributed)
        .withColumn("entry", explode(mentions))
        .groupBy("entry")
        .agg(*_evidence_aggregates())
        .withColumn("known", known_speaker)
        .filter(isnotnull("known") | (col("videos") >= MIN_VIDEOS_FOR_NEW_SPEAKER))
        .selectExpr(
            "entry",
            "coalesce(known, entry) AS preacher",
            "if(known IS NULL, 'new_speaker', 'known_surname') AS reason",
            "videos",
            "example",
        )
    )


def propose_lookup_entries(
    links: DataFrame, lookup: Mapping[str, str], aliases: Sequence[SpeakerAlias]
) -> DataFrame:
    """Propose an entry for each section missing from ``lookup``, which should have rewritten keys.

    A section takes the value of a similar key, such as last year's edition of an event. Otherwise
    it falls back to the speaker in its name, then to ``evaluate`` if its titles mention speakers,
    and finally to ``unknown``, which prevents its videos from being dropped.
    """
    mentions_speaker = resolve_alias("title", aliases).isNotNull().cast("int")
    sections = (
        links.filter("mapped_to IS NULL AND section != ''")
        .groupBy(col("section").alias("entry"))
        .agg(*_evidence_aggregates(), avg(mentions_speaker).alias("naming"))
        .withColumns(
            {
                "nearest": nearest_label("entry", lookup),
                "named": resolve_alias("entry", aliases),
            }
        )
    )
    # A transposition costs two edits but is a single typo, so halve the distance for anagrams.
    typo_count = expr(
        """if(sort_array(split(entry, '')) = sort_array(split(nearest.label, '')),
              nearest.edits / 2, nearest.edits)"""
    )
    reason = first_matching_condition(
        {
            "similar_key": typo_count * CHARS_PER_EDIT <= length("entry"),
            "names_speaker": isnotnull("named"),
            "titles_name_speakers": col("naming") >= MIN_SPEAKER_MENTION_RATIO,
            "no_evidence": lit(True),
        }
    )
    preacher = (
        when(col("reason") == "similar_key", _map_lookup(col("nearest.label"), lookup))
        .when(col("reason") == "names_speaker", col("named"))
        .when(col("reason") == "titles_name_speakers", EVALUATE)
        .otherwise(UNKNOWN)
    )
    return sections.withColumn("reason", reason).select(
        "entry", preacher.alias("preacher"), "reason", "videos", "example"
    )


def _evidence_aggregates() -> list[Column]:
    return [count_distinct("video_id").alias("videos"), F.min("title").alias("example")]


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    keys, values = (
        array_literal(items, "string") for items in (mapping, mapping.values())
    )
    return try_element_at(map_from_arrays(keys, values), key)
