"""DuckDB reference queries for the validation jobs."""

from talkshelf.plans.shared_sql import VIDEO_ID, is_media_url, is_page_url


def _violation_count_sql(column: str, rule: str, violation_predicate: str) -> str:
    return f"""SELECT '{column}' AS column_name, '{rule}' AS rule, count(*) AS violations
               FROM (SELECT {violation_predicate} AS broken FROM checked) WHERE broken"""


def _violation_report_sql(
    not_null: str, unique: str, min_length: dict[str, int], pattern: dict[str, str]
) -> str:
    duplicate_template = "{0} IS NOT NULL AND count(*) OVER (PARTITION BY {0}) > 1"
    count_queries = [
        *(
            _violation_count_sql(name, "not_null", f"{name} IS NULL")
            for name in not_null.split()
        ),
        *(
            _violation_count_sql(name, "unique", duplicate_template.format(name))
            for name in unique.split()
        ),
        *(
            _violation_count_sql(name, "min_length", f"length({name}) < {n}")
            for name, n in min_length.items()
        ),
        *(
            _violation_count_sql(name, "pattern", f"NOT {predicate}")
            for name, predicate in pattern.items()
        ),
    ]
    return "\nUNION ALL ".join(count_queries)


_LINK_REPORT = _violation_report_sql(
    not_null="video_id section title video_url",
    unique="video_id video_url",
    min_length={"section": 3, "title": 3},
    pattern={"video_url": is_page_url("video_url")},
)

_RECORD_REPORT = _violation_report_sql(
    not_null="video_id section preacher title video_url mp4_url mp3_url vtt_url vtt transcript "
    "transcript_hash",
    unique="video_id video_url mp4_url mp3_url vtt_url vtt transcript_hash",
    min_length={"section": 3, "preacher": 3, "title": 3, "vtt": 5, "transcript": 5},
    pattern={
        "video_url": is_page_url("video_url"),
        **{
            f"{ext}_url": is_media_url(f"{ext}_url", ext)
            for ext in ("mp4", "mp3", "vtt")
        },
    },
)

_CHUNK_REPORT = _violation_report_sql(
    not_null="chunk_id video_id section preacher title video_url mp4_url chunk_number "
    "chunks_count token_count chunk",
    unique="chunk_id chunk",
    min_length={"section": 3, "preacher": 3, "title": 3, "chunk": 5},
    pattern={"mp4_url": is_media_url("mp4_url", "mp4")},
)

LINK_VIOLATIONS = f"""
WITH checked AS (SELECT *, {VIDEO_ID} AS video_id FROM scraped_links)
SELECT *, max(violations) OVER () = 0 AS accepted FROM ({_LINK_REPORT})
"""

RECORD_VIOLATIONS = f"""
WITH checked AS (
    SELECT *, regexp_replace(mp4_url, 'mp4', 'mp3') AS mp3_url,
           regexp_replace(mp4_url, 'mp4', 'vtt') AS vtt_url, transcript AS transcript_hash
    FROM transcript_input
)
{_RECORD_REPORT}
"""

CHUNK_VIOLATIONS = f"""
WITH checked AS (FROM stored_chunks)
{_CHUNK_REPORT}
UNION ALL {_violation_count_sql("chunk_id", "derived", "chunk_id != video_id || '_' || chunk_number")}
"""
