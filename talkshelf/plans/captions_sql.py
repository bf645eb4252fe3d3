"""DuckDB reference queries for the caption jobs."""

from talkshelf.plans.shared_sql import (
    ASCII_SPACE,
    LATEST_RESPONSES,
    CUE_TIMING_PATTERN,
    with_caption_text,
    parse_cues,
    is_webvtt,
    strip_whitespace,
    split_words,
)

_ORDERED_CUES = """
ordered AS (
    SELECT *, lag(text) OVER (PARTITION BY video_id ORDER BY cue_pos) AS previous,
           text IS DISTINCT FROM previous AS is_new
    FROM (SELECT DISTINCT * FROM caption_cues WHERE text IS NOT NULL)
)"""

CAPTION_TRANSCRIPTS = f"""
SELECT url AS vtt_url, fetch_id, converted AS transcript
FROM {with_caption_text(LATEST_RESPONSES, "body")}
WHERE ends_with(url, 'vtt')
"""

TIMED_CUES = f"""
WITH files AS (
    SELECT fetch_id, {parse_cues("body")} AS found
    FROM (SELECT DISTINCT fetch_id, body FROM responses WHERE {is_webvtt("body")})
),
stamped AS (
    SELECT *, regexp_extract(cue.timing, '{CUE_TIMING_PATTERN}', ['opens', 'closes']) AS stamps,
           list_value(stamps['opens'], stamps['closes'])
           .list_transform(lambda stamp: regexp_split_to_array('0:' || stamp, '[:.]')::BIGINT[])
           .list_transform(lambda p: ((p[-4] * 60 + p[-3]) * 60 + p[-2]) * 1000 + p[-1]) AS times
    FROM (
        SELECT fetch_id, generate_subscripts(found, 1) AS cue_pos, unnest(found) AS cue FROM files
    )
)
SELECT fetch_id, cue_pos, times[1] AS start_ms, times[2] AS end_ms, cue.text AS text FROM stamped
"""

CAPTION_REVISIONS = f"""
WITH downloads AS (SELECT DISTINCT * FROM responses WHERE ends_with(url, 'vtt')),
marked AS (
    SELECT *, converted IS DISTINCT FROM
              lag(converted) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS is_new
    FROM {with_caption_text("downloads", "body")} WHERE converted IS NOT NULL
),
versions AS (
    SELECT url AS vtt_url, version, min(fetched_at) AS valid_from, count(*) AS fetches,
           min(length(converted)) AS characters
    FROM (
        SELECT *, count(*) FILTER (is_new)
                  OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS version
        FROM marked
    )
    GROUP BY ALL
)
SELECT vtt_url, version, valid_from,
       lead(valid_from) OVER (PARTITION BY vtt_url ORDER BY version) AS valid_to,
       fetches, characters
FROM versions
"""

STALE_TRANSCRIPTS = f"""
SELECT record_id, video_id,
       CASE WHEN converted IS NULL THEN 'unreadable'
            WHEN transcript IS NULL THEN 'missing'
            WHEN regexp_replace(converted, '{ASCII_SPACE}', '', 'g')
                 = regexp_replace(transcript, '{ASCII_SPACE}', '', 'g') THEN 'spacing'
            ELSE 'text' END AS difference,
       converted AS fresh_transcript
FROM {with_caption_text("transcript_input", "vtt")}
WHERE converted IS DISTINCT FROM transcript
"""

CUE_RUNS = f"""
WITH {_ORDERED_CUES}
SELECT video_id, min(cue_pos) AS cue_pos, text, count(*) AS cues, min(start_ms) AS start_ms,
       max(end_ms) AS end_ms
FROM (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY video_id ORDER BY cue_pos) AS run
    FROM ordered
)
GROUP BY video_id, run, text
"""

BROADCAST_TRANSCRIPTS = f"""
WITH {_ORDERED_CUES}
SELECT video_id,
       {strip_whitespace("string_agg(text, ' ' ORDER BY cue_pos) FILTER (is_new)")} AS transcript,
       count(*) AS cues, count(*) FILTER (is_new) AS kept_cues
FROM ordered GROUP BY video_id
"""

UNROLLED_CUES = f"""
WITH {_ORDERED_CUES},
measured AS (
    SELECT video_id, cue_pos, string_split(text, chr(10)) AS lines,
           string_split(previous, chr(10)) AS earlier,
           coalesce(list_max(
               generate_series(1, least(len(lines), len(earlier)))
               .list_filter(lambda k: lines[:k] = earlier[-k:])
           ), 0) AS carried
    FROM ordered
)
SELECT video_id, cue_pos, carried, array_to_string(lines[carried + 1:], chr(10)) AS new_text
FROM measured WHERE len(lines) > carried
"""

TIMED_CHUNKS = f"""
WITH {_ORDERED_CUES},
spoken AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY cue_pos, place) AS number
    FROM (
        SELECT video_id, cue_pos, start_ms, end_ms, unnest({split_words("text")}) AS word,
               generate_subscripts({split_words("text")}, 1) AS place
        FROM ordered WHERE is_new
    )
),
starts AS (
    SELECT video_id, unnest(generate_series(1, greatest(count(*) - 30, 1), 226)) AS start
    FROM spoken GROUP BY video_id
)
SELECT video_id, (start - 1) // 226 + 1 AS chunk_number, count(*) AS token_count,
       string_agg(word, ' ' ORDER BY number) AS chunk, min(cue_pos) AS first_cue,
       max(cue_pos) AS last_cue, min(start_ms) AS start_ms, max(end_ms) AS end_ms
FROM starts JOIN spoken USING (video_id)
WHERE number BETWEEN start AND start + 255
GROUP BY video_id, start
"""
