"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from talkshelf.functions.urls import PAGE_PREFIX
from talkshelf.plans.shared_sql import (
    VALID_RECORDS,
    VIDEO_ID,
    with_caption_text,
    is_webvtt,
    strip_whitespace,
    explode_word_windows,
)

VIDEO_QUEUE = f"""
SELECT video_id, '{PAGE_PREFIX}' || video_id AS video_url, count(*) AS links,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM (SELECT DISTINCT *, {VIDEO_ID} AS video_id FROM scraped_links)
ANTI JOIN known_ids USING (video_id)
WHERE video_id IS NOT NULL AND section IS NOT NULL
  AND section NOT IN (SELECT pattern FROM label_rules WHERE kind = 'deny')
GROUP BY video_id
"""

CHUNKS_OF_NEW_TEXTS = f"""
WITH firsts AS (
    SELECT record_id, video_id, transcript FROM {VALID_RECORDS}
    QUALIFY record_id = min(record_id) OVER (PARTITION BY transcript)
)
SELECT record_id, chunk_number, video_id, chunks_count, token_count, chunk
FROM {explode_word_windows("firsts", "transcript")}
"""

CURRENT_TRANSCRIPTS = f"""
WITH downloads AS (FROM responses WHERE ends_with(url, 'vtt') AND status = 200)
SELECT url AS vtt_url, fetch_id, fetched_at, converted AS transcript
FROM {with_caption_text("downloads", "body")} WHERE converted IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

MINUTE_PASSAGES = f"""
WITH ordered AS (
    SELECT *, text IS DISTINCT FROM
              lag(text) OVER (PARTITION BY video_id, minute_start ORDER BY cue_pos) AS is_new
    FROM (
        SELECT DISTINCT *, date_trunc('minute', sent_at) AS minute_start
        FROM caption_cues WHERE text IS NOT NULL
    )
)
SELECT video_id, minute_start,
       {strip_whitespace("string_agg(text, ' ' ORDER BY cue_pos) FILTER (is_new)")} AS passage,
       count(*) AS cues, min(cue_pos) AS first_cue, max(cue_pos) AS last_cue
FROM ordered GROUP BY video_id, minute_start
"""

FETCH_HEALTH = f"""
SELECT lower(regexp_extract(url, '^(?:https?://)?([^/:?#]*)', 1)) AS host,
       make_timestamp(epoch_us(fetched_at))::DATE AS day,
       count(*) AS fetches, count(*) FILTER (status = 200) AS ok,
       count(*) FILTER (status BETWEEN 300 AND 399) AS redirects,
       count(*) FILTER (status >= 400) AS http_errors,
       count(*) FILTER (status IS NULL) AS no_answer,
       count(*) FILTER (status = 200 AND ends_with(url, 'vtt') AND NOT {is_webvtt("body")})
       AS false_captions
FROM (SELECT DISTINCT * FROM responses)
GROUP BY ALL
"""
