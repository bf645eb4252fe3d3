"""DuckDB reference queries for the transcript jobs."""

from talkshelf.plans.shared_sql import (
    VALID_RECORDS,
    VIDEO_ID,
    is_media_url,
    is_page_url,
)

_STEP_CTES = f"""
by_id AS (
    SELECT *, min(record_id) OVER (PARTITION BY video_id) AS id_winner,
           regexp_replace(mp4_url, 'mp4', 'mp3') AS mp3_url,
           regexp_replace(mp4_url, 'mp4', 'vtt') AS vtt_url,
           CASE WHEN ({is_media_url("mp4_url", "mp4")} AND {is_media_url("mp3_url", "mp3")}
                      AND {is_media_url("vtt_url", "vtt")}) IS NOT TRUE THEN 'bad_url'
                WHEN transcript = '.' THEN 'placeholder'
                WHEN (length(vtt) > 5 AND length(transcript) > 5) IS NOT TRUE THEN 'too_short'
           END AS fault
    FROM transcript_input WHERE video_id IS NOT NULL
),
by_media AS (
    SELECT *, first(record_id) OVER (PARTITION BY mp4_url ORDER BY video_id) AS media_winner
    FROM by_id WHERE record_id = id_winner AND fault IS NULL
),
by_text AS (
    SELECT *, first(record_id) OVER (PARTITION BY transcript ORDER BY video_id) AS text_winner
    FROM by_media WHERE record_id = media_winner
),
survivors AS (
    SELECT *, (
        length(section) >= 3 AND length(preacher) >= 3 AND length(title) >= 3
        AND {is_page_url("video_url")}
        AND count(*) OVER (PARTITION BY video_url) = 1 AND count(*) OVER (PARTITION BY vtt) = 1
    ) IS TRUE AS is_valid
    FROM by_text WHERE record_id = text_winner
)"""

TRANSCRIPTS = f"""
WITH {_STEP_CTES}
SELECT video_id, section, preacher, title, video_url, mp4_url, mp3_url, vtt_url, vtt, transcript,
       sha256(transcript) AS transcript_hash
FROM survivors WHERE is_valid
"""

RECORD_OUTCOMES = f"""
WITH {_STEP_CTES}
SELECT record_id, r.video_id,
       CASE WHEN r.video_id IS NULL THEN 'no_id'
            WHEN record_id != i.id_winner THEN 'repeated_id'
            WHEN i.fault IS NOT NULL THEN i.fault
            WHEN record_id != m.media_winner THEN 'same_media'
            WHEN record_id != t.text_winner THEN 'same_text'
            WHEN is_valid THEN 'kept' ELSE 'quarantined' END AS outcome,
       nullif(coalesce(t.text_winner, m.media_winner, i.id_winner), record_id) AS lost_to
FROM transcript_input r
LEFT JOIN by_id i USING (record_id) LEFT JOIN by_media m USING (record_id)
LEFT JOIN by_text t USING (record_id) LEFT JOIN survivors USING (record_id)
"""

MERGED_TRANSCRIPTS = f"""
WITH latest AS (
    SELECT video_id, record_id, title, mp4_url, transcript,
           saved_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS in_batch
    FROM {VALID_RECORDS}
    QUALIFY row_number()
        OVER (PARTITION BY video_id, in_batch ORDER BY saved_at DESC, record_id DESC) = 1
),
decided AS (
    SELECT CASE WHEN b.record_id IS NULL THEN 'kept'
                WHEN t.record_id IS NULL THEN 'inserted'
                WHEN [t.title, t.mp4_url, t.transcript]
                     IS NOT DISTINCT FROM [b.title, b.mp4_url, b.transcript] THEN 'unchanged'
                ELSE 'updated' END AS action,
           if(action IN ('kept', 'unchanged'), t.record_id, b.record_id) AS stored_id,
           action != 'kept' AND t.transcript IS DISTINCT FROM b.transcript AS needs_chunking
    FROM (FROM latest WHERE NOT in_batch) t
    FULL JOIN (FROM latest WHERE in_batch) b USING (video_id)
)
SELECT video_id, record_id, title, mp4_url, transcript, action, needs_chunking
FROM decided JOIN latest ON record_id = stored_id
"""

UPDATED_LABELS = f"""
WITH newest AS (
    SELECT {VIDEO_ID} AS video_id, section, title FROM scraped_links
    QUALIFY row_number()
        OVER (PARTITION BY video_id ORDER BY scraped_at DESC, page_id DESC, link_pos DESC) = 1
)
SELECT record_id, video_id, coalesce(n.section, r.section) AS section,
       coalesce(n.title, r.title) AS title,
       coalesce(n.section, r.section) IS DISTINCT FROM r.section
       OR coalesce(n.title, r.title) IS DISTINCT FROM r.title AS changed
FROM transcript_input r LEFT JOIN newest n USING (video_id)
"""

DUPLICATE_TEXT_GROUPS = f"""
SELECT record_id, video_id, min(video_id) OVER same_text AS kept_video_id,
       count(DISTINCT video_id) OVER same_text AS videos, count(*) OVER same_text AS records,
       count(DISTINCT nullif(preacher, 'unknown')) OVER same_text AS preachers
FROM {VALID_RECORDS}
WINDOW same_text AS (PARTITION BY transcript)
QUALIFY videos > 1
"""

VIDEO_FAMILIES = f"""
WITH RECURSIVE traits AS (
    SELECT video_id, 'media' AS kind, mp4_url AS value
    FROM transcript_input WHERE video_id IS NOT NULL AND mp4_url != ''
    UNION SELECT video_id, 'text', transcript FROM {VALID_RECORDS}
),
spokes AS (SELECT video_id, min(video_id) OVER (PARTITION BY kind, value) AS hub FROM traits),
linked AS (SELECT video_id AS one, hub AS other FROM spokes UNION SELECT hub, video_id FROM spokes),
reach(video_id, origin) AS (
    SELECT video_id, video_id FROM transcript_input
    WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT one FROM linked WHERE other < one)
    UNION SELECT other, origin FROM reach JOIN linked ON one = video_id AND other > origin
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT video_id, min(origin) AS family_id FROM reach GROUP BY video_id)
"""
