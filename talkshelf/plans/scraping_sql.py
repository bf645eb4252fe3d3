"""DuckDB reference queries for the response log jobs. Jobs that parse HTML are not covered."""

from talkshelf.functions.urls import PAGE_PREFIX
from talkshelf.plans.shared_sql import LATEST_RESPONSES, VIDEO_ID

VIDEO_PAGES = f"""
WITH videos AS (
    SELECT DISTINCT video_id, '{PAGE_PREFIX}' || video_id AS video_url
    FROM (SELECT {VIDEO_ID} AS video_id FROM scraped_links)
    WHERE video_id IS NOT NULL
)
SELECT video_id, video_url, fetch_id, status, body, error,
       (SELECT count(DISTINCT r.fetch_id) FROM responses r WHERE r.url = video_url) AS attempts
FROM videos LEFT JOIN {LATEST_RESPONSES} ON url = video_url
"""

RESOLVED_REDIRECTS = f"""
WITH RECURSIVE latest AS {LATEST_RESPONSES},
moved AS (
    SELECT url, location FROM latest
    WHERE status IN (301, 302, 303, 307, 308) AND location IS NOT NULL
),
walk(url, reached, hops) AS (
    SELECT url, location, 1::BIGINT FROM moved
    UNION ALL
    SELECT w.url, m.location, hops + 1 FROM walk w JOIN moved m ON m.url = reached WHERE hops < 30
),
ended AS (SELECT * FROM walk WHERE reached NOT IN (SELECT url FROM moved))
SELECT m.url,
       CASE WHEN hops IS NULL THEN 'too_many'
            WHEN l.url IS NULL THEN 'unfetched' ELSE 'resolved' END AS outcome,
       reached AS final_url, hops, fetch_id AS final_fetch_id, status AS final_status
FROM moved m LEFT JOIN ended e ON e.url = m.url LEFT JOIN latest l ON l.url = reached
"""
