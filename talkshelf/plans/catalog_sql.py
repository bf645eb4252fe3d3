"""DuckDB reference queries for the catalog jobs."""

from talkshelf.functions.urls import PAGE_PREFIX
from talkshelf.plans.shared_sql import LABEL_CTES, match_first_alias

_VIDEO_CTES = f"""{LABEL_CTES},
first_listings AS (
    SELECT * FROM clean_links WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY page_id, link_pos) = 1
),
repaired AS (
    SELECT clean AS section, arg_min(preacher, raw) AS preacher
    FROM section_lookup JOIN rewritten ON kind = 'section' AND raw = section
    GROUP BY clean
),
mapped AS (
    SELECT f.*, coalesce(e.preacher, r.preacher, 'unknown') AS value,
           CASE WHEN e.preacher IS NOT NULL THEN 'exact'
                WHEN r.preacher IS NOT NULL THEN 'rewritten' ELSE 'default' END AS mapping,
           {match_first_alias("f.title")} AS named
    FROM first_listings f
    LEFT JOIN section_lookup e ON e.section = f.section
    LEFT JOIN repaired r ON r.section = f.section
    ANTI JOIN known_ids k ON k.video_id = f.video_id
),
videos AS (
    SELECT *, least(length(section), length(preacher), length(title)) >= 3 AS is_valid
    FROM (
        SELECT video_id, section,
               if(value = 'evaluate', coalesce(named, 'unknown'), value) AS preacher,
               if(value = 'evaluate', coalesce(named || ' ' || section, title), title) AS title,
               '{PAGE_PREFIX}' || video_id AS video_url, mapping
        FROM mapped
    )
)"""

CATALOG = f"""
WITH RECURSIVE {_VIDEO_CTES}
SELECT * EXCLUDE (mapping, is_valid) FROM videos WHERE is_valid AND mapping = 'exact'
"""

CATALOG_WITH_UNMAPPED = f"""
WITH RECURSIVE {_VIDEO_CTES}
SELECT * EXCLUDE (is_valid) FROM videos WHERE is_valid
"""

LINK_OUTCOMES = f"""
WITH RECURSIVE {_VIDEO_CTES}
SELECT l.page_id, l.link_pos, l.video_id,
       CASE WHEN l.section IS NULL THEN 'no_section'
            WHEN l.section IN (FROM denied) THEN 'denied'
            WHEN l.video_id IS NULL THEN 'no_id'
            WHEN f.video_id IS NULL THEN 'repeated'
            WHEN v.video_id IS NULL THEN 'known'
            WHEN mapping != 'exact' THEN 'unmapped'
            WHEN NOT is_valid THEN 'quarantined' ELSE 'kept' END AS outcome
FROM links l
LEFT JOIN first_listings f ON f.page_id = l.page_id AND f.link_pos = l.link_pos
LEFT JOIN videos v ON v.video_id = l.video_id
"""

# DuckDB's levenshtein counts bytes, so map each pair's non-ASCII characters to single bytes first.
UNMAPPED_SECTIONS = rf"""
WITH RECURSIVE {LABEL_CTES},
unmapped AS (
    SELECT section, count(*) AS links, count(DISTINCT video_id) AS videos,
           min(scraped_at) AS first_seen
    FROM clean_links ANTI JOIN section_lookup USING (section)
    GROUP BY section
),
compared AS (
    SELECT u.*, k.section AS nearest_key,
           coalesce(array_to_string(
               list_distinct(regexp_extract_all(u.section || k.section, '[^\x00-\x7f]')), ''
           ), '') AS wide,
           array_to_string(range(1, 32).list_transform(lambda code: chr(code::INT)), '') AS narrow
    FROM unmapped u, section_lookup k
)
SELECT * EXCLUDE (wide, narrow),
       levenshtein(translate(section, wide, narrow), translate(nearest_key, wide, narrow)) AS edits
FROM compared
QUALIFY row_number() OVER (PARTITION BY section ORDER BY edits, nearest_key) = 1
"""

RULE_HITS = f"""
WITH RECURSIVE {LABEL_CTES},
hits AS (
    SELECT priority, section AS value
    FROM links JOIN label_rules ON kind = 'deny' AND pattern = section
    UNION ALL
    SELECT priority, found
    FROM (
        SELECT unnest(['section', 'title']) AS kind, unnest([section, title]) AS raw
        FROM links WHERE section IS NOT NULL AND section NOT IN (FROM denied)
    )
    JOIN rewriting USING (kind, raw) JOIN steps USING (kind, step)
    WHERE found != clean
)
SELECT priority, kind, count(value) AS links, count(DISTINCT value) AS distinct_values,
       min(value) AS example
FROM label_rules LEFT JOIN hits USING (priority)
GROUP BY ALL
"""

AMBIGUOUS_TITLES = f"""
WITH RECURSIVE {LABEL_CTES},
titles AS (
    SELECT clean AS title, count(*) AS links
    FROM links JOIN rewritten ON kind = 'title' AND raw = title
    GROUP BY clean
),
named AS (
    SELECT title, links, canonical, min(priority) AS priority
    FROM titles JOIN speaker_aliases ON contains(title, alias)
    GROUP BY ALL
)
SELECT title, arg_min(canonical, priority) AS preacher,
       list(canonical ORDER BY priority) AS candidates, links
FROM named GROUP BY title, links HAVING count(*) > 1
"""

LISTING_CONFLICTS = f"""
WITH RECURSIVE {LABEL_CTES}
SELECT video_id, count(*) AS links, count(DISTINCT section) AS sections,
       first(section ORDER BY page_id, link_pos) AS first_section,
       coalesce(list(DISTINCT preacher ORDER BY preacher)
                FILTER (preacher NOT IN ('evaluate', 'unknown')), []) AS speakers,
       first(preacher IS NULL ORDER BY page_id, link_pos) AND count(preacher) > 0 AS displaced
FROM clean_links LEFT JOIN section_lookup USING (section)
WHERE video_id IS NOT NULL
GROUP BY video_id HAVING sections > 1
"""
