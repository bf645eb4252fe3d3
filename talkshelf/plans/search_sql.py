"""Brute-force DuckDB reference queries for the exact vector search jobs."""

_IS_VALID_EMBEDDING = (
    "len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64"
)

_PAIRS_CTE = f"""
pairs AS (
    SELECT request_id, c.* EXCLUDE (embedding),
           pow(list_distance(r.embedding::DOUBLE[], c.embedding::DOUBLE[]), 2) AS distance,
           (r.preacher IS NULL OR r.preacher = c.preacher)
           AND (r.section IS NULL OR r.section = c.section)
           AND (phrase IS NULL OR contains(chunk, phrase)) AS qualifies
    FROM (FROM search_requests WHERE {_IS_VALID_EMBEDDING}) r, (FROM stored_chunks WHERE {_IS_VALID_EMBEDDING}) c
)"""

_RANK = (
    "row_number() OVER (PARTITION BY request_id ORDER BY distance, chunk_id) AS rank"
)

NEAREST_CHUNKS = f"""
WITH {_PAIRS_CTE}
SELECT request_id, {_RANK}, chunk_id, distance, video_id, preacher, title, chunk
FROM pairs QUALIFY rank <= 10
"""

NEAREST_FILTERED_CHUNKS = f"""
WITH {_PAIRS_CTE}
SELECT request_id, {_RANK}, chunk_id, distance, count(*) OVER (PARTITION BY request_id) AS matches
FROM pairs WHERE qualifies QUALIFY rank <= 10
"""

NEAREST_VIDEOS = f"""
WITH {_PAIRS_CTE},
best AS (
    FROM pairs WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, video_id ORDER BY distance, chunk_id) = 1
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, video_id) AS rank,
       video_id, chunk_id, distance, title, video_url
FROM best QUALIFY rank <= 10
"""

PASSAGES = f"""
WITH {_PAIRS_CTE},
hits AS (
    SELECT request_id, {_RANK}, chunk_id, video_id, chunk_number FROM pairs QUALIFY rank <= 10
),
context AS (
    SELECT request_id, c.chunk_id, c.video_id, c.chunk_number, chunk,
           min(rank) FILTER (c.chunk_id = h.chunk_id) AS rank
    FROM hits h
    JOIN stored_chunks c ON c.video_id = h.video_id AND abs(c.chunk_number - h.chunk_number) <= 1
    GROUP BY ALL
)
SELECT request_id, chunk_id, video_id, chunk_number, rank IS NOT NULL AS is_hit,
       min(rank) OVER (PARTITION BY request_id, video_id, stretch) AS passage_rank, chunk
FROM (
    SELECT *, chunk_number - dense_rank()
              OVER (PARTITION BY request_id, video_id ORDER BY chunk_number) AS stretch
    FROM context
)
"""
