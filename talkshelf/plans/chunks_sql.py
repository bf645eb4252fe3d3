"""DuckDB reference queries for the word-based chunking jobs. The subword jobs have none."""

from talkshelf.plans.shared_sql import ASCII_SPACE, explode_word_windows

DOCUMENT_CHUNKS = f"""
WITH distinct_texts AS (
    SELECT min(doc_id) AS doc_id, text FROM documents WHERE length(text) > 5 GROUP BY text
)
SELECT doc_id, chunk_number, doc_id || '_' || chunk_number AS chunk_id, chunks_count, token_count,
       chunk
FROM {explode_word_windows("distinct_texts", "text")}
"""

BOUNDARY_CHUNKS = rf"""
WITH RECURSIVE texts AS (
    SELECT record_id, video_id,
           regexp_extract_all(transcript, '[^\t-\r ]+{ASCII_SPACE}*') AS spaced,
           list_transform(spaced, lambda word: CASE
               WHEN contains(word, chr(10)) THEN 3
               WHEN regexp_matches(word, '[.?!]{ASCII_SPACE}') THEN 2
               WHEN regexp_matches(word, '[;:,]{ASCII_SPACE}') THEN 1 ELSE 0 END) AS ranks
    FROM transcript_input
),
spans(record_id, chunk_number, s, e) AS (
    SELECT record_id, 0::BIGINT, 0::BIGINT, 30::BIGINT FROM texts WHERE len(spaced) > 0
    UNION ALL
    SELECT record_id, chunk_number + 1, e - 29,
           if(total - (e - 30) <= 256, total, e + 227 - list_position(back, list_max(back)))
    FROM (
        SELECT spans.*, len(ranks) AS total, list_reverse(ranks[e + 99:e + 226]) AS back
        FROM spans JOIN texts USING (record_id)
    )
    WHERE chunk_number = 0 OR e < total
)
SELECT record_id, chunk_number, video_id,
       max(chunk_number) OVER (PARTITION BY record_id) AS chunks_count, s AS first_word,
       e - s + 1 AS token_count,
       regexp_replace(array_to_string(spaced[s:e], ''), '{ASCII_SPACE}+$', '') AS chunk
FROM spans JOIN texts USING (record_id)
WHERE chunk_number > 0
"""
