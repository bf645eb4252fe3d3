"""DuckDB reference queries for the collection jobs."""

from talkshelf.plans.shared_sql import (
    VALID_RECORDS,
    match_first_alias,
    label_ctes,
    explode_word_windows,
    split_words,
)

MONTHLY_GROWTH = """
WITH dated AS (
    SELECT video_id, date_trunc('month', make_timestamp(epoch_us(written_at)))::DATE AS written_in
    FROM stored_chunks
)
SELECT batch_month, count(*) FILTER (written_in = batch_month) AS added, count(*) AS chunks,
       count(DISTINCT video_id) AS videos
FROM (SELECT DISTINCT written_in AS batch_month FROM dated) JOIN dated ON written_in <= batch_month
GROUP BY batch_month
"""

MERGED_CHUNKS = f"""
WITH latest AS (
    SELECT video_id, title, transcript FROM {VALID_RECORDS} WHERE len({split_words("transcript")}) > 0
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY saved_at DESC, record_id DESC) = 1
),
fresh AS (
    SELECT video_id || '_' || chunk_number AS chunk_id, video_id, chunk_number, chunks_count, title,
           chunk
    FROM {explode_word_windows("latest", "transcript")}
)
SELECT *, if(chunk_id IN (SELECT chunk_id FROM stored_chunks), 'updated', 'inserted') AS action
FROM fresh
UNION ALL
SELECT chunk_id, video_id, chunk_number, chunks_count, title, chunk, 'kept'
FROM stored_chunks ANTI JOIN fresh USING (chunk_id) ANTI JOIN latest USING (video_id)
"""

RELABELLED_CHUNKS = f"""
WITH RECURSIVE {label_ctes("stored_chunks")},
looked_up AS (
    SELECT chunk_id, [c.section, c.preacher, c.title] AS was, s.clean AS section,
           t.clean AS title, nullif(nullif(l.preacher, 'unknown'), 'evaluate') AS speaker,
           if(l.preacher = 'evaluate', {match_first_alias("t.clean")}, NULL) AS named
    FROM stored_chunks c
    LEFT JOIN rewritten s ON s.kind = 'section' AND s.raw = c.section
    LEFT JOIN rewritten t ON t.kind = 'title' AND t.raw = c.title
    LEFT JOIN section_lookup l ON l.section = s.clean
)
SELECT * EXCLUDE (was), [section, preacher, title] IS DISTINCT FROM was AS changed
FROM (
    SELECT chunk_id, section, coalesce(named, speaker, was[2]) AS preacher,
           coalesce(named || ' ' || section, title) AS title, was
    FROM looked_up
)
"""

CHUNKS_AFTER_PURGE = """
WITH denied AS (
    SELECT chunk_id, video_id FROM stored_chunks
    WHERE section IN (SELECT pattern FROM label_rules WHERE kind = 'deny')
)
SELECT chunk_id, video_id, section
FROM stored_chunks ANTI JOIN denied a USING (chunk_id) ANTI JOIN denied b USING (video_id)
"""

DISTINCT_CHUNKS = """
SELECT chunk_id, video_id, chunk_number, chunk, count(*) OVER (PARTITION BY chunk) AS copies
FROM stored_chunks WHERE length(chunk) >= 5
QUALIFY row_number() OVER (
    PARTITION BY chunk ORDER BY video_id NULLS LAST, chunk_number NULLS LAST, chunk_id
) = 1
"""

KNOWN_ID_STATES = """
WITH counted AS (
    SELECT video_id, EXISTS (FROM known_ids k WHERE k.video_id = v.video_id) AS known,
           (SELECT count(*) FROM transcript_input r WHERE r.video_id = v.video_id) AS records,
           (SELECT count(*) FROM stored_chunks c WHERE c.video_id = v.video_id) AS chunks
    FROM (
        SELECT video_id FROM known_ids UNION SELECT video_id FROM transcript_input
        UNION SELECT video_id FROM stored_chunks
    ) v
    WHERE video_id IS NOT NULL
)
SELECT *, CASE WHEN known AND chunks > 0 THEN 'ok' WHEN chunks > 0 THEN 'not_listed'
               WHEN known THEN 'skipped_but_absent' ELSE 'to_chunk' END AS state
FROM counted
"""

CHUNK_SEQUENCE_ERRORS = """
WITH claimed AS (
    SELECT video_id, chunks_count AS claim FROM stored_chunks WHERE chunks_count > 0
    QUALIFY row_number()
        OVER (PARTITION BY video_id ORDER BY written_at DESC, chunks_count DESC) = 1
),
placed AS (
    SELECT video_id, coalesce(claim, 0) AS expected,
           if(chunk_number BETWEEN 1 AND claim, chunk_number, NULL) AS number
    FROM stored_chunks LEFT JOIN claimed USING (video_id)
    WHERE video_id IS NOT NULL
)
SELECT video_id, count(*) AS chunks, expected, expected - count(DISTINCT number) AS missing,
       count(number) - count(DISTINCT number) AS doubled, count(*) - count(number) AS stray,
       missing + doubled + stray = 0 AS complete
FROM placed GROUP BY video_id, expected
"""

COLLECTION_SUMMARY = """
SELECT CASE grouping(preacher, section) WHEN 0 THEN 'section' WHEN 1 THEN 'preacher' ELSE 'all'
       END AS level,
       preacher, section, count(*) AS chunks, count(DISTINCT video_id) AS videos,
       count(*) FILTER (len(embedding) = 64) AS embedded,
       coalesce(sum(token_count), 0)::BIGINT AS tokens, avg(token_count) AS mean_tokens
FROM stored_chunks GROUP BY ROLLUP (preacher, section)
"""

REASSEMBLED_TRANSCRIPTS = f"""
WITH latest AS (
    SELECT video_id, chunk_number, {split_words("chunk")} AS w FROM stored_chunks
    WHERE video_id IS NOT NULL AND chunk_number IS NOT NULL AND chunk IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY video_id, chunk_number ORDER BY written_at DESC, chunk_id) = 1
),
neighbours AS (
    SELECT *, chunk_number - lag(chunk_number) OVER in_video AS step,
           lag(w) OVER in_video AS earlier
    FROM latest WINDOW in_video AS (PARTITION BY video_id ORDER BY chunk_number)
),
measured AS (
    SELECT *, coalesce(list_max(
        generate_series(1, least(30, len(w), len(earlier)))
        .list_filter(lambda k: step = 1 AND w[:k] = earlier[-k:])
    ), 0) AS shared
    FROM neighbours
)
SELECT video_id,
       coalesce(array_to_string(flatten(list(w[shared + 1:] ORDER BY chunk_number)), ' '), '')
       AS transcript,
       count(*) AS chunks, sum(shared)::BIGINT AS dropped_words, count(*) FILTER (step > 1) AS gaps
FROM measured GROUP BY video_id
"""
