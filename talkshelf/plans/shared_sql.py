"""DuckDB SQL fragments shared by the reference queries."""

from talkshelf.functions.urls import PAGE_PREFIX

# Matches a media URL up to its extension, using only regex syntax that DuckDB supports.
MEDIA_URL_PATTERN = r"(https?://)?[a-zA-Z0-9]+([-.][a-zA-Z0-9]+)*\.[a-zA-Z]{2,5}(:[0-9]{1,5})?(/[^\n]*)?"

VIDEO_ID = "try_cast(regexp_extract(video_url, 'id=([0-9]+)', 1) AS BIGINT)"

ASCII_SPACE = r"[\t-\r ]"
_SPACE = r"[\t-\r\x{85}\p{Z}]"
_INLINE_SPACE = r"[\t\x0b-\r\x{85}\p{Z}]"
_TIMESTAMP_PATTERN = r"(?:[0-9]+:)?[0-9]{2}:[0-9]{2}\.[0-9]{3}"
CUE_TIMING_PATTERN = (
    rf"^[ \t]*({_TIMESTAMP_PATTERN})[ \t]*-->[ \t]*({_TIMESTAMP_PATTERN})"
)


def split_words(text: str) -> str:
    """Return SQL that splits ``text`` into a list of words."""
    return rf"regexp_extract_all({text}, '[^\t-\r ]+')"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def is_page_url(url: str) -> str:
    """Return a SQL predicate that checks whether ``url`` is a video page URL."""
    id_part = f"substr({url}, {len(PAGE_PREFIX) + 1})"
    return f"(starts_with({url}, '{PAGE_PREFIX}') AND regexp_full_match({id_part}, '[0-9]+'))"


def is_media_url(url: str, suffix: str) -> str:
    """Return a SQL predicate that checks for a well-formed media URL ending in ``suffix``."""
    return f"regexp_full_match({url}, '{MEDIA_URL_PATTERN}{suffix}')"


def is_webvtt(body: str) -> str:
    """Return a SQL predicate that checks whether ``body`` starts with the WebVTT signature."""
    return rf"coalesce(regexp_matches({body}, '^\x{{feff}}?WEBVTT'), false)"


def parse_cues(body: str) -> str:
    """Return SQL that parses a caption file into a list of cues with ``timing`` and ``text``."""
    normalized_body = (
        f"replace({body}, chr(13) || chr(10), chr(10)) || chr(10) || chr(10)"
    )
    blocks = rf"regexp_split_to_array({normalized_body}, '\n({_INLINE_SPACE}*\n)+')"
    return rf"""{blocks}
        .list_transform(lambda block: string_split(block, chr(10)))
        .list_transform(lambda block: if(regexp_matches(block[1], '{CUE_TIMING_PATTERN}'), block, block[2:]))
        .list_filter(lambda block: len(block) > 1 AND regexp_matches(block[1], '{CUE_TIMING_PATTERN}'))
        .list_transform(lambda block: {{
            'timing': block[1],
            'text': regexp_replace(array_to_string(block[2:], chr(10)), '<[^>\n]*>', '', 'g')
        }})"""


def with_caption_text(source: str, body: str) -> str:
    """Return a subquery that adds the caption file's plain text to ``source`` as ``converted``."""
    joined = "array_to_string(texts.list_filter(lambda t, i: i = 1 OR t != texts[i - 1]), ' ')"
    text = strip_whitespace(f"coalesce({joined}, '')")
    return f"""(
        SELECT * EXCLUDE (texts), CASE WHEN {is_webvtt(body)} THEN {text} END AS converted
        FROM (SELECT *, {parse_cues(body)}.list_transform(lambda cue: cue.text) AS texts FROM {source})
    )"""


def explode_word_windows(source: str, text: str) -> str:
    """Return a subquery that explodes ``source`` into 256-word windows with a 30-word overlap."""
    return f"""(
        SELECT * EXCLUDE (w, start), (start - 1) // 226 + 1 AS chunk_number,
               len(w[start:start + 255]) AS token_count,
               array_to_string(w[start:start + 255], ' ') AS chunk
        FROM (
            SELECT * EXCLUDE (starts), len(starts) AS chunks_count, unnest(starts) AS start
            FROM (
                SELECT * EXCLUDE ({text}), {split_words(text)} AS w,
                       generate_series(1, greatest(len(w) - 30, 1), 226) AS starts
                FROM {source}
            )
            WHERE len(w) > 0
        )
    )"""


def label_ctes(source: str) -> str:
    r"""Return CTEs for the section denylist (``denied``) and label normalization (``rewritten``).

    ``rewritten`` has each label in ``source`` or ``section_lookup`` before and after the rules.
    DuckDB's ``\b`` is ASCII-only, so a rule with ``\b`` at both ends is rewritten with Unicode
    character classes, and applied twice because adjacent matches then overlap.
    """
    non_word_char = r"[^\pL\pN\pM_]"
    return rf"""
denied AS (SELECT pattern AS section FROM label_rules WHERE kind = 'deny'),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY priority) AS step,
           starts_with(pattern, '\b') AND ends_with(pattern, '\b') AS bounded,
           if(bounded, '(^|{non_word_char})' || pattern[3:-3] || '($|{non_word_char})', pattern) AS sought,
           if(bounded, '\1' || replacement || '\2', replace(replacement, '$', '\')) AS put
    FROM label_rules
),
rewriting(kind, raw, step, found, clean) AS (
    SELECT DISTINCT kind, raw, 0::BIGINT, raw, raw
    FROM (
        SELECT 'section' AS kind, section AS raw FROM {source}
        UNION ALL SELECT 'section', section FROM section_lookup
        UNION ALL SELECT 'title', title FROM {source}
    )
    UNION ALL
    SELECT kind, raw, step, clean,
           if(bounded AND once != clean, regexp_replace(once, sought, put, 'g'), once)
    FROM (
        SELECT r.kind, raw, s.step, clean, bounded, sought, put,
               if(bounded AND NOT regexp_matches(clean, pattern[3:-3]),
                  clean, regexp_replace(clean, sought, put, 'g')) AS once
        FROM rewriting r JOIN steps s ON s.kind = r.kind AND s.step = r.step + 1
    )
),
rewritten AS (SELECT kind, raw, arg_max(clean, step) AS clean FROM rewriting GROUP BY ALL)"""


def match_first_alias(title: str) -> str:
    """Return a subquery for the canonical speaker of the first alias, by priority, in ``title``."""
    return f"""(
        SELECT arg_min(canonical, priority) FROM speaker_aliases WHERE contains({title}, alias)
    )"""


LABEL_CTES = f"""{label_ctes("scraped_links")},
links AS (SELECT DISTINCT *, {VIDEO_ID} AS video_id FROM scraped_links),
clean_links AS (
    SELECT l.* REPLACE (s.clean AS section, t.clean AS title)
    FROM links l
    JOIN rewritten s ON s.kind = 'section' AND s.raw = l.section
    JOIN rewritten t ON t.kind = 'title' AND t.raw = l.title
    WHERE l.section NOT IN (FROM denied)
)"""

LATEST_RESPONSES = """(
    SELECT * FROM responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

VALID_RECORDS = """(
    SELECT * FROM transcript_input WHERE video_id IS NOT NULL AND length(transcript) > 5
)"""
