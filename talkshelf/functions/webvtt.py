"""Reading WebVTT caption files with built-in expressions.

Blank lines separate a file's blocks. A cue is a block whose first or second line is a timing and
that has at least one line after it. Headers, notes, styles and broken blocks are passed over, so
no file can fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    floor,
    get,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    when,
)

from talkshelf.functions.expressions import ColumnOrName, as_column, let
from talkshelf.functions.text import strip

_TIMESTAMP = r"(?:[0-9]{1,9}:)?[0-9]{2}:[0-9]{2}\.[0-9]{3}"
_ARROW = r"[ \t]*+-->[ \t]*+"
_TIMING_LINE = rf"[ \t]*+{_TIMESTAMP}{_ARROW}{_TIMESTAMP}[^\n]*+"
_LINE = r"[^\S\n]*+[^\n]++"
_BLOCK_START = r"(?:\A|\n[^\S\n]*+\n)"
_CUE = rf"(?U){_BLOCK_START}(?:{_LINE}\n)??({_TIMING_LINE}\n({_LINE}(?:\n{_LINE})*+))"
_TIMING_AND_TEXT, _TEXT = 1, 2


def is_webvtt(body: ColumnOrName) -> Column:
    """Whether the body has the WebVTT signature, after an optional byte-order mark; never null."""
    body = as_column(body)
    return coalesce(
        body.startswith("WEBVTT") | body.startswith("\ufeffWEBVTT"), lit(False)
    )


def extract_cue_blocks(body: ColumnOrName) -> Column:
    """Each cue from its timing line on, in file order; null unless the body is WebVTT."""
    return _extract_cues(body, _TIMING_AND_TEXT)


def parse_cue_fields(block: ColumnOrName) -> list[Column]:
    """The ``start_ms``, ``end_ms`` and ``text`` of one of ``cue_blocks``."""
    return [
        _timestamp_to_ms(substring_index(block, "-->", 1)).alias("start_ms"),
        _timestamp_to_ms(regexp_extract(block, rf"-->[ \t]*({_TIMESTAMP})", 1)).alias(
            "end_ms"
        ),
        _strip_tags(substr(block, instr(block, "\n") + 1)).alias("text"),
    ]


def captions_to_text(body: ColumnOrName) -> Column:
    """The file's cue texts joined by spaces, less each cue that repeats the one before it.

    Inline tags go; entities and line breaks inside a cue stay. A file without cues gives an empty
    string, and a body that is not WebVTT gives null.
    """

    def without_repeats(texts: Column) -> Column:
        return F.filter(texts, lambda text, i: ~text.eqNullSafe(get(texts, i - 1)))

    texts = transform(_extract_cues(body, _TEXT), _strip_tags)
    return strip(array_join(let(texts, without_repeats), " "))


def _extract_cues(body: ColumnOrName, part: int) -> Column:
    lines = replace(body, lit("\r\n"), lit("\n"))
    return when(is_webvtt(body), regexp_extract_all(lines, lit(_CUE), part))


def _strip_tags(text: Column) -> Column:
    return when(text.contains("<"), regexp_replace(text, r"<[^>\n]*+>", "")).otherwise(
        text
    )


def _timestamp_to_ms(stamp: Column) -> Column:
    """Read ``[hh:]mm:ss.ttt`` as the number ``hhmmssttt`` and weigh its parts."""
    digits = replace(replace(stamp, lit(":")), lit(".")).cast("long")
    hours = floor(digits / 10_000_000)
    minutes = floor(digits % 10_000_000 / 100_000)
    return (hours * 60 + minutes) * 60_000 + digits % 100_000
