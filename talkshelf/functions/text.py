"""Column expressions for plain text: whitespace, words, lengths and content hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    btrim,
    element_at,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    transform,
    when,
)

from talkshelf.functions.expressions import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Texts of at most this many characters are treated as stubs with no content.
MAX_STUB_LENGTH = 5


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def count_words(text: ColumnOrName) -> Column:
    """Count the words returned by ``split_words``."""
    return array_size(split_words(text)).cast("long")


def has_content(text: ColumnOrName) -> Column:
    """Check whether the untrimmed text is longer than ``MAX_STUB_LENGTH``."""
    return length(text) > MAX_STUB_LENGTH


def content_hash(text: ColumnOrName) -> Column:
    """Return the SHA-256 digest, used instead of the full text in comparisons."""
    return sha2(text, 256)


def overlap_length(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the length of the longest suffix of array ``left`` that is a prefix of ``right``.

    The result is 0 if there is no overlap or ``left`` is null.
    """
    left, right = as_column(left), as_column(right)
    lengths = sequence(lit(0), least(array_size(left), array_size(right)))

    def length_if_overlapping(k: Column) -> Column:
        first_item_matches = element_at(left, -k) == right[0]
        is_overlap = first_item_matches & (F.slice(left, -k, k) == F.slice(right, 1, k))
        return when(k == 0, 0).when(is_overlap, k)

    return array_max(transform(lengths, length_if_overlapping))
