"""Extract tags from possibly malformed HTML using regexes that run in the JVM.

The patterns scan a page like a browser's tokenizer, alternating between text and complete markup
tokens. A tag inside a comment, script, style or quoted attribute is therefore never mistaken for an
element. The quantifiers never backtrack, so matching is linear in the page size, and unterminated
markup extends to the end of the page.

Values are returned raw; ``operators.pages`` decodes their entities.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    flatten,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    try_element_at,
)

from talkshelf.functions.expressions import ColumnOrName, let

# Separates a heading's text nodes, replacing its inner tags and comments.
TEXT_SEPARATOR = "\x00"

_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"


def _tag_start_pattern(name: str) -> str:
    return rf"<{name}(?=[\s/>])"


def _raw_text_element_pattern(name: str) -> str:
    return rf"{_tag_start_pattern(name)}{_ATTRIBUTES}>.*?(?:{_tag_start_pattern('/' + name)}[^>]*+>?|\z)"


_COMMENT = r"<!--.*?(?:-->|\z)"
_TAG = rf"</?[a-z][^\s/>]*+{_ATTRIBUTES}>?"
_DECLARATION = r"<[!?][^>]*+>?"
_MARKUP = "|".join(
    [
        _COMMENT,
        _raw_text_element_pattern("script"),
        _raw_text_element_pattern("style"),
        _TAG,
        _DECLARATION,
    ]
)


def _until_tag_pattern(name: str) -> str:
    """Build a regex that matches up to the next actual ``name`` tag or the end of the page."""
    return rf"(?:[^<]++|(?!{_tag_start_pattern(name)})(?>{_MARKUP}|<))*+"


def _find_all(text: ColumnOrName, pattern: str) -> Column:
    return regexp_extract_all(text, lit("(?is)" + pattern), 1)


def extract_opening_tags(html: ColumnOrName, name: str) -> Column:
    """Return the attribute text of every opening ``name`` tag, in document order."""
    return _find_all(
        html, rf"\G{_until_tag_pattern(name)}{_tag_start_pattern(name)}({_ATTRIBUTES})>"
    )


def extract_first_opening_tag(html: ColumnOrName, name: str) -> Column:
    """Return the attribute text of the first opening ``name`` tag, or null."""
    return get(
        _find_all(
            html,
            rf"\A{_until_tag_pattern(name)}{_tag_start_pattern(name)}({_ATTRIBUTES})>",
        ),
        0,
    )


def extract_attribute(tag: ColumnOrName, name: str) -> Column:
    """Return an attribute's value: null if absent, empty if valueless, the last one if repeated."""
    name_pattern = rf"{name}(?![^\s/=])"
    skip_pattern = rf"(?:[\s/]++|(?!{name_pattern}){_ATTRIBUTE})*+"
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|\S*+)["']?+"""
    values = _find_all(
        tag, rf"\G{skip_pattern}{name_pattern}(?:\s*+=\s*+{value_pattern})?+"
    )
    return try_element_at(values, lit(-1))


def extract_titled_links(html: ColumnOrName, heading_tag: str = "h2") -> Column:
    """Return an array of ``(heading, title, href)`` for links with a non-empty title and href.

    ``heading`` is the text of the last heading opened before the link, with inner markup replaced
    by ``TEXT_SEPARATOR``, or null if there is none. An unclosed heading ends at its first link.
    """
    opening_pattern = rf"{_tag_start_pattern(heading_tag)}{_ATTRIBUTES}>"
    closing_tag = "/" + heading_tag
    heading_pattern = rf"\A{opening_pattern}({_until_tag_pattern(closing_tag)}(?={_tag_start_pattern(closing_tag)})|{_until_tag_pattern('a')})"

    def extract_section_links(section: Column) -> Column:
        def build_links(heading: Column) -> Column:
            return transform(
                extract_opening_tags(section, "a"),
                lambda tag: struct(
                    heading.alias("heading"),
                    extract_attribute(tag, "title").alias("title"),
                    extract_attribute(tag, "href").alias("href"),
                ),
            )

        heading_html = get(_find_all(section, heading_pattern), 0)
        return let(
            regexp_replace(heading_html, "(?is)" + _MARKUP, TEXT_SEPARATOR), build_links
        )

    sections = _find_all(
        html, rf"\G((?:{opening_pattern})?+{_until_tag_pattern(heading_tag)})"
    )
    links = flatten(transform(sections, extract_section_links))
    return F.filter(links, lambda link: (link["title"] != "") & (link["href"] != ""))
