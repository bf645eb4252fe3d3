"""Decode HTML character references, tolerating malformed input."""

import html
import re

# The largest code point has seven digits, and Python rejects integers with thousands of digits.
_LONG_DECIMAL_REFERENCE = re.compile(r"&#([0-9]{8,})")


def decode_entities(text: str) -> str:
    """Decode named and numeric references; out-of-range code points become U+FFFD."""
    return (
        html.unescape(_LONG_DECIMAL_REFERENCE.sub(_truncate_decimal_reference, text))
        if "&" in text
        else text
    )


def _truncate_decimal_reference(reference: re.Match) -> str:
    return "&#" + (reference[1].lstrip("0")[:8] or "0")
