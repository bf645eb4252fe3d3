"""Lenient HTML parser that builds an element tree and a list of text blocks in one linear pass."""

import re
from dataclasses import dataclass, field

from talkshelf.functions.entities import decode_entities

# Standard HTML elements, grouped by parsing and layout behaviour.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to (open tags it implicitly closes, scope tags that bound the search for them).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Matches a comment, tag or declaration. Unterminated markup extends to the end of the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``block`` is the element itself or its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    parent: "Element | None" = None
    block: "Element | None" = None
    in_link: bool = False


class ParsedPage:
    """A page's ``elements`` in document order, root first, and ``blocks`` of (element, text)."""

    def __init__(self, html: str) -> None:
        root = Element("body")
        root.block = root
        self.elements = [root]
        self.blocks: list[list[tuple[Element, str]]] = [[]]
        self._open = [root]
        self._depths: dict[str, list[int]] = {}
        pos = 0
        while match := _MARKUP.search(html, pos):
            self._text(html[pos : match.start()])
            pos = match.end()
            closing, tag, raw_attributes = match.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if closing:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, raw_attributes)
            elif not raw_attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        self._text(html[pos:])

    def _text(self, text: str) -> None:
        if text:
            self.blocks[-1].append((self._open[-1], decode_entities(text)))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close(self._depth("p"))
            self._new_block()
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                self._depth(*tags) for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close(close_depth if close_depth > scope_depth else 0)
        if tag == "br":
            self._text(" ")
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and raw_attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element = Element(tag, attributes, parent, parent.block, in_link)
        if tag in BLOCK_TAGS:
            element.block = element
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def _end(self, tag: str) -> None:
        self._close(
            self._depth(*HEADING_TAGS) if tag in HEADING_TAGS else self._depth(tag)
        )
        if tag == "p":
            self._new_block()

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths.get(tag)], default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._new_block()

    def _new_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])
