"""Main content extraction from web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors
with weights that decay with distance. An ancestor's score is then discounted by its link density.
The highest-scoring container is kept, along with any siblings that appear to continue the article.
"""

import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from talkshelf.llm.frames import map_texts, expand_struct
from talkshelf.llm.page_tree import HEADING_TAGS, Element, ParsedPage

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies disqus foot footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Tags and keywords that indicate an article, and keywords of classes that only name a layout or topic.
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())

# Blocks that count as paragraphs. Text directly in any other block is treated as a child paragraph.
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
# Blocks that occur within body text, and so are never the container of a whole article.
_TEXT_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure ol table tbody thead tr ul".split()
)

# Weights for propagating a paragraph's score to its container and each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Latin, Arabic, ideographic and full-width commas.
COMMAS = ",\u060c\u3001\uff0c"
# Paragraphs shorter than this have their score scaled down.
MIN_PARAGRAPH_CHARS = 25
# Score bonuses for elements marked as an article and for non-root elements.
ARTICLE_BONUS = 25
PART_BONUS = 5
# Sibling thresholds: minimum score, minimum ratio to the best container's score, maximum link density.
MIN_SIBLING_SCORE = 10
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5

_CLASS_ID_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Paragraph(NamedTuple):
    block: Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column containing each page's article, with blocks joined by a single space.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and
    reader comments are removed. Character references are decoded and whitespace is collapsed.
    Markup may be unclosed, truncated or nested to any depth. Null pages and pages without an
    article produce an empty string. If containers tie on score, the first one is used.

    Pages are never truncated and rows are not deduplicated. An existing ``text`` column is
    overwritten, all other columns are preserved, and empty input produces no rows.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        texts = pa.array(
            [extract_article_text(html) for html in batch.to_pylist()], pa.string()
        )
        return pa.StructArray.from_arrays([texts], ["text"])

    return expand_struct(
        pages, map_texts(html_col, lambda: extract_batch, "text STRING")
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = ParsedPage(html.removeprefix("\ufeff"))
    element_tokens = {element: _class_id_tokens(element) for element in page.elements}
    article_elements = {
        element
        for element, tokens in element_tokens.items()
        if _is_article(element)
        or (tokens & ARTICLE_KEYWORDS and not tokens & BOILERPLATE_KEYWORDS)
    }
    paragraphs = _extract_paragraphs(
        page, _find_boilerplate(element_tokens, article_elements)
    )
    if not paragraphs:
        return ""
    scores = _ElementScores(page.elements, paragraphs)
    best = scores.best_container(article_elements)
    siblings = (element for element in scores.chars if element.parent is best.parent)
    selected = {
        best,
        *(sibling for sibling in siblings if scores.continues(sibling, best)),
    }
    for element in page.elements:
        if element.parent in selected:
            selected.add(element)
    return " ".join(
        paragraph.text for paragraph in paragraphs if paragraph.block in selected
    )


def _is_article(element: Element) -> bool:
    return element.tag in ARTICLE_TAGS or element.attributes.get("role") in ARTICLE_TAGS


def _class_id_tokens(element: Element) -> set[str]:
    """Tokenize an element's classes and id, skipping heading ids since they only repeat the text."""
    names = element.attributes.get("class", "").split()
    tokens = set()
    if "id" in element.attributes and element.tag not in HEADING_TAGS:
        names.append(element.attributes["id"])
    for name in names:
        words = [word.lower() for word in _CLASS_ID_TOKEN.findall(name)]
        if LAYOUT_KEYWORDS.isdisjoint(words[:-1]):
            tokens.update(words)
    return tokens


def _find_boilerplate(
    element_tokens: dict[Element, set[str]], article_elements: set[Element]
) -> set[Element]:
    """Return the boilerplate elements and all their descendants.

    Some sites wrap the whole page in a form, or in an element named after its sidebar or banner.
    Such a wrapper is kept if it contains ``<main>``, or both an ``<h1>`` and an article element.
    """
    contains_main = _with_ancestors(
        element for element in element_tokens if element.tag == "main"
    )
    contains_h1 = _with_ancestors(
        element for element in element_tokens if element.tag == "h1"
    )
    contains_article = _with_ancestors(article_elements)
    boilerplate = set()
    for element, tokens in element_tokens.items():
        attributes = element.attributes
        is_wrapper = element in contains_main or (
            element in contains_h1 and element in contains_article
        )
        if (
            element.parent in boilerplate
            or (
                element.tag in BOILERPLATE_TAGS
                and not (element.tag == "form" and is_wrapper)
            )
            or (tokens & BOILERPLATE_KEYWORDS and not is_wrapper)
            or attributes.get("role") in BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            boilerplate.add(element)
    return boilerplate


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _extract_paragraphs(
    page: ParsedPage, boilerplate: set[Element]
) -> list[_Paragraph]:
    paragraphs = []
    for block in page.blocks:
        fragments = [
            (element, text) for element, text in block if element not in boilerplate
        ]
        if text := " ".join("".join(text for _, text in fragments).split()):
            link_text = " ".join(
                "".join(text for element, text in fragments if element.in_link).split()
            )
            paragraphs.append(_Paragraph(fragments[0][0].block, text, len(link_text)))
    return paragraphs


class _ElementScores:
    """Content scores and text statistics for every element that contains a paragraph."""

    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]) -> None:
        # ``passed`` is the weighted score propagated to a container; ``earned`` is its subtree total.
        self.passed = Counter()
        self.earned = Counter()
        self.chars = Counter()
        link_totals = Counter()
        for block, text, link_chars in paragraphs:
            comma_count = sum(map(text.count, COMMAS))
            score = (1 + comma_count + min(len(text) / 100, 3)) * min(
                len(text) / MIN_PARAGRAPH_CHARS, 1
            )
            self.earned[block] += score
            self.chars[block] += len(text)
            link_totals[block] += link_chars
            container = block.parent if block.tag in _PARAGRAPH_TAGS else block
            for weight in ANCESTOR_WEIGHTS:
                if container:
                    self.passed[container] += score * weight
                    container = container.parent
        for element in reversed(elements[1:]):
            if element in self.chars:
                for totals in (self.earned, self.chars, link_totals):
                    totals[element.parent] += totals[element]
        self.link_density = {
            element: link_totals[element] / n for element, n in self.chars.items()
        }
        self.branching = {element.parent for element in self.chars}

    def best_container(self, article_elements: set[Element]) -> Element:
        """Return the highest-scoring element, expanded to its enclosing article."""

        def score(element: Element) -> float:
            bonus = ARTICLE_BONUS * (element in article_elements) + PART_BONUS * bool(
                element.parent
            )
            return (self.passed[element] + bonus) * (1 - self.link_density[element])

        best = ancestor = max(self.passed, key=score)
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor:
            return ancestor
        while best.parent and not _is_article(best):
            if (
                best.tag not in _TEXT_BLOCK_TAGS
                and self.chars[best.parent] > self.chars[best]
            ):
                break
            best = best.parent
        return best

    def continues(self, sibling: Element, best: Element) -> bool:
        """Return whether a sibling of the best container is part of the same article."""
        classes = sibling.attributes.get("class"), best.attributes.get("class")
        same_markup = sibling.tag == best.tag and classes[0] == classes[1]
        if self.link_density[sibling] > MAX_LINK_DENSITY or (
            _is_article(best) and not same_markup
        ):
            return False
        are_paragraphs = self.branching.isdisjoint([sibling, best])
        in_series = same_markup and (
            classes[0] or best.tag == "section" or are_paragraphs
        )
        if sibling.tag in _TEXT_BLOCK_TAGS or (in_series and not _is_article(best)):
            return True
        # Comments and teasers are each nested in their own wrapper, so less of their score propagates.
        propagation_ratios = [
            self.passed[element] / self.earned[element] for element in (sibling, best)
        ]
        score = self.earned[sibling] * (1 - self.link_density[sibling])
        meets_threshold = score >= max(
            MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * self.earned[best]
        )
        return meets_threshold and propagation_ratios[0] > 0.75 * propagation_ratios[1]
