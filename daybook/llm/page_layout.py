"""Separate main content from boilerplate using a single page's markup.

Cross-page frequency counts cannot detect boilerplate that differs on every page, such as adverts
and reader comments, or any boilerplate on hosts with few pages. These heuristics cover those cases.
"""

import re
from collections import Counter
from collections.abc import Container
from itertools import groupby

from daybook.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    ParsedPage,
)
from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags that never contain main text.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Class names, ids and ARIA roles that commonly mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
    disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar""".split()
)
# Outside an article, a block with more than this fraction of its text in links is navigation.
MAX_LINK_DENSITY = 0.8
# An element with more than this fraction of the page's text is a page wrapper, whatever its name.
WRAPPER_TEXT_RATIO = 0.9

_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class PageLayout:
    """Locates a page's main text in its articles, or around the headline if it has none."""

    def __init__(self, markup: str | None):
        self._page = ParsedPage(markup or "")
        root, *elements = self._page.elements
        wrappers = _with_ancestors(
            [e for e in elements if e.tag == "article" or _is_main(e)]
        )
        heading_containers = _with_ancestors(
            [e for e in elements if e.tag in HEADING_TAGS]
        )
        boilerplate = _find_secondary_articles(elements)
        self._in_article = set()
        in_main = set()
        for element in elements:
            in_article = element.parent in self._in_article
            is_wrapper = (
                element in wrappers or element.length > WRAPPER_TEXT_RATIO * root.length
            )
            if (
                not boilerplate.isdisjoint((element, element.parent))
                or _is_boilerplate(element)
                or (
                    not is_wrapper
                    and _is_likely_boilerplate(
                        element, in_article, element in heading_containers
                    )
                )
            ):
                boilerplate.add(element)
            elif in_article or element.tag == "article":
                self._in_article.add(element)
            elif element.parent in in_main or _is_main(element):
                in_main.add(element)
        self._main = (
            self._in_article or in_main or set(self._page.elements) - boilerplate
        )

    def template_candidates(self) -> set[int]:
        """Return the hashes of subtrees that count as template if they recur across the site."""
        return {
            element.digest
            for element in self._page.elements
            if self._may_recur(element)
        }

    def main_text(self, template_hashes: Container[int] = ()) -> tuple[str, int]:
        """Return the main text, one block per line, and the number of template subtrees removed."""
        removed, n_subtrees = set(), 0
        for element in self._page.elements:
            if element.parent in removed:
                removed.add(element)
            elif element.digest in template_hashes and self._may_recur(element):
                removed.add(element)
                n_subtrees += 1
        content_elements = self._main - removed
        if not self._in_article:
            content_elements = self._around_headline(content_elements)
        texts = (
            text
            for element, text in self._page.texts
            if text is None or element in content_elements
        )
        blocks = (
            "".join(fragments)
            for is_text, fragments in groupby(texts, key=bool)
            if is_text
        )
        return (
            "\n".join(filter(None, (" ".join(block.split()) for block in blocks))),
            n_subtrees,
        )

    def _around_headline(self, content_elements: set[Element]) -> set[Element]:
        """Restrict content to the smallest subtree with the first h1 and most of the other text."""
        elements = self._page.elements
        text_lengths = Counter()
        for element, text in self._page.texts:
            if text and element in content_elements and element.block.tag != "h1":
                text_lengths[element] += len(text.strip())
        for element in reversed(elements[1:]):
            text_lengths[element.parent] += text_lengths[element]
        subtree_root = next(
            (e for e in elements if e.tag == "h1" and e in content_elements),
            elements[0],
        )
        while (
            subtree_root.parent
            and 2 * text_lengths[subtree_root] <= text_lengths[elements[0]]
        ):
            subtree_root = subtree_root.parent
        subtree = {subtree_root}
        for element in elements:
            if element.parent in subtree:
                subtree.add(element)
        return content_elements & subtree

    def _may_recur(self, element: Element) -> bool:
        """Return whether the element is a template candidate.

        Articles and their prose always count as content, even if repeated across pages.
        """
        is_content = element in self._in_article and (
            element.tag == "article"
            or (element.tag in PROSE_TAGS and not element.attributes)
        )
        return element.tag in BLOCK_TAGS and element.length > 0 and not is_content


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _find_secondary_articles(elements: list[Element]) -> set[Element]:
    """Find articles that are likely teasers or comments.

    These have no h1 and are less than half as long as the longest article that has one.
    """
    articles = [element for element in elements if element.tag == "article"]
    h1_containers = _with_ancestors(
        [element for element in elements if element.tag == "h1"]
    )
    max_length = max(
        (article.length for article in articles if article in h1_containers), default=0
    )
    return {
        article
        for article in set(articles) - h1_containers
        if 2 * article.length < max_length
    }


def _with_ancestors(elements: list[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _get_attribute_keywords(element: Element, *attribute_names: str) -> str:
    """Return the values of the given attributes, joined by spaces.

    Elements in code blocks are ignored, as classes like `comment` are only syntax highlighting.
    """
    if element.block.tag == "pre":
        return ""
    return " ".join(element.attributes.get(name, "") for name in attribute_names)


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in BOILERPLATE_TAGS or (
        bool(attributes)
        and (
            not BOILERPLATE_NAMES.isdisjoint(
                _get_attribute_keywords(element, "class", "id", "role").split()
            )
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
    )


def _is_likely_boilerplate(
    element: Element, in_article: bool, has_heading: bool
) -> bool:
    """Check weaker boilerplate signals that page wrappers can also match, e.g. `with-sidebar`."""
    # Ignore ids inside an article: they are often generated from headings, e.g. `related-work`.
    attribute_names = ("class",) if in_article else ("class", "id")
    keywords = (
        re.findall("[a-z]+", _get_attribute_keywords(element, *attribute_names))
        if element.attributes
        else ()
    )
    if element.tag == "form" or not BOILERPLATE_NAMES.isdisjoint(keywords):
        return True
    if element.tag == "header" or "header" in keywords:
        return not (in_article and has_heading)
    is_link_dense = element.link_length > MAX_LINK_DENSITY * element.length
    return is_link_dense and element.tag in BLOCK_TAGS and not in_article
