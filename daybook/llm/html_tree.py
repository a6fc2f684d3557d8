"""Parse an HTML page into an element tree with a hash for each subtree.

Common cases of malformed markup are repaired as in browsers. Parsing is iterative and runs in time
linear in the page length, regardless of nesting depth.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import xxhash

from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Element categories from the HTML standard that are relevant to text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside br center details dialog div fieldset figcaption figure footer form
    header hgroup hr legend main menu nav section summary""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong sub sup tt u".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. `length`, `link_length` and `digest` cover its entire subtree."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element | None" = (
        None  # Nearest block-level ancestor, or itself if it is a block.
    )
    length: int = 0
    link_length: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


class ParsedPage:
    """A parsed HTML page, with `elements` in pre-order and `texts` as (element, text) pairs.

    A text of `None` marks a block boundary.
    """

    def __init__(self, markup: str):
        root = Element("", {}, None)
        root.block = root
        self.elements = [root]
        self.texts: list[tuple[Element, str | None]] = []
        self._current = root
        self._open: dict[str, list[Element]] = defaultdict(list)

        pos = 0
        while match := _MARKUP_PATTERN.search(markup, pos):
            self._add_text(markup[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not match[3].endswith("/"):
                end_tag_match = re.compile(
                    rf"</{tag}(?![^\s/>])", re.IGNORECASE
                ).search(markup, pos)
                pos = end_tag_match.start() if end_tag_match else len(markup)
            elif tag and tag not in _DOCUMENT_TAGS:
                self._start(tag, match[3])
        self._add_text(markup[pos:])
        while self._current is not root:
            self._close_current()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if text:
            self.texts.append((self._current, text))
        if stripped := text.strip():
            self._current.content.append(stripped)
            self._current.length += len(stripped)

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close_through(self._current.block)
        if tag in BLOCK_TAGS:
            self.texts.append((self._current, None))
        if tag in _VOID_TAGS or (
            tag not in BLOCK_TAGS and attribute_text.endswith("/")
        ):
            return
        attributes = _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
        element = Element(
            tag, {name: "".join(value) for name, *value in attributes}, self._current
        )
        element.block = element if tag in BLOCK_TAGS else self._current.block
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            element = self._open[tag][-1]
            if tag not in _FORMATTING_TAGS or element.block is self._current.block:
                self._close_through(element)
        elif tag in ("p", "br"):
            self.texts.append((self._current, None))

    def _close_through(self, element: Element) -> None:
        while self._current is not element.parent:
            self._close_current()

    def _close_current(self) -> None:
        element = self._current
        parent = self._current.parent
        # Exclude attributes from the hash: links, IDs and classes often vary within a template.
        serialized = "\0".join([element.tag, *element.content]).encode()
        element.digest = xxhash.xxh3_64_intdigest(serialized) >> 1
        parent.content.append(str(element.digest))
        parent.length += element.length
        parent.link_length += (
            element.length if element.tag == "a" else element.link_length
        )
        if element.tag in BLOCK_TAGS:
            self.texts.append((parent, None))
        self._open[element.tag].pop()
        self._current = parent
