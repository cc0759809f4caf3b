"""Parse possibly malformed HTML into text blocks linked to their enclosing elements."""

import re
from collections import Counter
from collections.abc import Callable
from html import unescape

# Elements that break the flow of text. All others, such as b or span, do not split a block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu
    nav noscript object ol p pre section select summary svg table tbody td template tfoot th thead
    tr ul video audio canvas""".split()
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Controls and embedded media: they may appear inside a paragraph, and their text is never content.
WIDGET_TAGS = frozenset(
    "audio button canvas label noscript object select svg template video".split()
)
# Inline elements that can wrap non-content text, such as a hidden hint.
INLINE_WRAPPER_TAGS = frozenset("a b em i ins small span strong".split())
# Maps a start tag to the open elements it implicitly closes because their end tags are optional.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
        | [!?][^>]*+>?
        | (?P<raw>script|style|title|textarea|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}
          (?:(?<=/)>|.*?(?:</(?P=raw)[^>]*+>?|\Z))
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# Used to truncate numeric character references: int() rejects thousands of digits, and eight digits
# already exceed the maximum code point.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """A block-level element, numbered in pre-order. Descendants span ``number + 1`` to ``last``."""

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", number: int
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.number = self.last = number

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last


class Page:
    """A parsed page: ``elements`` in document order and ``blocks`` as (element, text, link_chars).

    Character references are decoded and whitespace is collapsed; ``link_chars`` counts the
    characters inside links. The text of an element in ``INLINE_WRAPPER_TAGS`` is skipped, at most
    to the end of its block, if ``should_skip`` returns true for its attributes. Parsing is
    non-recursive and runs in linear time.
    """

    def __init__(self, html: str, should_skip: Callable[[str], bool]):
        self.elements = [Element("html", "", None, 0)]
        self.blocks: list[tuple[Element, str, int]] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._is_foreign, self._muting = should_skip, []
        position = 0
        for markup in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["tag"]:
                self._add_tag(
                    markup["tag"].lower(), markup["attributes"], bool(markup["end"])
                )
        self._add_text(html[position:])
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.last = max(element.parent.last, element.last)

    def _add_text(self, text: str) -> None:
        if text and not self._muting:
            self._parts.append(
                unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._linked += self._in_link and len(self._parts[-1].strip())

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in INLINE_WRAPPER_TAGS:
            self._follow_wrapper(tag, attributes, is_end_tag)
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._parts.append(" ")
        elif tag in BLOCK_TAGS:
            self._end_block()
            if is_end_tag:
                self._close(
                    self._current.tag
                    if {tag, self._current.tag} <= HEADING_TAGS
                    else tag
                )
            elif not (tag in WIDGET_TAGS and attributes.endswith("/")):
                self._start(tag, attributes)

    def _follow_wrapper(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        is_nested = tag in self._muting[-1:]
        if is_end_tag:
            if is_nested:
                self._muting.pop()
        elif not attributes.endswith("/"):
            if is_nested or (
                attributes and not self._muting and self._is_foreign(attributes)
            ):
                self._muting.append(tag)

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in WIDGET_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close(self._current.tag)
        self._current = Element(tag, attributes, self._current, len(self.elements))
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            self._open[self._current.tag] -= 1
            self._current, self._in_link = self._current.parent, False

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append((self._current, text, min(self._linked, len(text))))
        self._parts, self._linked, self._muting = [], 0, []
