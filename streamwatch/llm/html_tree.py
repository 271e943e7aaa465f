"""Lenient HTML parser that produces a list of text parts and the elements that span them.

Follows the HTML standard wherever it determines which element a piece of text belongs to: raw text
in scripts, void elements, implied end tags and unmatched end tags. Parsing is iterative and runs in
time linear in the page size, even for deeply nested or malformed markup.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64

# Element categories from the HTML standard that affect tree structure or text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
    """.split())
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe noscript noembed noframes".split()
}

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "a": (("a",), ("td", "th")),
}

_ANY_BLOCK = "any block"

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
# Truncate to eight digits, which already exceeds the Unicode range. Python raises an error when
# parsing an integer with thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(slots=True)
class Element:
    """An HTML element that spans ``parts[first:end]`` of its page."""

    tag: str
    raw_attributes: str
    first: int
    end: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    has_landmark: bool = False
    """Whether the element is or contains a ``main`` or an ``h1``."""
    digest: xxh3_64 = field(default_factory=xxh3_64)
    """Hash of the tag, text and children. Excludes attributes, which vary across a site's pages."""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse the attributes of a start tag, lowercasing names and values."""
    matches = _ATTRIBUTE.findall(raw_attributes.lower())
    return {name: "".join(value_groups) for name, *value_groups in reversed(matches)}


class Page:
    """A parsed page: decoded text ``parts`` and ``elements``, both in document order.

    A space is inserted into ``parts`` at every block boundary.
    """

    def __init__(self, html: str) -> None:
        self.parts: list[str] = []
        self.elements = [Element("", "", 0)]
        self._open = self.elements.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos, tag = markup.end(), (markup[2] or "").lower()
            if markup[1]:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).end()
            elif tag:
                self._start_tag(tag, markup[3])
        self._add_text(html[pos:])
        self._close_from(1)
        self.elements[0].end = len(self.parts)

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text))
            self.parts.append(text)
            if trimmed := text.strip():
                self._open[-1].n_chars += len(trimmed)
                self._open[-1].digest.update(trimmed.encode())

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close_from(self._depth("p"))
        if tag in _IMPLIED_ENDS:
            close_depth, scope_depth = (
                max(map(self._depth, tags)) for tags in _IMPLIED_ENDS[tag]
            )
            if close_depth > scope_depth and (
                tag in BLOCK_TAGS or close_depth > self._depth(_ANY_BLOCK)
            ):
                self._close_from(close_depth)
        if tag in BLOCK_TAGS or tag == "br":
            self.parts.append(" ")
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag in ("svg", "math")
        ):
            return
        element = Element(
            tag, raw_attributes, len(self.parts), has_landmark=tag in ("main", "h1")
        )
        for key in _tag_lookup_keys(tag):
            self._depths[key].append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def _end_tag(self, tag: str) -> None:
        depth = (
            max(map(self._depth, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth(tag)
        )
        if tag in _FORMATTING_TAGS and depth < self._depth(_ANY_BLOCK):
            return
        self._close_from(depth)
        if not depth and tag in ("p", "br"):
            self.parts.append(" ")

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open ``tag``, or zero if none is open."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            element = self._open.pop()
            for key in _tag_lookup_keys(element.tag):
                self._depths[key].pop()
            element.end = len(self.parts)
            element.digest.update(f"<{element.tag}>".encode())
            if element.tag == "a":
                element.n_link_chars = element.n_chars
            elif element.tag in BLOCK_TAGS:
                self.parts.append(" ")
            if element.n_chars:
                parent = self._open[-1]
                parent.n_chars += element.n_chars
                parent.n_link_chars += element.n_link_chars
                parent.has_landmark |= element.has_landmark
                parent.digest.update(element.digest.digest())


def _tag_lookup_keys(tag: str) -> tuple[str, ...]:
    return (tag, _ANY_BLOCK) if tag in BLOCK_TAGS else (tag,)
