"""Parse HTML into a tree of block elements and their text blocks. Missing end tags are tolerated."""

import re
import string
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level tags for page layout and for text structure.
LAYOUT_TAGS = frozenset(
    "html body main article section div center nav aside header footer form fieldset dialog menu td".split()
)
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption details summary "
    "table caption thead tbody tfoot tr th".split()
)
# Void elements, and elements whose content is not readable page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video select textarea button label".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "tr": {"p", "td", "th", "tr"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``label`` combines its class, role and id, with trailing digits stripped from the id."""

    parent: "Element | None"
    tag: str
    label: str


@dataclass(slots=True)
class Block:
    """The text between two block boundaries. ``linked`` is the number of characters inside links."""

    element: Element
    text: str
    linked: int


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _element_label(attributes: dict[str, str | None]) -> str:
    classes, role, element_id = (
        attributes.get(key) or "" for key in ("class", "role", "id")
    )
    return " ".join(f"{classes} {role} {element_id.rstrip(string.digits)}".split())


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element(None, "", "")]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        # Root tag of the subtree being skipped, and counts of the open tags in that subtree, including the root.
        self._unseen, self._open_unseen = "", Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._unseen:
                self.end_block()
        elif self._unseen:
            self._open_unseen[tag] += 1
        elif tag in _NON_CONTENT_TAGS or (
            attrs and tag not in ("html", "body") and _is_hidden(dict(attrs))
        ):
            self._unseen, self._open_unseen = tag, Counter({tag: 1})
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in _TEXT_TAGS or tag in LAYOUT_TAGS:
            self.end_block()
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._leave()
            self._enter(tag, _element_label(dict(attrs)) if attrs else "")

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen]:
                self._unseen = ""
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self.end_block()
            self._unseen, self._in_link = "", False
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._in_link:
                self._linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat "<![" as the start of a comment, as browsers do. The base class may raise an error on it.
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._current, text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _enter(self, tag: str, label: str) -> None:
        self._current = Element(self._current, tag, label)
        self.elements.append(self._current)
        self._open[tag] += 1

    def _leave(self) -> str:
        closed_tag, self._current = self._current.tag, self._current.parent
        self._open[closed_tag] -= 1
        return closed_tag


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block elements, under an unnamed root, and its text blocks, both in document order."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks
