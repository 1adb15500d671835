"""Main content extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path, giving it high text length and punctuation counts, in total and per block.
These four features are combined into one score per path and smoothed over the path tree, so headings and lists
inherit score from neighboring paragraphs. Paths that score close to the page's maximum are kept as content.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import text_or_empty
from tickloom.llm.html_blocks import LAYOUT_TAGS, Block, Element, parse_blocks
from tickloom.models.shipping import ship_package

THRESHOLD = 0.5
# Score decay factors for crossing a region boundary, outside and inside an article element.
_DECAY, _DECAY_IN_ARTICLE = 0.4, 0.9
# Weights for text outside the article element, outside the title region, and in comment-like entries.
_OUTSIDE_ARTICLE = 0.1
_AWAY_FROM_TITLE = 0.25
_IN_ENTRIES = 0.1
_MIN_NON_LINK_RATIO = 0.25
_SIGNATURE_CHARS, _PARAGRAPH_CHARS = 50, 80
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tags and label keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead banner footer contentinfo copyright "
    "sidebar complementary widget related share social notice cookie cookies consent newsletter subscribe popup "
    "modal dialog alert ad ads advert adverts advertisement sponsor sponsored promo "
    "comment comments reply replies".split()
)
# A header is site boilerplate unless it is nested in one of these tags or its label contains one of these words.
_CONTENT_WORDS = frozenset("article main section entry post story".split())


class _Page:
    """A parsed page, with regions inferred from its markup and a tag path ID for each element."""

    def __init__(self, html: str):
        self.elements, blocks = parse_blocks(html)
        boilerplate = self._furniture(blocks)
        self.blocks = [block for block in blocks if block.element not in boilerplate]
        self._size = self._totals(
            self.blocks, lambda block: len(block.text) - block.linked
        )
        self.article = self._within(
            el for el in self.elements if el.tag == "article" and self._size[el]
        )
        self.titled = self._within(self._title_regions())
        self.path = self._paths()
        self.entries = self._within(self._signed_entries())

    def _totals(
        self, blocks: list[Block], metric: Callable[[Block], int]
    ) -> dict[Element, int]:
        totals = dict.fromkeys(self.elements, 0)
        for block in blocks:
            totals[block.element] += metric(block)
        for element in reversed(self.elements[1:]):
            totals[element.parent] += totals[element]
        return totals

    def _within(self, roots: Iterable[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self.elements if subtree_elements else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _furniture(self, blocks: list[Block]) -> set[Element]:
        text_lengths = self._totals(
            blocks, lambda block: len(block.text) - block.linked
        )
        title_counts = self._totals(blocks, lambda block: block.element.tag == "h1")
        content_elements = self._within(
            el for el in self.elements if el.tag in _CONTENT_WORDS
        )

        def is_boilerplate(element: Element) -> bool:
            words = {element.tag, *map(str.lower, _LABEL_WORD.findall(element.label))}
            if (
                "header" in words
                and element not in content_elements
                and words.isdisjoint(_CONTENT_WORDS)
            ):
                return True
            # A form or "has-sidebar" element with the title and most of the text is a page wrapper, so keep it.
            wraps_page = (
                title_counts[element]
                and 2 * text_lengths[element] > text_lengths[self.elements[0]]
            )
            return (
                element.tag in _BOILERPLATE_TAGS
                or not words.isdisjoint(_BOILERPLATE_WORDS)
            ) and not wraps_page

        return self._within(
            el
            for el in self.elements
            if el.tag not in ("html", "body", "main") and is_boilerplate(el)
        )

    def _title_regions(self) -> list[Element]:
        """Find each title's nearest ancestor with two paragraphs or half the text, unless it holds all the text."""
        paragraph_counts = self._totals(
            self.blocks,
            lambda block: len(block.text) - block.linked >= _PARAGRAPH_CHARS,
        )
        total_length = self._size[self.elements[0]]
        regions = []
        candidates = {
            block.element.parent for block in self.blocks if block.element.tag == "h1"
        }
        for element in (el for el in reversed(self.elements) if el in candidates):
            if paragraph_counts[element] < 2 and 2 * self._size[element] < total_length:
                candidates.add(element.parent)
            elif self._size[element] < total_length:
                regions.append(element)
        return regions

    def _paths(self) -> dict[Element, int]:
        """Assign tag path IDs. Elements share an ID if they and their ancestors have matching tags and labels.

        Unlabeled layout tags are ambiguous, so one that wraps the title or most of the text gets its own ID.
        """
        root, path_ids = self.elements[0], {}
        paths = {root: -1}
        for el in self.elements[1:]:
            is_inner = (
                el.label
                or el.tag == "section"
                or el.parent in self.article
                or el.parent in self.titled
            )
            is_dominant = (
                el.tag in LAYOUT_TAGS
                and not is_inner
                and 3 * self._size[el] > 2 * self._size[root]
            )
            key = paths[el.parent], el.tag, el.label, el in self.titled, is_dominant
            paths[el] = path_ids.setdefault(key, len(path_ids))
        return paths

    def _signed_entries(self) -> list[Element]:
        """Find likely user comments: elements on one tag path that all start with a short byline, e.g. name or date."""
        block_counts = self._totals(self.blocks, lambda block: 1)
        first_block: dict[Element, Block] = {}
        for block in self.blocks:
            element = block.element
            while element and element not in first_block:
                first_block[element], element = block, element.parent

        def has_byline(element: Element) -> bool:
            text = first_block[element].text
            tag = first_block[element].element.tag
            return (
                block_counts[element] > 1
                and len(text) < _SIGNATURE_CHARS
                and text[-1] not in ".!?"
                and tag[:1] != "h"
            )

        by_path = defaultdict(list)
        for element in (el for el in first_block if el.tag in ("div", "li", "article")):
            by_path[self.path[element]].append(element)
        return [
            el
            for group in by_path.values()
            if len(group) > 1 and all(map(has_byline, group))
            for el in group
        ]

    def weight(self, element: Element) -> float:
        """Return the score multiplier for this element, based on the regions that contain it."""
        weight = _IN_ENTRIES if element in self.entries else 1.0
        if element in self.titled or element in self.article:
            return weight
        return weight * (
            _OUTSIDE_ARTICLE
            if self.article
            else _AWAY_FROM_TITLE if self.titled else 1.0
        )

    def decay(self, element: Element) -> float:
        """Return the decay factor for scores propagated into or out of this element."""
        if element in self.entries:
            return 1.0 if element.parent in self.entries else _DECAY
        if element.tag not in LAYOUT_TAGS or element.tag == "header":
            return 1.0
        return _DECAY_IN_ARTICLE if element.parent in self.article else _DECAY


def _non_link_ratio(blocks: list[Block]) -> float:
    return 1 - sum(block.linked for block in blocks) / sum(
        len(block.text) for block in blocks
    )


def _is_menu(blocks: list[Block]) -> bool:
    """Classify a path with high link density as a menu, regardless of position. Linked titles are exempt."""
    return (
        blocks[0].element.tag not in ("h1", "h2")
        and _non_link_ratio(blocks) < _MIN_NON_LINK_RATIO
    )


def _content_score(blocks: list[Block]) -> float:
    """Return the geometric mean of a path's total and per-block text length and punctuation, excluding links."""
    length = sum(len(block.text) - block.linked for block in blocks)
    punct_count = 1 + _non_link_ratio(blocks) * sum(
        len(_PUNCTUATION.findall(block.text)) for block in blocks
    )
    return (
        length * (length / len(blocks)) * punct_count * (punct_count / len(blocks))
    ) ** 0.25


def _smooth_scores(page: _Page, scores: dict[int, float]) -> dict[int, float]:
    """Propagate scores up and down the tree, decaying at region boundaries, and keep the maximum per path."""
    smoothed = defaultdict(float, scores)
    edges = [
        (page.path[el], page.path[el.parent], page.decay(el), el.tag)
        for el in page.elements[1:]
    ]
    for path, parent, decay, _ in reversed(edges):
        smoothed[parent] = max(smoothed[parent], smoothed[path] * decay)
    for path, parent, decay, tag in edges:
        # Decay on leaving a cell isolates its siblings. No decay on entry, so tables within body text are kept.
        smoothed[path] = max(
            smoothed[path], smoothed[parent] * (1.0 if tag == "td" else decay)
        )
    return smoothed


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text blocks whose path scores at least ``threshold`` times the page's maximum, one per line."""
    page, by_path = _Page(html), defaultdict(list)
    for block in page.blocks:
        by_path[page.path[block.element]].append(block)
    scores = {
        path: _content_score(blocks) * page.weight(blocks[0].element)
        for path, blocks in by_path.items()
    }
    smoothed = _smooth_scores(page, scores)
    cutoff = threshold * max(scores.values(), default=0.0)
    content_paths = {
        path
        for path, blocks in by_path.items()
        if smoothed[path] >= cutoff > 0 and not _is_menu(blocks)
    }
    title_paths = {
        path for path, blocks in by_path.items() if blocks[0].element.tag == "h1"
    }
    if content_paths and content_paths.isdisjoint(title_paths):
        # The title is often one region above the body, so allow one extra decay step.
        content_paths |= {
            path for path in title_paths if smoothed[path] >= cutoff * _DECAY
        }
    return "\n".join(
        block.text for block in page.blocks if page.path[block.element] in content_paths
    )


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``text``: the main content of the full ``html``, without menus, ads, comments or other boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Null, empty or boilerplate-only pages give an empty string. Paths with tied scores are all kept.
    Pages, including duplicates, are processed independently with no shuffle, and empty input gives empty output.
    An existing ``text`` column is overwritten, and other columns are preserved.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), threshold) for html in htmls], pa.string()
        )

    return pages.withColumn("text", extract(text_or_empty("html")))
