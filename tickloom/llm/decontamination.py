"""Benchmark contamination detection using word-level multi-pattern search (Wu and Manber, 1994)."""

import math
import string
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import document_key, text_bytes, with_struct_fields
from tickloom.models.shipping import ship_package
from tickloom.operators.joins import unique_column_name
from tickloom.sources.scratch import materialize

WINDOW_WORDS = 10
# Amount of benchmark text to broadcast and index per pass. The index takes about six times as much memory.
SLICE_BYTES = 16 << 20
_BLOCK_WORDS = 3
_SLOTS_PER_WORD = 4
_END_OF_BUCKET = -1

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class WuManber:
    """Multi-pattern matcher for all windows of ``width`` consecutive words in the benchmark items.

    The shift table maps the last block of words in the current window to how far the search can advance without
    missing a match. When the shift is 0, the block's hash bucket lists the candidate windows to compare.
    """

    def __init__(self, items: Sequence[tuple[str | None, list[bytes]]], width: int):
        self.width = width
        self._block = min(_BLOCK_WORDS, (width + 1) // 2)
        self._words = [word for _, words in items for word in words]
        self._item_ids = [item_id for item_id, _ in items]
        self._item_ends: list[int] = []
        self._slots = _SLOTS_PER_WORD * len(self._words) + 1
        self._shift = array("H", [width - self._block + 1]) * self._slots
        # Buckets are linked lists of window end offsets: _first maps a slot to its head, _next an offset to its successor.
        self._first = array("i", [_END_OF_BUCKET]) * self._slots
        self._next = array("i", [_END_OF_BUCKET]) * (len(self._words) + 1)
        start = 0
        for _, words in items:
            seen_windows = set()
            for end in range(start + self._block, start + len(words) + 1):
                slot = self._slot(self._words, end)
                self._shift[slot] = min(self._shift[slot], max(0, start + width - end))
                if (
                    end >= start + width
                    and (window := tuple(self._words[end - width : end]))
                    not in seen_windows
                ):
                    seen_windows.add(window)
                    self._next[end], self._first[slot] = self._first[slot], end
            start += len(words)
            self._item_ends.append(start)

    def _slot(self, words: list[bytes], end: int) -> int:
        return hash(tuple(words[end - self._block : end])) % self._slots

    def search(self, words: list[bytes]) -> Iterator[tuple[int, str | None]]:
        """Yield the starting word position and benchmark item ID of each match."""
        width = end = self.width
        while end <= len(words):
            slot = self._slot(words, end)
            if shift := self._shift[slot]:
                end += shift
                continue
            window = words[end - width : end]
            candidate_end = self._first[slot]
            while candidate_end != _END_OF_BUCKET:
                if self._words[candidate_end - width : candidate_end] == window:
                    yield end - width, self._item_ids[
                        bisect_right(self._item_ends, candidate_end - 1)
                    ]
                candidate_end = self._next[candidate_end]
            end += 1


def _build_searchers(
    items: Iterable[tuple[str | None, bytes]], window_words: int
) -> list[WuManber]:
    """Build one searcher per window width, so short items don't limit the shift distance for longer ones."""
    items_by_width, vocabulary = defaultdict(list), {}
    for item_id, text in items:
        if words := [vocabulary.setdefault(word, word) for word in _words(text)]:
            items_by_width[min(window_words, len(words))].append((item_id, words))
    return [WuManber(group, width) for width, group in items_by_width.items()]


def _search_text(
    text: bytes, searchers: Sequence[WuManber]
) -> tuple[int, list[int], list[str]]:
    words = _words(text)
    hit_words = set()
    item_ids = set()
    for searcher in searchers:
        for start, item_id in searcher.search(words):
            hit_words.update(range(start, start + searcher.width))
            item_ids.add(item_id)
    return len(words), sorted(hit_words), sorted(item_ids - {None})


def _find_hits(items: DataFrame, window_words: int) -> Column:
    """Broadcast one benchmark slice and return a struct column of its matches in ``text``."""
    ship_package(items.sparkSession)
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        [(item_id, bytes(text)) for item_id, text in items.collect()]
    )

    @F.arrow_udf("n_words bigint, hit_words array<int>, item_ids array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searchers = _build_searchers(broadcast_items.value, window_words)
        for texts in batches:
            yield pa.array(
                [_search_text(text.as_py(), searchers) for text in texts], _HITS_TYPE
            )

    return search(text_bytes())


def _split_benchmark(
    items: DataFrame, slice_bytes: int, depth: int = 0
) -> list[DataFrame]:
    """Recursively hash-partition the items until each slice fits in ``slice_bytes`` or holds a single item."""
    item_count, total_bytes = items.agg(F.count("*"), F.sum(F.length("text"))).first()
    if item_count <= 1 or total_bytes <= slice_bytes:
        return [items]
    num_slices = math.ceil(1.1 * total_bytes / slice_bytes)
    slice_id = F.pmod(F.xxhash64("item_id", "text", F.lit(depth)), F.lit(num_slices))
    return [
        df
        for i in range(num_slices)
        for df in _split_benchmark(items.filter(slice_id == i), slice_bytes, depth + 1)
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Annotate each document (``doc_id``, ``text``) with its matches against ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The added columns are
    ``n_words``, ``hit_words`` (sorted, zero-based positions of the words covered by any matching window) and
    ``item_ids`` (distinct IDs of the matching items, sorted as strings).

    Null or empty text has no words, in both documents and items. An item with a null ID contributes to ``hit_words``
    but not ``item_ids``, and an empty benchmark matches nothing. Each input row, including duplicates, produces one
    output row, so empty input gives empty output. Existing columns are preserved unless an added column replaces them.

    A benchmark that fits in ``slice_bytes`` takes one pass and no shuffle. A larger one takes one pass per slice and
    one join, with the same result.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    first_slice, *remaining_slices = _split_benchmark(items, slice_bytes)
    annotated = with_struct_fields(docs, _find_hits(first_slice, window_words))
    if not remaining_slices:
        return annotated

    key_col = unique_column_name(docs, "key")
    extra_col = unique_column_name(docs, "more")
    keyed = docs.select(document_key().alias(key_col), "text")
    hit_cols = ("hit_words", "item_ids")
    hits_per_slice = [
        materialize(
            with_struct_fields(keyed, _find_hits(df, window_words))
            .filter(F.size("hit_words") > 0)
            .select(key_col, *hit_cols)
        )
        for df in remaining_slices
    ]
    hits_agg = F.struct(
        *(F.flatten(F.collect_set(name)).alias(name) for name in hit_cols)
    )
    extra_hits = (
        reduce(DataFrame.union, hits_per_slice)
        .groupBy(key_col)
        .agg(hits_agg.alias(extra_col))
    )
    merged = {
        name: F.coalesce(
            F.sort_array(F.array_union(name, F.col(extra_col)[name])), name
        )
        for name in hit_cols
    }
    return (
        annotated.join(extra_hits, document_key() == F.col(key_col), "left")
        .withColumns(merged)
        .drop(key_col, extra_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents in which ``find_contamination`` finds no matches, with all columns unchanged."""
    annotated = find_contamination(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"),
        benchmark,
        window_words,
    )
    return annotated.filter(F.size("hit_words") == 0).select("row.*")
