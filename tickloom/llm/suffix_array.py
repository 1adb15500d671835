"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for the text of a single task.

Only suffixes at cover positions (7 in every 32) are ranked up front. The rest are sorted one bucket at a time,
comparing at most 32 bytes: for any two positions, some shift below 32 moves both into the cover, where the ranks
determine the order regardless of the length of the common prefix.
"""

from collections.abc import Iterator

import numpy as np

from tickloom.llm import arrays

PERIOD = 32
# Every residue modulo the period is the difference of two of these values.
COVER = (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 1 << 16

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
_SHIFT_IN_COVER = _IN_COVER[(np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD]
# For each pair of residues, the smallest shift that moves both into the cover.
_COMMON_SHIFT = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER[None]).argmax(axis=2)
_SPLITTER_SAMPLES = 64


def sliding_integer_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``data`` as overlapping integers, one starting at each byte offset."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


class _SuffixOrder:
    """Partially sorted suffixes. ``is_first`` marks the start of each tie group; ``tied`` indexes the tied suffixes."""

    def __init__(self, positions: np.ndarray, keys: np.ndarray):
        self.positions = positions.copy()
        self.is_first = np.ones(len(positions), bool)
        self.tied = np.arange(len(positions))
        self._sort(keys)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by ``keys``, which holds one 32-bit key per tied suffix."""
        self._sort(np.cumsum(self.is_first[self.tied]) << 32 | keys)

    def _sort(self, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        self.positions[self.tied] = self.positions[self.tied[order]]
        self.is_first[self.tied] = is_first = arrays.changes(keys[order])
        self.tied = self.tied[~(is_first & np.roll(is_first, -1))]


class SuffixSorter:
    """Sorts any subset of the suffixes of ``text``, storing only the text and the ranks of the cover suffixes."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        padded = np.concatenate([text, np.zeros(PERIOD + 8, np.uint8)])
        self._eight_bytes = sliding_integer_view(padded, ">u8")
        self._four_bytes = sliding_integer_view(padded, ">u4")
        self._rank_cover()

    def _by_first_period(self, positions: np.ndarray) -> _SuffixOrder:
        ordering = _SuffixOrder(
            positions, self._eight_bytes[positions].astype(np.uint64)
        )
        for depth in range(8, PERIOD, 4):
            ordering.refine(self._four_bytes[ordering.positions[ordering.tied] + depth])
        return ordering

    def _rank_cover(self) -> None:
        """Rank the cover suffixes by prefix doubling. A cover position shifted by whole periods stays in the cover."""
        sample = (np.arange(0, self._size, PERIOD)[:, None] + COVER).ravel()
        ordering = self._by_first_period(sample[sample < self._size])
        self._ranks = np.zeros(len(sample), np.int32)
        depth = PERIOD
        while True:
            self._ranks[self._place(ordering.positions)] = np.cumsum(ordering.is_first)
            if not len(ordering.tied):
                return
            ordering.refine(
                self._rank(ordering.positions[ordering.tied] + depth) + depth
            )
            depth *= 2

    @staticmethod
    def _place(positions: np.ndarray) -> np.ndarray:
        return positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up 1-based ranks. Past the end of the text, ranks decrease from 0 so that shorter suffixes sort first."""
        ranks = self._ranks.take(self._place(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - positions)

    def _sort_bucket(self, positions: np.ndarray) -> np.ndarray:
        ordering = self._by_first_period(positions)
        # Quicksort all remaining tie groups at once. Each comparison takes two rank lookups.
        while len(ordering.tied):
            tied = ordering.positions[ordering.tied]
            starts, sizes = arrays.runs(ordering.is_first[ordering.tied])
            pivots = np.repeat(tied[starts + sizes // 2], sizes)
            shift = _COMMON_SHIFT[tied % PERIOD, pivots % PERIOD]
            ordering.refine(
                np.sign(self._rank(tied + shift) - self._rank(pivots + shift)) + 1
            )
        return ordering.positions

    def sorted_buckets(
        self, positions: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in buckets. Suffixes with the same 8-byte prefix share a bucket."""
        prefixes = self._eight_bytes[positions].astype(np.uint64)
        sample = np.sort(prefixes[:: max(1, bucket_suffixes // _SPLITTER_SAMPLES)])
        splitters = np.unique(sample[_SPLITTER_SAMPLES::_SPLITTER_SAMPLES])
        buckets = np.searchsorted(splitters, prefixes).astype(np.int32)
        for bucket in np.flatnonzero(np.bincount(buckets)):
            yield self._sort_bucket(positions[buckets == bucket])

    def continues(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix shares its first ``length`` bytes (at least 8) with the previous suffix."""
        matches = np.arange(1, len(suffixes))
        for depth in (length - 8, *range(0, length - 8, 8)):
            matches = matches[
                self._eight_bytes[suffixes[matches] + depth]
                == self._eight_bytes[suffixes[matches - 1] + depth]
            ]
        return np.bincount(matches, minlength=len(suffixes)) > 0
