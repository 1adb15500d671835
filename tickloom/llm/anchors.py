"""Minimizers (Roberts et al., 2004): a key for each sliding byte window, usually shared by adjacent windows.

A window's anchor is the minimum hash of its substrings of about half its length. Equal windows have equal anchors.
"""

from typing import NamedTuple

import numpy as np

from tickloom.llm import arrays
from tickloom.llm.suffix_array import sliding_integer_view

_SLICE_BYTES = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Stretches(NamedTuple):
    """Spans of consecutive windows sharing an anchor: start offset, window count, text row index and anchor hash."""

    start: np.ndarray
    windows: np.ndarray
    row: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray) -> "Stretches":
        return Stretches(*(field[indexer] for field in self))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _MULTIPLIER
    hashes ^= hashes >> 32
    return hashes


def _anchor_bytes(window_size: int) -> int:
    return 8 * (window_size // 16)


def _max_windows_per_span(window_size: int) -> int:
    """Return the maximum number of windows in a span."""
    return window_size - _anchor_bytes(window_size) + 1


def _min_hashes(
    uint64_view: np.ndarray, num_windows: int, window_size: int
) -> np.ndarray:
    """Compute the anchors of the first ``num_windows`` windows."""
    num_candidates = _max_windows_per_span(window_size)
    hashes = np.zeros(num_windows + num_candidates - 1, np.uint64)
    for offset in range(0, _anchor_bytes(window_size), 8):
        hashes = _mix_hashes(hashes ^ uint64_view[offset : offset + len(hashes)])
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def split_window_spans(spans: Stretches, max_windows: int) -> Stretches:
    """Split spans so that each has at most ``max_windows`` windows."""
    num_parts = -(-spans.windows // max_windows)
    parents = spans.take(np.repeat(np.arange(len(num_parts)), num_parts))
    offsets = max_windows * arrays.concat_ranges(np.zeros_like(num_parts), num_parts)
    return parents._replace(
        start=parents.start + offsets,
        windows=np.minimum(max_windows, parents.windows - offsets),
    )


def find_window_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Stretches:
    """Return spans of all windows that fit within a single text. ``data`` needs ``window_size`` bytes of padding."""
    uint64_view = sliding_integer_view(data, "<u8")
    total_bytes = offsets[-1]
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for slice_start in range(0, total_bytes, _SLICE_BYTES):
        count = min(_SLICE_BYTES, total_bytes - slice_start)
        minimizers = _min_hashes(
            uint64_view[slice_start : slice_start + count + window_size - 8].copy(),
            count,
            window_size,
        )
        change_indices = np.flatnonzero(arrays.changes(minimizers))
        starts.append(slice_start + change_indices)
        anchors.append(minimizers[change_indices])
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    # Also split spans after each text's last window and at the start of the next text.
    start_limits = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    bounds = np.sort(
        np.concatenate([start[arrays.changes(anchor)], offsets, start_limits]),
        kind="stable",
    )
    bounds = bounds[arrays.changes(bounds)]
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    # Minimum hashes skew towards small values, so rehash the anchors to spread them over all bits.
    spans = Stretches(
        bounds[:-1],
        np.diff(bounds),
        row,
        _mix_hashes(anchor[np.searchsorted(start, bounds[:-1], "right") - 1]),
    )
    return split_window_spans(
        spans.take(spans.start < start_limits[row]), _max_windows_per_span(window_size)
    )


def explode_windows(spans: Stretches, data: np.ndarray, window_size: int) -> Stretches:
    """Return one span per window, using the hash of the full window as its anchor."""
    windows = split_window_spans(spans, 1)
    uint64_view = sliding_integer_view(data, "<u8")
    hashes = np.zeros(len(windows.start), np.uint64)
    for offset in (*range(0, window_size - 8, 8), window_size - 8):
        hashes = _mix_hashes(hashes ^ uint64_view[windows.start + offset])
    return windows._replace(anchor=hashes)
