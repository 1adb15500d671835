"""NumPy views of the texts in one task."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

UPPER, LOWER, MARK, DIGIT = 1, 2, 4, 8
LETTER = UPPER | LOWER
# Unicode general categories. Letters without case count as lower case.
_CLASSES = {
    "Lu": UPPER,
    "Lt": UPPER,
    "Ll": LOWER,
    "Lm": LOWER,
    "Lo": LOWER,
    "Mn": MARK,
    "Mc": MARK,
    "Nd": DIGIT,
}
# No letter or digit lies beyond the first four planes.
_LAST_LETTER = 0x3FFFF

BATCH_CHARS, BATCH_TEXTS = 200_000, 4_096


class CharacterTables(NamedTuple):
    """By code point: its class, its lower case, and its lower case without accents."""

    classes: np.ndarray
    lower: np.ndarray
    plain: np.ndarray


@cache
def character_tables() -> CharacterTables:
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    classes[:_LAST_LETTER] = [
        _CLASSES.get(unicodedata.category(chr(code)), 0) for code in range(_LAST_LETTER)
    ]
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    plain = lower.copy()
    for code in np.flatnonzero(classes == UPPER).tolist():
        small = chr(code).lower()[0]
        lower[code] = ord(small)
        plain[code] = plain[ord(small)] = ord(unicodedata.normalize("NFD", small)[0])
    return CharacterTables(classes, lower, plain)


def text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Whole texts in order, few enough at a time for arrays with an entry per character."""
    batch: list[str] = []
    size = 0
    for text in texts:
        batch.append(text.as_py())
        size += len(batch[-1])
        if size >= BATCH_CHARS or len(batch) == BATCH_TEXTS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end, each between two line breaks of its own, and the offsets that bound them."""
    joined = "".join(f"\n{text}\n" for text in texts)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        [len(text) + 2 for text in texts]
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where parts of these lengths start when laid end to end, and last where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin where ``is_first`` is true."""
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data``, cut at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary_array``."""
    values = values.cast(pa.large_binary())
    whole = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(whole):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = whole.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(whole) + 1, 8 * whole.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
