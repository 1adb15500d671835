"""PII detection and masking using patterns, plus a skip-chain conditional random field (CRF) for what they miss.

The CRF tags tokens as names, secrets and personal numbers. Skip edges link distant mentions of a token, so one strong
context cue, such as "Dr. Okafor", propagates to every "Okafor" and "@okafor" in the same document.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.frames import text_or_empty
from tickloom.llm.pii_examples import generate_annotated_examples
from tickloom.llm.pii_graph import NUM_EDGE_KINDS, NUM_FEATURES, build_graph
from tickloom.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tickloom.llm.skip_chain import RandomField, fit_random_field
from tickloom.models.shipping import ship_package

TAGGED_KINDS = ("name", "secret", "number")
KINDS = (*PATTERN_KINDS, *TAGGED_KINDS)
MAX_EXAMPLES = 5_000
_LABELS = ("ordinary", *TAGGED_KINDS)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _fit(examples: Sequence[tuple[str, Sequence[Span]]]) -> RandomField:
    nodes, graph = build_graph([text for text, _ in examples])
    labels = np.zeros(len(nodes.row), np.intp)
    bounds = np.searchsorted(nodes.row, np.arange(len(examples) + 1))
    for (_, spans), first, last in zip(examples, bounds, bounds[1:]):
        for span in (
            candidate for candidate in spans if candidate.kind in TAGGED_KINDS
        ):
            in_span = (nodes.start[first:last] >= span.start) & (
                nodes.end[first:last] <= span.end
            )
            labels[first:last][in_span] = _LABELS.index(span.kind)
    return fit_random_field(graph, labels, len(_LABELS), NUM_FEATURES, NUM_EDGE_KINDS)


@cache
def standard_tagger() -> RandomField:
    """Return the default CRF for unannotated corpora, trained deterministically on synthetic sentences."""
    return _fit(generate_annotated_examples())


def fit_tagger(train_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> RandomField:
    """Train a CRF on up to ``max_examples`` hash-sampled rows, with ``text`` and ``spans`` as in ``find_pii``."""
    sample = (
        train_df.select(text_or_empty().alias("text"), "spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    return _fit([(text, spans or []) for text, spans in sample.collect()])


def find_spans(texts: Sequence[str], tagger: RandomField) -> list[list[Span]]:
    """Return each text's PII spans, sorted by start offset and then by kind in ``KINDS`` order."""
    text_spans = [find_pattern_spans(text) for text in texts]
    nodes, graph = build_graph(texts)
    labels = tagger.label(graph)

    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    is_matched = np.zeros(offsets[-1], bool)
    for offset, spans in zip(offsets, text_spans):
        for span in spans:
            is_matched[offset + span.start : offset + span.end] = True
    matched = np.flatnonzero(is_matched)
    text_starts = offsets[nodes.row]
    overlap = np.searchsorted(matched, text_starts + nodes.end) - np.searchsorted(
        matched, text_starts + nodes.start
    )
    labels[overlap == nodes.end - nodes.start] = 0

    run_starts, run_lengths = arrays.runs(arrays.changes(labels) | ~nodes.follows)
    for first, length in zip(
        run_starts[labels[run_starts] > 0], run_lengths[labels[run_starts] > 0]
    ):
        row = nodes.row[first]
        start = int(nodes.start[first])
        end = int(nodes.end[first + length - 1])
        has_open_paren = (
            texts[row][start - 1 : start] == "(" and ")" in texts[row][start:end]
        )
        text_spans[row].append(
            Span(_LABELS[labels[first]], start - has_open_paren, end)
        )
    return [
        sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))
        for spans in text_spans
    ]


def _with_spans(
    texts: pa.Array, tagger: RandomField
) -> Iterator[tuple[str, list[Span]]]:
    for batch in arrays.text_batches(texts):
        yield from zip(batch, find_spans(batch, tagger))


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_pii(docs: DataFrame, tagger: RandomField | None = None) -> DataFrame:
    """Add ``spans``: the PII detected in the full ``text``, as (kind, start, end) with code point offsets.

    All ``PATTERN_KINDS`` matches are included and may overlap. The tagger adds ``TAGGED_KINDS`` for tokens not covered
    by a match. Spans are sorted by start offset, with ties in ``KINDS`` order. Null or empty text has no spans.

    Rows, including duplicates, are processed independently with no shuffle, and empty input gives empty output.
    An existing ``spans`` column is overwritten, and other columns are preserved.
    """
    ship_package(docs.sparkSession)
    tagger = tagger or standard_tagger()

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _with_spans(texts, tagger)], _SPANS_TYPE)

    return docs.withColumn("spans", detect_spans(text_or_empty()))


def mask_pii(docs: DataFrame, tagger: RandomField | None = None) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged.

    No rows are dropped, null text stays null, and other columns are unchanged.
    """
    ship_package(docs.sparkSession)
    tagger = tagger or standard_tagger()

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        """Mask PII, returning null for unchanged texts to avoid sending most of them back to the JVM."""
        masked = [
            _mask_spans(text, spans) if spans else None
            for text, spans in _with_spans(texts, tagger)
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn("text", F.coalesce(mask(text_or_empty()), "text"))
