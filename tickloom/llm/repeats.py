"""Exact substring deduplication across documents (Lee et al., 2022), using suffix arrays built per block.

Documents are partitioned into shards once. Four stages follow, with a shuffle after each except the last:

1. Each shard reports its anchors and is told which ones also occur in another shard. A window with any other
   anchor cannot occur elsewhere, so its suffix does not need to be shuffled.
2. The remaining suffixes are shuffled to their anchor's block as overlapping fragments, deduplicated per shard.
   Suffixes that start with the same window are therefore co-located in one block.
3. Each block sorts its suffixes with a difference cover. Identical windows are then adjacent, and the one with
   the smallest ``doc_id`` is kept.
4. Each shard sorts the suffixes that may be duplicated locally, propagates each removal to identical windows,
   and removes them all.

Hashes only determine where a suffix is sorted. Every removal is based on an exact byte comparison.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.anchors import Stretches, find_window_spans, explode_windows
from tickloom.llm.frames import text_bytes
from tickloom.llm.parcels import RecordCodec
from tickloom.llm.suffix_array import SuffixSorter
from tickloom.models.shipping import ship_package
from tickloom.operators.joins import shuffle_partitions
from tickloom.sources.scratch import materialize

MIN_BYTES = 50
SHARD_BYTES = 4 << 20
# Above this many occurrences, an anchor's windows are distributed individually across all blocks to avoid skew.
HOT_ANCHOR_THRESHOLD = 100_000
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
# Anchor scope (the "reach" field): local to one shard, shared by several, or both shared and hot.
_OWN, _SHARED, _HOT = range(3)

_OCCURRENCE_CODEC = RecordCodec({"tag": np.uint32, "occurrences": np.uint32})
# One response per occurrence record, in the same order, so responses don't need to include the anchor.
_RESPONSE_CODEC = RecordCodec({"reach": np.uint8})
_FRAGMENT_CODEC = RecordCodec(
    {"doc_id": np.int64, "start": np.uint32, "windows": np.uint16}, has_text=True
)
_REMOVAL_CODEC = RecordCodec({"start": np.uint32, "windows": np.uint32})
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


class _Shard:
    """A shard's texts, concatenated in a deterministic order so that byte offsets are the same in every stage."""

    def __init__(self, docs: pa.Table, window_size: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["shard"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.length = window_size
        text, self.offsets = arrays.from_binary_array(docs["text"])
        self.data = np.concatenate([text, np.zeros(2 * window_size, np.uint8)])

    def stretches(self) -> Stretches:
        return find_window_spans(self.data, self.offsets, self.length)

    def ids(self) -> np.ndarray:
        return self.doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()

    def fragments(self, spans: Stretches) -> pa.Array:
        """Return the bytes covered by each span's windows."""
        sizes = spans.windows + self.length - 1
        rows = sliding_window_view(self.data, sizes.max(initial=1))[spans.start]
        return arrays.to_binary_array(
            rows[np.arange(rows.shape[1]) < sizes[:, None]],
            arrays.lengths_to_offsets(sizes),
        )

    def distinct(self, spans: Stretches) -> Stretches:
        """Deduplicate spans by content, keeping the first occurrence, which belongs to the earliest document."""
        fragment_ids = self.fragments(spans).dictionary_encode().indices.to_numpy()
        return spans.take(arrays.changes(np.maximum.accumulate(fragment_ids)))


def _min_rank_per_window(
    fragments: pa.Array, ranks: np.ndarray, window_size: int
) -> np.ndarray:
    """Given a rank for each window of each fragment, return the minimum rank among windows with the same bytes."""
    encoded = fragments.dictionary_encode()
    fragment_ids, (text, offsets) = (
        encoded.indices.to_numpy(),
        arrays.from_binary_array(encoded.dictionary),
    )
    window_counts = np.diff(offsets) - window_size + 1
    positions = arrays.concat_ranges(offsets[fragment_ids], window_counts[fragment_ids])
    min_ranks = np.full(len(text), ranks.max(initial=0))
    np.minimum.at(min_ranks, positions, ranks)
    sorter = SuffixSorter(text)
    for suffixes in sorter.sorted_buckets(
        arrays.concat_ranges(offsets[:-1], window_counts)
    ):
        run_starts, run_lengths = arrays.runs(~sorter.continues(suffixes, window_size))
        min_ranks[suffixes] = np.repeat(
            np.minimum.reduceat(min_ranks[suffixes], run_starts), run_lengths
        )
    return min_ranks[positions]


def _ranks(doc_ids: np.ndarray) -> np.ndarray:
    return np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side deduplication steps, each of which processes one shard or block."""

    length: int
    blocks: int
    hot_anchor: int

    def _address(self, anchors: np.ndarray) -> np.ndarray:
        """Pack each anchor's block into the high 32 bits, and a tag that is nearly unique in that block into the low 32."""
        return ((anchors >> 32) % self.blocks << 32 | anchors & 0xFFFFFFFF).astype(
            np.int64
        )

    def report_anchors(self, docs: pa.Table) -> pa.Table:
        shard = _Shard(docs, self.length)
        addresses, counts = np.unique(
            self._address(shard.stretches().anchor), return_counts=True
        )
        return _OCCURRENCE_CODEC.pack(
            shard.number, addresses >> 32, tag=addresses, occurrences=counts
        )

    def find_shared_anchors(self, messages: pa.Table) -> pa.Table:
        records = _OCCURRENCE_CODEC.unpack(messages)
        _, anchor_ids, shard_counts = np.unique(
            records["tag"], return_inverse=True, return_counts=True
        )
        is_hot = np.bincount(anchor_ids, records["occurrences"]) > self.hot_anchor
        scope = np.select([shard_counts == 1, is_hot], [_OWN, _HOT], _SHARED)
        return _RESPONSE_CODEC.pack(
            messages["receiver"][0].as_py(), records["sender"], reach=scope[anchor_ids]
        )

    def send_fragments(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        shard = _Shard(docs, self.length)
        spans = shard.stretches()
        _, anchor_ids = np.unique(self._address(spans.anchor), return_inverse=True)
        scope = _RESPONSE_CODEC.unpack(messages)["reach"][anchor_ids]
        shared_spans, hot_spans = (
            shard.distinct(spans.take(scope == value)) for value in (_SHARED, _HOT)
        )
        hot_windows = shard.distinct(
            explode_windows(hot_spans, shard.data, self.length)
        )
        outgoing = Stretches(*map(np.concatenate, zip(shared_spans, hot_windows)))
        fields = {
            "doc_id": shard.ids()[outgoing.row],
            "start": outgoing.start,
            "windows": outgoing.windows,
        }
        return _FRAGMENT_CODEC.pack(
            shard.number,
            self._address(outgoing.anchor) >> 32,
            **fields,
            text=shard.fragments(outgoing),
        )

    def find_losses(self, messages: pa.Table) -> pa.Table:
        records = _FRAGMENT_CODEC.unpack(messages)
        fragments = arrays.to_binary_array(
            records["text"],
            arrays.lengths_to_offsets(records["windows"] + self.length - 1),
        )
        ranks = np.repeat(_ranks(records["doc_id"]), records["windows"])
        is_duplicate = _min_rank_per_window(fragments, ranks, self.length) < ranks
        duplicates = arrays.concat_ranges(
            records["sender"] << 32 | records["start"], records["windows"]
        )[is_duplicate]
        run_starts, run_lengths = arrays.runs(
            arrays.changes(duplicates - np.arange(len(duplicates)))
        )
        return _REMOVAL_CODEC.pack(
            messages["receiver"][0].as_py(),
            duplicates[run_starts] >> 32,
            start=duplicates[run_starts],
            windows=run_lengths,
        )

    def _lost_windows(
        self, shard: _Shard, removals: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Return the start offsets of windows that also occur in an earlier document, in this or any other shard."""
        # Ranks are doubled so that rank - 1 can represent an unspecified earlier document.
        doc_ranks = np.repeat(2 * _ranks(shard.ids()), np.diff(shard.offsets))
        min_ranks = doc_ranks.copy()
        min_ranks[arrays.concat_ranges(removals["start"], removals["windows"])] -= 1
        spans = shard.stretches()
        _, anchor_ids, counts = np.unique(
            spans.anchor, return_inverse=True, return_counts=True
        )
        spans = spans.take(counts[anchor_ids] > 1)
        positions = arrays.concat_ranges(spans.start, spans.windows)
        min_ranks[positions] = _min_rank_per_window(
            shard.fragments(spans), min_ranks[positions], self.length
        )
        return np.flatnonzero(min_ranks < doc_ranks)

    def cut(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        shard = _Shard(docs, self.length)
        offsets = shard.offsets
        duplicates = self._lost_windows(shard, _REMOVAL_CODEC.unpack(messages))
        row = np.searchsorted(offsets, duplicates, "right") - 1
        run_starts, run_lengths = arrays.runs(
            arrays.changes(row) | (duplicates > np.roll(duplicates, 1) + self.length)
        )
        start = duplicates[run_starts]
        end = duplicates[run_starts + run_lengths - 1] + self.length
        row = row[run_starts]

        list_offsets = np.searchsorted(row, np.arange(len(offsets)))
        removed_spans = pa.StructArray.from_arrays(
            [start - offsets[row], end - offsets[row]], ["start", "end"]
        )
        kept_bytes = np.delete(shard.data, arrays.concat_ranges(start, end - start))
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    list_offsets.astype(np.int32), removed_spans
                ),
                "kept": arrays.to_binary_array(
                    kept_bytes,
                    offsets - arrays.lengths_to_offsets(end - start)[list_offsets],
                ),
            }
        )


def assign_shards(
    docs: DataFrame, shard_bytes: int, row_bytes: int
) -> tuple[DataFrame, int]:
    """Return ``doc_id``, ``text`` and ``shard`` for each row, and the shard count. ``row_bytes`` is the per-row overhead.

    Rows are hash-partitioned by content. If the duplicates of one row would overflow a shard, rows are partitioned
    by a generated row id instead. The ids are materialized first so that task retries assign the same shards.
    """
    texts_df = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    shard_key = F.xxhash64("doc_id", "text")
    row_size = F.length("text") + row_bytes
    key_stats_df = texts_df.groupBy(shard_key).agg(
        F.sum(row_size).alias("size"), F.count("*").alias("rows")
    )
    total_bytes, max_duplicate_bytes = key_stats_df.agg(
        F.sum("size"), F.max(F.when(F.col("rows") > 1, F.col("size")))
    ).first()
    if (max_duplicate_bytes or 0) > shard_bytes:
        texts_df = materialize(
            texts_df.withColumn("place", F.monotonically_increasing_id())
        )
        shard_key = F.xxhash64("place")
    num_shards = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil((total_bytes or 0) / shard_bytes),
    )
    return (
        texts_df.select(
            "doc_id", "text", F.pmod(shard_key, F.lit(num_shards)).alias("shard")
        ),
        num_shards,
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring of ``text`` that also occurs in a document with a smaller ``doc_id``.

    Each output row has only ``doc_id``, ``n_bytes``, ``removed`` (maximal removed spans, as end-exclusive UTF-8
    offsets) and ``kept`` (the remaining bytes; a removal may split a character). Substrings are matched against the
    original input and never cross documents. Duplicates within a document, or among rows with the same id, are kept.
    A null text is treated as empty, and a null ``doc_id`` sorts last. Other columns are ignored, and empty input
    gives empty output.

    A task holds about ``shard_bytes`` of text at a time, or one whole document if that is larger. Neither
    ``shard_bytes`` nor ``hot_anchor`` affects the result.
    """
    if not 16 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be from 16 to 10,000.")
    ship_package(docs.sparkSession)
    sharded_df, num_shards = assign_shards(docs, shard_bytes, min_bytes)
    tasks = _DedupTasks(min_bytes, num_shards, hot_anchor)

    # All three consumers of the shards reuse this shuffle.
    shards = sharded_df.repartition("shard").groupBy("shard")
    occurrences_df = shards.applyInArrow(
        lambda rows: tasks.report_anchors(rows), _OCCURRENCE_CODEC.schema
    )
    responses_df = occurrences_df.groupBy("receiver").applyInArrow(
        lambda messages: tasks.find_shared_anchors(messages), _RESPONSE_CODEC.schema
    )
    cogrouped = shards.cogroup(responses_df.groupBy("receiver"))
    fragments_df = cogrouped.applyInArrow(
        lambda rows, messages: tasks.send_fragments(rows, messages),
        _FRAGMENT_CODEC.schema,
    )
    removals_df = fragments_df.groupBy("receiver").applyInArrow(
        lambda messages: tasks.find_losses(messages), _REMOVAL_CODEC.schema
    )
    return shards.cogroup(removals_df.groupBy("receiver")).applyInArrow(
        lambda rows, messages: tasks.cut(rows, messages), _RESULT_SCHEMA
    )
