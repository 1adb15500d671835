"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

The 64 bits are split into ``k + r`` blocks. Two fingerprints within Hamming distance ``k`` match on at least ``r``
blocks, so bucketing on every combination of ``r`` blocks guarantees that they share a bucket.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.components import connected_components
from tickloom.llm.frames import document_key, text_bytes
from tickloom.models.shipping import ship_package
from tickloom.operators.joins import salted_join, unique_column_name
from tickloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Maximum number of distinct fingerprints to compare pairwise in one bucket.
BUCKET_SIZE = 1_024
_BUCKET_KEY = ["mask", "bits"]
_BITS = 64
_SEED = 42
_SLICE_SHINGLES = 50_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SLICE_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _SLICE_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize each row's ``key`` and ``fingerprint`` so that later steps don't need to read the text."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return materialize(
        docs.select(
            document_key().alias("key"), fingerprint(text_bytes()).alias("fingerprint")
        )
    )


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return a bitmask per combination of blocks. Larger inputs get longer keys to limit chance collisions."""
    num_matching = 2
    while (
        2 ** (_BITS * num_matching // (num_matching + max_distance)) < num_fingerprints
    ):
        num_matching += 1
    num_blocks = num_matching + max_distance
    blocks = [
        sum(1 << bit for bit in range(offset, _BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [
        sum(combination) for combination in itertools.combinations(blocks, num_matching)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    masked = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return masked.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _refine_masks(varying_mask: Column, max_distance: int) -> Column:
    """Reapply pigeonhole blocking within a bucket: split its varying bits into blocks and return a mask per block."""
    single_bits = F.lit(
        (np.uint64(1) << np.arange(_BITS, dtype=np.uint64)).view(np.int64)
    )
    varying_bits = F.filter(single_bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, index: index % (max_distance + 1) == block
        )
        return F.aggregate(
            block_bits, F.bitwise_not(varying_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(max_distance)), build_mask)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` with ``right`` and return ``roots``, which maps each node to its component's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and yield a forest with the same components as the matching pairs."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        distinct, node_ids = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        bucket_ends = np.repeat(arrays.lengths_to_offsets(sizes)[1:], sizes)
        roots = np.arange(len(distinct))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            roots = _union_components(
                roots, node_ids[matches], node_ids[matches + offset]
            )
        has_parent = distinct != distinct[roots]
        yield pa.record_batch(
            {"a": distinct[has_parent], "b": distinct[roots[has_parent]]}
        )


def _find_links(
    entries: DataFrame, oversized: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges connecting each bucket's matches. ``oversized`` buckets are salted and only compared per salt."""
    num_salts = F.coalesce(F.ceil(2 * F.col("count") / bucket_size), F.lit(1))
    groups = entries.join(oversized, _BUCKET_KEY, "left").groupBy(
        *_BUCKET_KEY, F.pmod(F.xxhash64("fingerprint", "mask"), num_salts)
    )
    candidates = (
        groups.agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a bigint, b bigint"
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _split_unresolved_buckets(
    entries: DataFrame, roots: DataFrame, max_distance: int
) -> DataFrame:
    """Reassign entries to finer buckets, dropping buckets whose members already belong to a single component."""
    varying_mask = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    buckets = (
        _with_roots(entries, roots)
        .groupBy(*_BUCKET_KEY)
        .agg(varying_mask, (F.min("root") < F.max("root")).alias("open"))
    )
    unresolved = materialize(
        buckets.filter("open").withColumn(
            "masks", _refine_masks(F.col("varying"), max_distance)
        )
    )
    return materialize(
        _assign_buckets(
            entries.join(unresolved, _BUCKET_KEY), F.col("masks")
        ).distinct()
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Label each distinct ``fingerprint`` with ``root``, the smallest fingerprint in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Buckets larger than ``bucket_size`` are
    split repeatedly until each part fits or is already connected, so ``bucket_size`` bounds the work per task without
    affecting the result.
    """
    if bucket_size < 2**max_distance:
        raise ValueError(
            "A bucket must hold 2 ** max_distance fingerprints, as so many can all be close."
        )
    ship_package(fingerprints.sparkSession)
    entries = _assign_buckets(
        fingerprints, F.lit(np.array(block_masks(fingerprints.count(), max_distance)))
    )
    roots = None
    while True:
        oversized = materialize(
            entries.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > bucket_size)
        )
        edges = _find_links(entries, oversized, max_distance, bucket_size)
        roots = connected_components(edges if roots is None else edges.union(roots))
        if oversized.isEmpty():
            return _with_roots(fingerprints, roots)
        entries = _split_unresolved_buckets(
            entries.join(oversized, _BUCKET_KEY, "left_semi"), roots, max_distance
        )


def _group_by_fingerprint(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per distinct fingerprint, with its minimum ``key`` and its component's ``root``."""
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    return group_fingerprints(distinct, max_distance)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the ``fingerprint`` of the full ``text``, and ``component_id`` for each row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 of
    more than half the shingles, counting duplicates, so a tie gives 0. A text shorter than a shingle is treated as
    one shingle. Null and blank texts have fingerprint 0, which is matched like any other value.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and ``component_id`` is the minimum
    ``doc_id`` in the connected component. It is null only if every id in the component is null. Duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    grouped = _group_by_fingerprint(fingerprinted, max_distance)
    component_ids = grouped.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    components = salted_join(
        grouped.drop("key"), component_ids, "root", F.col("fingerprint")
    )
    joined = salted_join(
        fingerprinted.select("key.doc_id", "fingerprint"),
        components,
        "fingerprint",
        F.col("doc_id"),
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def _deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per key. Spark also applies the window limit before the shuffle, so duplicates don't cause skew."""
    rank_col = unique_column_name(df, "copy")
    hashed = df.withColumn(
        rank_col, F.xxhash64(F.to_json(F.struct("*").dropFields("text", key_col)))
    )
    ranked = hashed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, with all its columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash of the row.

    The texts are shuffled at most once. They aren't shuffled at all if there are no duplicate rows and the
    materialized list of documents to drop is within Spark's broadcast threshold.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    key_col = unique_column_name(docs, "key")
    canonical_keys = (
        _group_by_fingerprint(fingerprinted, max_distance)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    key_counts = (
        fingerprinted.groupBy("key").count().join(canonical_keys, "key", "left")
    )
    flagged = key_counts.select(
        "key", F.isnull("root").alias("goes"), (F.col("count") > 1).alias("is_repeated")
    )
    duplicates = materialize(flagged.filter("goes OR is_repeated"))

    keyed = docs.withColumn(key_col, document_key())
    if not duplicates.filter("is_repeated").isEmpty():
        keyed = _deduplicate_by_key(keyed, key_col)
    return keyed.join(
        duplicates.filter("goes").select(F.col("key").alias(key_col)),
        key_col,
        "left_anti",
    ).drop(key_col)
