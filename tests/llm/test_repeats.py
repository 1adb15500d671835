import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import column, plan_text, collect_tuples
from tests.llm.helpers import documents, generate_prose, stored_rows
from tickloom.llm import queries
from tickloom.llm.repeats import assign_shards, remove_repeats
from tickloom.llm.suffix_array import COVER, PERIOD, SuffixSorter


def reference_remove_repeats(docs, min_bytes=50):
    """Remove passages repeated across documents using a brute-force index of every byte window."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_id_by_window = {}
    for doc_id, data in sorted(
        encoded_docs, key=lambda doc: math.inf if doc[0] is None else doc[0]
    ):
        for offset in range(len(data) - min_bytes + 1):
            first_id_by_window.setdefault(data[offset : offset + min_bytes], doc_id)
    for doc_id, data in encoded_docs:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - min_bytes + 1):
            if first_id_by_window[data[offset : offset + min_bytes]] != doc_id:
                removed_mask[offset : offset + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(data), spans, bytes(itertools.compress(data, ~removed_mask))


def assert_removal_matches_reference(spark, texts, ids, min_bytes=50, **options):
    actual_df = remove_repeats(
        documents(spark, texts, ids).withColumn("shard", F.lit("mine")),
        min_bytes,
        **options,
    )
    assert sorted(collect_tuples(actual_df), key=repr) == sorted(
        reference_remove_repeats(list(zip(ids, texts)), min_bytes), key=repr
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abaab\0"]),
            st.integers(1, 90),
        ),
        max_size=8,
    )
)
def test_concatenated_buckets_equal_suffix_array(fragments):
    text = b"".join(fragment * count for fragment, count in fragments)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), bucket_suffixes=64
    )
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_removes_expected_spans_from_handwritten_cases(spark):
    a, b, c = (generate_prose(seed)[:60] for seed in "abc")
    texts = [
        f"{a}|{b}",
        f"[{a[:49]}]",
        f"<{a[:50]}>",
        f"{b}{a}",
        f"{c}{c}",
        a[:30],
        a[30:] + b[:30],
    ]
    removed = column(remove_repeats(documents(spark, texts)), "removed", "doc_id")
    spans = [
        [(span["start"], span["end"]) for span in doc_spans] for doc_spans in removed
    ]
    assert spans == [[], [], [(1, 51)], [(0, 120)], [], [], []]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 2_000, "hot_anchor": 3},
        {"min_bytes": 16},
        {"min_bytes": 101},
    ],
    ids=str,
)
def test_overlapping_passages_match_reference(spark, options):
    rng = random.Random(0)
    source_texts = [
        generate_prose(1),
        "é🙂" * 80,
        "a" * 300,
        "\0" * 200,
        "ab" * 150,
        "".join(rng.choices("xy", k=400)),
    ]

    def sample_passage():
        text = rng.choice(source_texts)
        start = rng.randrange(len(text))
        return text[start : start + rng.randint(1, 160)]

    texts = [
        "".join(sample_passage() for _ in range(rng.randint(0, 6))) for _ in range(150)
    ]
    assert_removal_matches_reference(
        spark, texts, rng.sample(range(-(2**62), 2**62 - 1), 150), **options
    )


def test_handles_nulls_duplicate_rows_many_copies_and_long_texts(spark):
    long_text = generate_prose(1, 40_000)
    texts = [
        None,
        "",
        "short",
        generate_prose(2),
        generate_prose(2),
        generate_prose(2) + "!",
        generate_prose(2),
    ]
    texts += [
        long_text,
        f"{generate_prose(3)} {long_text[1000:]}",
        *[generate_prose(4)] * 300,
    ]
    assert_removal_matches_reference(
        spark, texts, [1, 2, 3, 4, 4, 4, None, 5, 6, *range(400, 100, -1)]
    )
    assert remove_repeats(documents(spark, [])).count() == 0


@pytest.mark.parametrize("doc_id", [7, None])
def test_skewed_duplicate_rows_are_distributed_across_shards(spark, doc_id):
    texts = [generate_prose(0, 30)] * 200 + [
        generate_prose(seed % 150, 30) for seed in range(1, 401)
    ]
    ids = [doc_id] * 200 + list(range(10, 410))
    sharded_df, _ = assign_shards(
        documents(spark, texts, ids), shard_bytes=8_000, row_bytes=0
    )
    assert (
        max(
            size
            for _, size in collect_tuples(
                sharded_df.groupBy("shard").agg(F.sum(F.length("text")))
            )
        )
        < 16_000
    )
    assert_removal_matches_reference(spark, texts, ids, shard_bytes=8_000)


def test_handles_long_texts_of_single_repeated_word(spark):
    actual_df = remove_repeats(
        documents(spark, ["word " * 1_000_000] * 3 + ["a" + "word " * 20])
    )
    assert collect_tuples(actual_df.select(F.length("kept")), "doc_id") == [
        (5_000_000,),
        (0,),
        (0,),
        (1,),
    ]


def test_report_matches_reference_and_scans_documents_once(spark, small_data_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in stored_rows(small_data_dir, "documents")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(docs)
    ]
    report = queries.repeated_passages(spark, small_data_dir)
    assert sorted(report.collect()) == expected
    assert plan_text(report).split("== Initial Plan ==")[0].count("FileScan") == 1
