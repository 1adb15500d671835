import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import plan_text, collect_tuples
from tests.llm.helpers import (
    ASCII_WORD,
    documents,
    generate_prose,
    stored_rows,
    write_corpus,
)
from tickloom.llm import queries, simhash
from tickloom.llm.components import connected_components
from tickloom.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from tickloom.llm.tables import read_corpus_table
from tickloom.sources.tables import create_local_dataframe


def reference_fingerprint(text):
    words = ASCII_WORD.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(num_nodes, edges):
    """Return the smallest node ID in each node's connected component."""
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def reference_groups(fingerprints):
    pairs = ((a, b) for a in range(len(fingerprints)) for b in range(a))
    similar_pairs = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    )
    return reference_components(len(fingerprints), similar_pairs)


def assert_report_matches_reference(spark, corpus_dir):
    docs = sorted(stored_rows(corpus_dir, "documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    ids = [doc["doc_id"] for doc in docs]
    groups = reference_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[group])
        for doc_id, fingerprint, group in zip(ids, fingerprints, groups)
    ]
    assert (
        collect_tuples(queries.near_duplicates(spark, corpus_dir), "doc_id") == expected
    )
    return len(set(groups)), len(set(fingerprints))


def test_report_matches_all_pairs_reference(spark, data_dir):
    assert_report_matches_reference(spark, data_dir)


def test_edge_case_texts_match_reference(spark, tmp_path):
    long_text = generate_prose(1, 70_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "a b c",
        "A\tb\x0bc",
        "a b c d",
        "É a",
        "é a",
        "a\xa0b c",
    ]
    texts += [long_text, long_text + " end", long_text[900:]]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    num_groups, num_fingerprints = assert_report_matches_reference(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )
    assert num_groups < num_fingerprints < len(rows)


@pytest.mark.parametrize("bucket_size", [simhash.BUCKET_SIZE, 40, 8])
def test_groups_fingerprint_clusters_and_chains_in_oversized_buckets(
    spark, bucket_size
):
    rng = random.Random(0)

    def flip_random_bits(fingerprint, bits, count):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(bits, count))

    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(1, 80):
        chain.append(flip_random_bits(chain[-1], range(64), 4 if step % 20 == 0 else 3))
    cluster = [
        flip_random_bits(center, range(0, 64, 3), rng.randint(2, 7)) for _ in range(500)
    ]
    fingerprints = sorted(
        set(np.array(chain + cluster, np.uint64).view(np.int64).tolist())
    )
    grouped_df = group_fingerprints(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        bucket_size=bucket_size,
    )
    roots = [fingerprints[root] for root in reference_groups(fingerprints)]
    assert collect_tuples(grouped_df, "fingerprint") == list(zip(fingerprints, roots))


@pytest.mark.parametrize("fingerprints", [0, 10**8, 10**11])
def test_at_least_one_mask_excludes_any_three_bits(fingerprints):
    masks = np.array(block_masks(fingerprints, 3)).view(np.uint64)
    rng = random.Random(0)
    assert 2 ** int(np.bitwise_count(masks).min()) >= fingerprints / 4
    for _ in range(2_000):
        assert not (
            masks & np.uint64(sum(1 << bit for bit in rng.sample(range(64), 3)))
        ).all()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(300, n) for n in range(200, 300)]
        + [(5, 5), (150, 150)]
    )
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a bigint, b bigint")
    )
    assert collect_tuples(components_df, "node") == [
        pair
        for pair in enumerate(reference_components(700, edges))
        if pair[0] != pair[1]
    ]


def count_text_shuffles(df):
    return plan_text(df).split("documents.parquet")[0].count("Exchange ")


def test_texts_are_shuffled_once(spark, small_data_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)
    assert (
        count_text_shuffles(
            drop_near_duplicates(read_corpus_table(spark, small_data_dir, "documents"))
        )
        == 1
    )


@pytest.mark.parametrize(
    ("repeats", "broadcast_bytes", "shuffles"),
    [(1, "10m", 0), (2, "10m", 1), (2, -1, 1)],
)
def test_texts_are_shuffled_only_when_rows_are_duplicated(
    spark, tmp_path, configure, repeats, broadcast_bytes, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    configure("spark.sql.maxMetadataStringLength", 1000)
    rows = [
        (doc_id, generate_prose(doc_id % 5), "en", "web", None) for doc_id in range(20)
    ]
    corpus_dir = write_corpus(spark, tmp_path, documents=rows * repeats)
    deduplicated_df = drop_near_duplicates(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    assert count_text_shuffles(deduplicated_df) == shuffles
    assert collect_tuples(deduplicated_df, "doc_id") == rows[:5]


def test_keeps_one_row_per_near_duplicate_group(spark):
    base_text = generate_prose(1, 3_000)
    texts = [
        base_text + " more",
        base_text,
        base_text.upper(),
        generate_prose(2),
        generate_prose(2),
        generate_prose(3),
        None,
        "",
    ]
    docs = documents(spark, texts, [3, 4, None, 5, 5, 5, None, None])
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("key", "copy", "fingerprint", "root")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (doc_id, text or "")
        for doc_id, text in collect_tuples(
            deduplicated_df.select("doc_id", "text"), "doc_id", "text"
        )
    ]
    assert actual == [
        (None, ""),
        (3, texts[0]),
        *sorted([(5, generate_prose(2)), (5, generate_prose(3))]),
    ]
    components = collect_tuples(
        find_near_duplicates(docs).select("doc_id", "component_id"),
        "doc_id",
        "component_id",
    )
    assert components == [
        (None, None),
        (None, None),
        (None, 3),
        (3, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (5, 5),
    ]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
