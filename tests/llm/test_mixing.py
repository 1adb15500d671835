import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import plan_text, collect_dicts, collect_tuples
from tests.llm.helpers import ASCII_WORD, PYTHON_OPERATORS, stored_rows, write_corpus
from tickloom.llm import mixing, queries
from tickloom.llm.splitting_tree import assign_slots_to_shards, sample_hypergeometric
from tickloom.operators import joins
from tickloom.operators.series import LONG_SERIES_SETTING
from tickloom.sources.tables import create_local_dataframe


def reference_targets(sizes, weights):
    """Allocate the budget by weight, clamp sources that exceed their cap, and redistribute the remainder."""
    targets, budget, uncapped = (
        dict.fromkeys(sizes, 0.0),
        1.5 * sum(sizes.values()),
        {src for src in sizes if weights[src]},
    )
    while uncapped:
        targets |= {
            src: budget * weights[src] / sum(weights[other] for other in uncapped)
            for src in uncapped
        }
        if not (over_cap := {src for src in uncapped if targets[src] > 2 * sizes[src]}):
            break
        targets |= {src: 2.0 * sizes[src] for src in over_cap}
        budget, uncapped = (
            budget - sum(targets[src] for src in over_cap),
            uncapped - over_cap,
        )
    return targets


def assert_report_matches_reference(spark, data_dir):
    rows = collect_dicts(queries.source_mix(spark, data_dir))
    by_source = defaultdict(list)
    doc_sizes = [
        (doc["doc_id"], len(ASCII_WORD.findall(doc["text"] or "")))
        for doc in stored_rows(data_dir, "documents")
    ]
    assert Counter((row["doc_id"], row["size"]) for row in rows) == Counter(doc_sizes)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group) for source, group in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)},
    )
    for source, group in by_source.items():
        assert all(row["source_size"] == sizes[source] for row in group)
        assert all(row["target"] == pytest.approx(targets[source]) for row in group)
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in group)
        assert (
            abs(sum(row["taken"] for row in group) - targets[source])
            <= max(row["size"] for row in group) / 2 + 1e-6
        )


def test_report_meets_all_source_targets(spark, data_dir):
    assert_report_matches_reference(spark, data_dir)


def test_handles_null_empty_long_and_duplicate_documents(spark, tmp_path):
    rows = [
        (n, "w " * (n % 9), None, [None, "B", "a", "é", "🙂", "\uffff"][n % 6], None)
        for n in range(300)
    ]
    rows += [(None, "one two", None, "a", None)] * 40
    rows += [(400, None, None, "empty", 0), (401, "w " * 100_000, None, "long", 0)]
    assert_report_matches_reference(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )


def test_high_cardinality_sources_with_distributed_sort_and_pooled_quotas(
    spark, tmp_path, configure
):
    configure(LONG_SERIES_SETTING, 500)
    rows = [
        (n, "w " * (1 + n % 13), None, f"site{n % 2_500}", None) for n in range(6_000)
    ]
    assert_report_matches_reference(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_skewed_doc_id_is_distributed_across_shards(spark, configure, doc_id):
    configure(LONG_SERIES_SETTING, 500)
    skewed_id = F.when(F.col("id") % 3 == 0, F.lit(doc_id)).otherwise(F.col("id") + 10)
    docs = spark.range(3_000).select(
        skewed_id.alias("doc_id"), F.lit("web").alias("source")
    )
    size = F.lit(5)
    sources = mixing.with_targets(
        mixing.with_cycling_weights(mixing.source_sizes(docs, size))
    )
    rows = Counter(
        collect_tuples(mixing.mix_sources(docs, sources, size, shards=8, block_docs=8))
    )
    shard_counts = Counter(
        shard for row_doc_id, _, _, shard in rows.elements() if row_doc_id == doc_id
    )
    assert rows.total() == 4_500
    assert len(shard_counts) == 8 and max(shard_counts.values()) < 300
    assert (
        Counter(
            collect_tuples(
                mixing.mix_sources(
                    docs.repartition(5), sources, size, shards=8, block_docs=8
                )
            )
        )
        == rows
    )


def test_targets_with_ties_and_missing_weights(spark):
    rng = random.Random(0)
    rows = [
        (f"s{n}", rng.choice([0, 10, 10, 500, 3_000]), rng.choice([1.0, 1.0, 2.0, 7.0]))
        for n in range(30)
    ]
    rows += [("unweighted", 400, None), ("zero", 400, 0.0)]
    targets = mixing.with_targets(
        create_local_dataframe(
            spark, rows, "source string, source_size bigint, weight double"
        )
    )
    expected = reference_targets(
        {row[0]: row[1] for row in rows}, {row[0]: row[2] for row in rows}
    )
    assert dict(collect_tuples(targets.select("source", "target"))) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("total", "marked", "draws"),
    [(20, 7, 9), (10, 9, 8), (5, 5, 2), (6, 3, 0), (4_000, 900, 2_000)],
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, draws):
    sample = sample_hypergeometric(
        *(F.lit(value).cast("bigint") for value in (total, marked, draws)), F.col("id")
    )
    observed = dict(
        collect_tuples(spark.range(4_000).groupBy(sample.alias("drawn")).count())
    )
    cdf_error = 0.0
    for count in range(draws + 1):
        probability = (
            math.comb(marked, count)
            * math.comb(total - marked, draws - count)
            / math.comb(total, draws)
        )
        cdf_error += observed.get(count, 0) / 4_000 - probability
        assert abs(cdf_error) < 0.03 and (probability or count not in observed)


@pytest.mark.parametrize("shards", [1, 5, 70])
def test_assigns_each_slot_once_to_balanced_well_mixed_shards(spark, shards):
    quotas = {1: 7_000, 2: 3_000, 3: 1, 4: 0}
    slots = collect_tuples(
        assign_slots_to_shards(
            create_local_dataframe(spark, quotas.items(), "pool int, quota bigint"),
            shards,
            seed=0,
        )
    )
    assert sorted(row[:2] for row in slots) == [
        (pool, slot) for pool in quotas for slot in range(quotas[pool])
    ]
    sizes = Counter(row[2] for row in slots)
    first_pool_counts = Counter(row[2] for row in slots if row[0] == 1)
    assert (
        sorted(sizes) == list(range(shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert all(
        0.55 < first_pool_counts[shard] / size < 0.85 for shard, size in sizes.items()
    )


def test_mix_is_deterministic_across_plans_and_preserves_extra_columns(
    spark, monkeypatch
):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 5).cast("string")
    )
    extra_columns = {
        name: F.lit("mine") for name in ("row", "size", "lot", "block", "shard")
    }
    docs = (
        spark.range(3_000)
        .select(F.col("id").alias("doc_id"), source.alias("source"))
        .withColumns(extra_columns)
    )
    size = F.col("doc_id") % 7
    sources = mixing.with_targets(
        mixing.with_cycling_weights(mixing.source_sizes(docs, size))
    )
    mix = mixing.mix_sources(docs, sources, size, shards=4, block_docs=2)
    assert mix.columns == [
        "doc_id",
        "source",
        "row",
        "size",
        "lot",
        "block",
        "epoch",
        "shard",
    ]
    assert not re.search(PYTHON_OPERATORS, plan_text(mix))
    rows = sorted(collect_tuples(mix), key=lambda row: row[-1])
    assert len({row[1] for row in rows[:50]}) > 3

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rerun_mix = mixing.mix_sources(
        docs.repartition(5), sources, size, shards=4, block_docs=2
    )
    assert sorted(collect_tuples(rerun_mix), key=lambda row: row[-1]) == rows
