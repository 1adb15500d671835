import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, plan_text
from tickloom.operators import joins


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame and a lookup table that is missing some of its join keys.

    Half of the rows have key 0, and the `salt` column checks for collisions with internal column names.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    key = (
        F.when(F.col("id") % 2 == 0, 0)
        .when(F.col("id") > 9, F.col("id") % 99)
        .alias("key")
    )
    lookup_df = spark.range(80).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    return spark.range(4_000).select(key, "id", F.lit("mine").alias("salt")), lookup_df


@pytest.mark.parametrize("join", [joins.salted_join, joins.replicated_join])
def test_hot_key_is_distributed_across_partitions(skewed, join, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df, lookup_df = skewed
    joined_df = join(df, lookup_df, "key", F.col("id"))
    assert_same_rows(joined_df, df.join(lookup_df, "key"))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1_000
    )


@pytest.mark.parametrize("join", [joins.lookup_join, joins.replicated_join])
def test_lookup_table_is_broadcast_only_below_size_threshold(skewed, join, monkeypatch):
    df, lookup_df = skewed
    assert re.search(
        "BroadcastHashJoin.*Inner", plan_text(join(df, lookup_df, "key", F.col("id")))
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    joined_df = join(df, lookup_df, "key", F.col("id"))
    assert not re.search("BroadcastHashJoin.*Inner", plan_text(joined_df))
    assert_same_rows(joined_df, df.join(lookup_df, "key"))


def test_small_bloom_filter_has_no_false_negatives(skewed, monkeypatch):
    df, lookup_df = skewed
    monkeypatch.setattr(joins, "SIEVE_SLOTS", 100)
    filtered_df = joins.bloom_prefilter(df, lookup_df, ["key"])
    matched_df = df.join(lookup_df, "key", "left_semi")
    assert matched_df.exceptAll(filtered_df).isEmpty()
    assert matched_df.count() < filtered_df.count() < df.count()


def test_bloom_filter_is_broadcast_as_packed_bitmap(spark, monkeypatch):
    broadcast_dfs, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or broadcast(df)
    )
    keys_df = spark.range(200_000)
    assert joins.bloom_prefilter(keys_df, keys_df, ["id"]).count() == 200_000
    assert broadcast_dfs[0].count() <= joins.SIEVE_SLOTS // 64
