"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import plan_text
from tickloom.jobs.dataset import build_feature_rows
from tickloom.operators import joins, search
from tickloom.operators.bars import with_calendar
from tickloom.plans import bars, indicators, news, runs, scoring
from tickloom.sources import tables


@pytest.fixture(autouse=True)
def nothing_is_small(configure, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)


def dataset(spark, data_dir):
    return build_feature_rows(spark, data_dir)[0]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (dataset, 4),
        (indicators.with_indicators, 1),
        (indicators.trade_macd_obv, 1),
        (bars.ohlcv_bars, 1),
        (bars.union_series, 0),
        (news.classify_headlines, 0),
        (news.daily_sentiment, 1),
        (scoring.prepare_requests, 1),
        (runs.latest_run_per_model, 1),
        (runs.best_iteration, 0),
    ],
)
def test_plans_are_jvm_only_and_distributed_with_expected_shuffle_count(
    spark, small_data_dir, query, shuffles
):
    plan = plan_text(query(spark, small_data_dir))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Broadcast|Python|InArrow|InPandas", plan
    )
    assert plan.count("Exchange ") == shuffles


def test_dataset_shuffles_bars_once(spark, small_data_dir):
    plan_above_scan, _ = plan_text(dataset(spark, small_data_dir)).split("bars.parquet")
    assert plan_above_scan.count("Exchange ") == 1


def test_term_matching_scans_headlines_once_and_prefilters_tokens_before_shuffle(
    spark, small_data_dir
):
    headlines, symbols = (
        tables.read_table(spark, small_data_dir, name)
        for name in ("headlines", "symbols")
    )
    plan = plan_text(
        search.match_terms(headlines, search.symbol_terms(symbols), ["published_at"])
    )
    plan_above_scan, _ = plan.split("headlines.parquet")
    assert re.findall(r"\w+Join|Exchange|Generate", plan_above_scan)[1:] == [
        "SortMergeJoin",
        "Exchange",
        "BroadcastHashJoin",
        "Generate",
    ]


def test_indicator_scan_prunes_unused_columns(spark, small_data_dir):
    plan = plan_text(indicators.rsi(spark, small_data_dir))
    assert (
        "ReadSchema: struct<ticker:string,ts:timestamp,close:double,fetched_at:timestamp>"
        in plan
    )


def test_tail_rows_applies_window_group_limit_before_shuffle(spark, small_data_dir):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_text(bars.tail_rows(spark, small_data_dir))
    )


def test_dataset_codegen_stays_below_jit_method_size_limit(
    spark, small_data_dir, configure, capsys
):
    configure("spark.sql.adaptive.enabled", False)
    dataset(spark, small_data_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_aqe_splits_skewed_join_partition(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    # AQE splits a skewed partition by map task, so this small input must not be coalesced into a single task.
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ticker = (
        F.when(F.col("id") < 200, F.col("id"))
        .otherwise(0)
        .cast("string")
        .alias("ticker")
    )
    symbols = spark.range(200).select(ticker, F.lit("UTC").alias("tz"))
    skewed_df = spark.range(30_000).select(
        ticker, F.timestamp_seconds("id").alias("ts")
    )
    joined_df = with_calendar(skewed_df.distinct(), symbols)
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_text(joined_df)
