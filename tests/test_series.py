"""Tests that splitting a series across partitions does not change the results."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    make_bar,
    column,
    plan_text,
    random_bars,
    run_sql,
    table,
)
from tickloom.operators import indicators, series
from tickloom.operators.bars import deduplicate_bars, profile_bars
from tickloom.operators.indicators import add_indicators
from tickloom.operators.sequences import sequence
from tickloom.operators.series import LONG_SERIES_SETTING, Series, tail_rows
from tickloom.plans import (
    bars,
    bars_sql,
    features,
    features_sql,
    indicators_sql,
    news,
    news_sql,
    runs,
    runs_sql,
)
from tickloom.plans.indicators import trade_macd_obv


@pytest.fixture
def skewed(spark, configure):
    configure(LONG_SERIES_SETTING, 60)
    rows = (
        random_bars("HOT", 1000)
        + random_bars("WARM", 120, 1)
        + random_bars("COLD", 60, 2)
        + random_bars("ONE", 1)
    )
    return table(spark, "bars", rows)


def test_only_series_above_threshold_are_flagged_as_long(skewed):
    assert set(column(skewed.filter(Series.measure(skewed).is_long), "ticker")) == {
        "HOT",
        "WARM",
    }


def test_long_series_detection_has_few_false_positives_with_many_keys(spark, configure):
    configure(LONG_SERIES_SETTING, 3)
    hours = F.explode(F.sequence(F.lit(1), F.when(F.col("id") < 3_000, 4).otherwise(2)))
    df = spark.range(20_000).select(
        "id", F.col("id").cast("string").alias("ticker"), hours.alias("ts")
    )
    flagged_ids = set(column(df.filter(Series.measure(df).is_long), "id"))
    assert flagged_ids >= set(range(3_000)) and len(flagged_ids) < 3_400


@pytest.mark.parametrize("named_keys", [1000, 0])
def test_heavily_duplicated_bar_is_partially_aggregated_before_shuffle(
    spark, configure, monkeypatch, named_keys
):
    configure(LONG_SERIES_SETTING, 60)
    monkeypatch.setattr(series, "MAX_NAMED_KEYS", named_keys)
    other_bars = [
        make_bar("B", 0, 1.0),
        make_bar("B", 0, None, fetched=1),
        make_bar("B", 1, 2.0),
        make_bar("B", 1, 2.0),
    ]
    raw_df = table(
        spark,
        "bars",
        [make_bar("A", 0, float(n), fetched=n) for n in range(500)] + other_bars,
    )
    profile = profile_bars(raw_df)
    deduplicated_df = deduplicate_bars(raw_df, series=profile)
    assert profile.is_long is None
    assert "partial_max_by" in plan_text(deduplicated_df)
    assert column(deduplicated_df, "close", "ticker", "ts") == [499, None, 2]


@pytest.mark.parametrize("named_keys", [1000, 1])
def test_segmented_windows_match_unsegmented_windows(skewed, monkeypatch, named_keys):
    monkeypatch.setattr(series, "MAX_NAMED_KEYS", named_keys)
    specs = [
        indicators.sma(50),
        indicators.rsi(),
        indicators.obv(),
        indicators.lagged_returns(),
        indicators.forward_label(),
        sequence(F.array("close", "high"), 24),
    ]
    assert_same_rows(
        add_indicators(skewed, specs),
        add_indicators(skewed, specs, Series()),
        rtol=0,
        atol=0,
    )


def test_window_partition_size_is_bounded_by_segment_plus_overlap(skewed):
    def add_row_number(df, segment_series):
        return df.withColumn("seen", F.row_number().over(segment_series.window))

    numbered_df = Series.measure(skewed).windowed(
        skewed, add_row_number, before=5, after=2
    )
    assert tuple(
        numbered_df.filter("ticker = 'HOT'").agg(F.count("*"), F.max("seen")).first()
    ) == (1000, 5 + 15)


@pytest.mark.parametrize("coalesce", [True, False])
def test_range_partitioned_row_numbers_match_window_row_numbers(
    skewed, configure, coalesce
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    order = (F.desc("close"), "ts")
    assert_same_rows(
        Series.measure(skewed, order=order).numbered(skewed),
        Series(order=order).numbered(skewed),
    )


def test_tail_keeps_all_rows_of_series_shorter_than_limit(skewed):
    assert column(tail_rows(skewed, 2), "rows_back", "ticker", "ts") == [
        1,
        0,
        1,
        0,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize(
    ("query", "sql", "long_series_rows"),
    [
        pytest.param(
            features.prepare_training_by_time,
            features_sql.PREPARE_TRAINING_BY_TIME_SQL,
            200,
            id="samples",
        ),
        pytest.param(bars.ohlcv_bars, bars_sql.OHLCV_BARS_SQL, 300, id="bars"),
        pytest.param(
            trade_macd_obv, indicators_sql.TRADE_MACD_OBV_SQL, 300, id="trades"
        ),
        pytest.param(news.match_news, news_sql.MATCH_NEWS_SQL, 5, id="matches"),
        pytest.param(runs.rank_models, runs_sql.RANK_MODELS_SQL, 2, id="ranks"),
    ],
)
def test_queries_match_reference_sql_for_long_series(
    spark, small_data_dir, configure, query, sql, long_series_rows
):
    configure(LONG_SERIES_SETTING, long_series_rows)
    assert_same_rows(query(spark, small_data_dir), run_sql(sql, small_data_dir))
