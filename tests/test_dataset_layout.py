"""Tests that any partitioning of the bars produces the same dataset without unnecessary shuffles."""

import re

import pytest

from tests.helpers import assert_same_rows, hour, plan_text, random_bars, table
from tickloom.operators.features import build_features
from tickloom.operators.series import LONG_SERIES_SETTING, TASK_ROWS_SETTING
from tickloom.sources.tables import create_local_dataframe


@pytest.fixture
def inputs(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    bars = table(
        spark,
        "bars",
        random_bars("HOT", 300)
        + random_bars("A", 80, 1)
        + random_bars("UNLISTED", 220, 2),
    )
    symbols = table(
        spark, "symbols", [("HOT", 0, "Hot", "Asia/Tokyo"), ("A", 1, "A", "UTC")]
    )
    sentiment_rows = [(ticker, hour(72).date(), 2, 0.5) for ticker in ("HOT", "A")]
    daily_sentiment = create_local_dataframe(
        spark,
        sentiment_rows,
        "ticker string, published_date date, article_count bigint, sentiment double",
    )
    return bars, symbols, daily_sentiment


def test_bars_shuffle_once_when_partitions_are_sized_by_row_count(
    spark, inputs, configure
):
    configure(TASK_ROWS_SETTING, 2)
    configure("spark.sql.shuffle.partitions", 500)
    plan = plan_text(build_features(*inputs))
    assert re.findall(r"Exchange hashpartitioning\(ticker#\d+, (\d+)\)", plan) == [
        "300"
    ] * len(inputs)


def test_long_series_handling_preserves_calendar_and_sentiment(inputs, configure):
    expected = build_features(*inputs).toArrow()
    configure(LONG_SERIES_SETTING, 200)
    assert_same_rows(build_features(*inputs), expected)
