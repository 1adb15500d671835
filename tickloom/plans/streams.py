"""Backfill the streaming jobs by replaying the stored tables in their original arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.serving import saved_predictor
from tickloom.sources.tables import read_table
from tickloom.streaming import accuracy, bars, features, requests, sentiment
from tickloom.streaming.feeds import replay


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the feature table as bars arrive, including late and corrected bars."""
    job = partial(
        features.refresh_features, spark, features.MarketContext.load(spark, data_dir)
    )
    return replay(spark, data_dir, ["bars"], job)


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar that has enough history with the served model, revising predictions as bars arrive."""
    predictor = saved_predictor(spark, data_dir)
    job = partial(
        features.stream_predict,
        spark,
        predictor,
        features.MarketContext.load(spark, data_dir),
    )
    return replay(spark, data_dir, ["bars"], job)


def stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce one response per request as requests arrive."""
    job = partial(requests.stream_requests, spark, saved_predictor(spark, data_dir))
    return replay(spark, data_dir, ["requests"], job)


def stream_ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars from a feed containing late and duplicate trades."""
    return replay(spark, data_dir, ["trades"], partial(bars.stream_ohlcv_bars, spark))


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily sentiment per ticker as news responses arrive."""
    job = partial(
        sentiment.stream_daily_sentiment, spark, read_table(spark, data_dir, "lexicon")
    )
    return replay(spark, data_dir, ["news_responses"], job)


def stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each deployed run's accuracy as predictions and bars arrive."""
    return replay(
        spark,
        data_dir,
        ["predictions", "bars"],
        partial(accuracy.stream_accuracy, spark),
    )
