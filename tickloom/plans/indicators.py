"""Per-ticker technical indicator queries over bars and raw trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import indicators
from tickloom.operators.bars import (
    profile_bars,
    profile_trades,
    aggregate_ohlcv_bars,
    build_price_series,
    clean_trades,
)
from tickloom.operators.indicators import Indicator, add_indicators
from tickloom.operators.series import Series
from tickloom.sources.schemas import BAR_KEY, INDICATOR_COLUMNS
from tickloom.sources.tables import read_table


def _compute_bar_indicators(
    spark: SparkSession,
    data_dir: str,
    indicator_specs: Sequence[Indicator],
    input_cols: Sequence[str] = ("close",),
) -> DataFrame:
    raw_bars = read_table(spark, data_dir, "bars")
    series = profile_bars(raw_bars)
    return add_indicators(
        build_price_series(raw_bars, input_cols, series).drop("fetched_at"),
        indicator_specs,
        series,
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and relative change in the close between consecutive bars."""
    return _compute_bar_indicators(
        spark, data_dir, [indicators.price_diff(), indicators.pct_change()]
    ).drop("close")


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten previous one-bar returns as lag columns."""
    return _compute_bar_indicators(spark, data_dir, [indicators.lagged_returns()]).drop(
        "close"
    )


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close over 20 and 50 bars."""
    return _compute_bar_indicators(
        spark, data_dir, [indicators.sma(20), indicators.sma(50)]
    ).drop("close")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans 12 and 26."""
    return _compute_bar_indicators(
        spark, data_dir, [indicators.ema(12), indicators.ema(26)]
    ).drop("close")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average convergence divergence (MACD) of the close and its signal line."""
    return _compute_bar_indicators(spark, data_dir, [indicators.macd()]).select(
        *BAR_KEY, "macd", "signal_line"
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar rolling mean, standard deviation, Bollinger Bands and %B of the close."""
    return _compute_bar_indicators(
        spark, data_dir, [indicators.bollinger_bands()]
    ).drop("close")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index over 14 bars."""
    return _compute_bar_indicators(spark, data_dir, [indicators.rsi()]).drop("close")


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change in the close over ten bars."""
    return _compute_bar_indicators(spark, data_dir, [indicators.rate_of_change()]).drop(
        "close"
    )


def stochastic_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stochastic %K, the position of the close within the 14-bar high-low range."""
    df = _compute_bar_indicators(
        spark, data_dir, [indicators.stochastic_k()], ["high", "low", "close"]
    )
    return df.select(*BAR_KEY, "stoch_k")


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar rolling mean of high minus low."""
    return _compute_bar_indicators(
        spark, data_dir, [indicators.atr()], ["high", "low"]
    ).select(*BAR_KEY, "atr")


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume, the cumulative sum of volume signed by each price change."""
    return _compute_bar_indicators(
        spark, data_dir, [indicators.obv()], ["close", "volume"]
    ).select(*BAR_KEY, "obv")


def log_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log returns of close and volume, and the ten-bar volatility of the close returns."""
    return _compute_bar_indicators(
        spark, data_dir, indicators.return_features(), ["close", "volume"]
    ).drop("close", "volume")


def forward_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six-bar forward return and its binary direction label."""
    return _compute_bar_indicators(spark, data_dir, [indicators.forward_label()]).drop(
        "close"
    )


def with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close with all 14 indicators and the ten lagged returns."""
    df = _compute_bar_indicators(
        spark,
        data_dir,
        indicators.standard_indicators(),
        ["high", "low", "close", "volume"],
    )
    return df.select(*BAR_KEY, "close", *INDICATOR_COLUMNS)


def trade_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trades into hourly bars and compute the SMA and RSI per ticker."""
    hourly_bars = aggregate_ohlcv_bars(read_table(spark, data_dir, "trades"))
    # The series are short: a ticker has at most 8,784 hourly bars per year, regardless of its trade count.
    df = add_indicators(hourly_bars, [indicators.sma(20), indicators.rsi()], Series())
    return df.select(*BAR_KEY, "close", "sma_20", "rsi").dropna()


def trade_macd_obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD and OBV per trade. Both depend on the ticker's full prior history."""
    trades = read_table(spark, data_dir, "trades")
    indicator_specs = [
        indicators.macd(column="price"),
        indicators.obv("price", F.col("shares")),
    ]
    df = profile_trades(trades).separately(
        trades,
        lambda subset_df, series: add_indicators(
            clean_trades(subset_df, series), indicator_specs, series
        ),
    )
    return df.select("trade_id", *BAR_KEY, "macd", "signal_line", "obv")
