"""Price bar deduplication, cleaning, and aggregation from trades or finer-grained bars."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.calendar import calendar_features, interval_start, months_before
from tickloom.functions.numeric import finite_or_null, is_finite
from tickloom.operators.series import Series, latest_versions
from tickloom.sources.schemas import BAR_KEY, BAR_VALUE_COLUMNS

OHLCV_COLUMNS = (*BAR_KEY, "open", "high", "low", "close", "volume", "trade_count")


def deduplicate_bars(
    raw_bars: DataFrame,
    columns: Sequence[str] = BAR_VALUE_COLUMNS,
    series: Series | None = None,
) -> DataFrame:
    """Return one row per bar, with ``columns`` and ``fetched_at`` from its latest fetch, including nulls.

    If window functions follow, pass the ``series`` from ``profile_bars`` so both steps share one shuffle.
    """
    versions = raw_bars.select(*BAR_KEY, *columns, "fetched_at")
    if series is None:
        return latest_versions(versions, BAR_KEY, "fetched_at")
    return series.without_repeats(versions, "fetched_at")


def profile_bars(raw_bars: DataFrame) -> Series:
    """Profile the series that ``deduplicate_bars`` would return, without running it."""
    return Series.measure(raw_bars, one_row_per="ts")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return df.withColumns(
        {
            name: finite_or_null(df[name])
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def fill_missing(
    df: DataFrame, columns: Sequence[str], value: int | float = 0
) -> DataFrame:
    """Replace null, NaN and infinity in ``columns`` with ``value``."""
    dtypes = dict(df.dtypes)
    cleaned = {
        name: finite_or_null(df[name]) if dtypes[name] == "double" else name
        for name in columns
    }
    return df.withColumns(
        {name: F.coalesce(expr, F.lit(value)) for name, expr in cleaned.items()}
    )


def build_price_series(
    raw_bars: DataFrame,
    columns: Sequence[str] = BAR_VALUE_COLUMNS,
    series: Series | None = None,
) -> DataFrame:
    """Build the indicator input: deduplicate the bars and fill missing values with 0."""
    return fill_missing(deduplicate_bars(raw_bars, columns, series), columns)


def filter_trailing_months(raw_bars: DataFrame, months: int) -> DataFrame:
    """Keep rows less than ``months`` calendar months older than the latest. The cutoff is pushed down to the scan."""
    cutoff = raw_bars.select(months_before(F.max("ts"), months)).scalar()
    return raw_bars.filter(F.col("ts") > cutoff)


def with_calendar(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep tickers in ``symbols`` and add ``local_date``, ``hour`` and ``day_of_week`` in the exchange's time zone."""
    joined = bars.join(symbols.select("ticker", "tz"), "ticker")
    return joined.withColumns(calendar_features(F.col("ts"), F.col("tz"))).drop("tz")


def union_series(**feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, keeping duplicates. ``feed`` holds each row's source; missing columns are null."""
    tagged = (df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items())
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def aggregate_daily_bars(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Aggregate bars by ticker and exchange-local date, ignoring missing values in each column."""

    def ts_if_not_null(name: str):
        return F.when(F.col(name).isNotNull(), F.col("ts"))

    return (
        with_calendar(nullify_non_finite(bars), symbols)
        .groupBy("ticker", "local_date")
        .agg(
            F.min_by("open", ts_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", ts_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
        )
    )


def profile_trades(trades: DataFrame) -> Series:
    """Profile each ticker's trades as a series ordered by timestamp, then trade ID."""
    return Series.measure(trades, order=("ts", "trade_id"))


def clean_trades(trades: DataFrame, series: Series | None = None) -> DataFrame:
    """Return deduplicated trades with a finite, positive price. Null shares become 0.

    If per-ticker operations follow, pass the ``series`` from ``profile_trades`` so both steps share one shuffle.
    """
    price = F.col("price")
    valid_trades = trades.filter((price > 0) & is_finite(price))
    cleaned = valid_trades.select(
        "trade_id", "ticker", "ts", "price", F.zeroifnull("shares").alias("shares")
    )
    return series.without_repeats(cleaned) if series else cleaned.distinct()


def trades_to_partial_bars(
    trades: DataFrame, interval: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Convert each trade from ``clean_trades`` to a partial bar for its interval, as input to ``combine_bars``."""
    sort_key = F.struct("ts", "trade_id", "price")
    return trades.select(
        "ticker",
        interval_start(F.col("ts"), interval).alias("ts"),
        *(F.col("price").alias(name) for name in ("open", "high", "low", "close")),
        F.col("shares").alias("volume"),
        F.lit(1).cast("bigint").alias("trade_count"),
        sort_key.alias("first_trade"),
        sort_key.alias("last_trade"),
    )


def combine_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial bars of the same ticker and interval. The result can be merged again, in any order."""
    return partial_bars.groupBy(*BAR_KEY).agg(
        F.min("first_trade")["price"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last_trade")["price"].alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
    )


def aggregate_ohlcv_bars(
    trades: DataFrame, interval: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute OHLCV and trade count for each ticker and UTC interval with at least one trade."""

    def build_bars(subset: DataFrame, series: Series) -> DataFrame:
        return combine_bars(
            trades_to_partial_bars(clean_trades(subset, series), interval)
        ).select(*OHLCV_COLUMNS)

    return profile_trades(trades).separately(trades, build_bars)
