"""The feature dataset: one row per bar with its calendar fields, daily sentiment and indicators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import all_not_null
from tickloom.operators.bars import profile_bars, build_price_series, with_calendar
from tickloom.operators.indicators import (
    add_indicators,
    price_diff,
    standard_indicators,
)
from tickloom.operators.sentiment import join_sentiment, look_up_sentiment
from tickloom.operators.series import Series
from tickloom.sources.schemas import DATASET_COLUMNS, INDICATOR_COLUMNS
from tickloom.sources.scratch import materialize

# These are non-null whenever bollinger_b and macd are. Skipping them keeps the filter small enough to compile.
_IMPLIED_NON_NULL_COLUMNS = (
    "ma_20",
    "sma_20",
    "std_20",
    "upper_band",
    "lower_band",
    "signal_line",
)


def with_calendar_and_sentiment(
    bars: DataFrame,
    symbols: DataFrame,
    daily_sentiment: DataFrame,
    is_long: Column | None = None,
) -> DataFrame:
    """Keep tickers in ``symbols`` and add ``hour``, ``day_of_week`` and daily ``sentiment``.

    For long series, pass the ``is_long`` predicate that selected the bars to avoid shuffling them by ticker alone.
    """
    if is_long is None:
        return look_up_sentiment(with_calendar(bars, symbols), daily_sentiment).drop(
            "local_date"
        )
    dated_bars = with_calendar(bars, F.broadcast(symbols.filter(is_long)))
    return join_sentiment(dated_bars, daily_sentiment.filter(is_long)).drop(
        "local_date", "article_count"
    )


def build_enriched_bars(
    raw_bars: DataFrame,
    symbols: DataFrame,
    daily_sentiment: DataFrame,
    series: Series,
    transform: Callable[[DataFrame, Series], DataFrame] = lambda bars, _: bars,
) -> DataFrame:
    """Build the price series, add calendar fields and sentiment, and apply ``transform``.

    For short series, these steps share one shuffle, including any window functions in ``transform``.
    """

    def enrich(subset: DataFrame, subset_series: Series) -> DataFrame:
        bars = build_price_series(subset, series=subset_series)
        if subset_series.is_long is not None:
            return transform(
                with_calendar_and_sentiment(
                    bars, symbols, daily_sentiment, series.is_long
                ),
                subset_series,
            )
        # Co-partition both sides of each join, or Spark may shuffle the bars again.
        return transform(
            with_calendar_and_sentiment(
                bars,
                subset_series.spread(symbols),
                subset_series.spread(daily_sentiment),
            ),
            subset_series,
        )

    return series.separately(raw_bars, enrich)


def is_complete() -> Column:
    """Check that all indicators are non-null, which excludes warm-up rows, flat periods and divisions by zero."""
    return all_not_null(
        name for name in INDICATOR_COLUMNS if name not in _IMPLIED_NON_NULL_COLUMNS
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null indicator and select the dataset columns."""
    return df.filter(is_complete()).select(*DATASET_COLUMNS)


def build_features(
    raw_bars: DataFrame,
    symbols: DataFrame,
    daily_sentiment: DataFrame,
    series: Series | None = None,
) -> DataFrame:
    """Build the dataset from raw bars and daily sentiment, computing indicators before dropping incomplete rows."""
    series = series or profile_bars(raw_bars)
    if series.is_long is not None:
        # Short and long series both read the sentiment, so materialize it to score the news only once.
        daily_sentiment = materialize(daily_sentiment)

    def compute_features(bars: DataFrame, subset_series: Series) -> DataFrame:
        return drop_incomplete(
            add_indicators(bars, standard_indicators(), subset_series)
        )

    return build_enriched_bars(
        raw_bars, symbols, daily_sentiment, series, compute_features
    )


def summarize_dataset(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact row and ticker counts and the time range, overall or per group."""
    per_ticker = df.groupBy(*by, "ticker").agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_ticker.groupBy(*by).agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.count("*").alias("ticker_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def class_counts(df: DataFrame, column: str) -> DataFrame:
    """Return ``row_count``, ``total_rows`` and ``class_count`` for each class present in a 0/1 column."""
    count_exprs = [
        F.struct(
            F.lit(value).alias(column),
            F.count_if(F.col(column) == value).alias("row_count"),
        )
        for value in (0, 1)
    ]
    totals = df.agg(
        F.array(*count_exprs).alias("classes"), F.count("*").alias("total_rows")
    )
    present_classes = totals.withColumn(
        "classes", F.filter("classes", lambda entry: entry["row_count"] > 0)
    )
    return present_classes.select(
        F.inline("classes"), "total_rows", F.size("classes").alias("class_count")
    )


def class_balance(features: DataFrame, series: Series | None = None) -> DataFrame:
    """Return the class distribution of ``direction``: 1 if the close rose from the previous bar, otherwise 0."""
    price_diffs = add_indicators(
        features.select("ticker", "ts", "close"), [price_diff()], series
    )
    directions = price_diffs.select(
        F.when(F.col("price_diff") > 0, 1).otherwise(0).alias("direction")
    )
    return class_counts(directions, "direction").select(
        "direction",
        "row_count",
        "total_rows",
        (F.col("row_count") / F.col("total_rows")).alias("share"),
    )
