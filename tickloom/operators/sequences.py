"""Build model inputs from the feature dataset: labelled rows and their lookback sequences.

Sequences duplicate each row 24 or 60 times, so all shuffles, splits and writes operate on
flat rows. The sequences are built last, in the task that consumes them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numeric import all_not_null
from tickloom.operators.features import class_counts
from tickloom.operators.indicators import (
    Indicator,
    add_indicators,
    forward_label,
    has_earlier_rows,
    return_features,
)
from tickloom.operators.joins import replicated_join
from tickloom.operators.scaling import UNSCALED, Scaler
from tickloom.operators.series import Series, tail_rows
from tickloom.operators.splits import (
    TEST,
    TRAIN,
    filter_split,
    ordered_split,
    ticker_ordered_split,
)
from tickloom.sources.scratch import materialize

# Ordered input features and lookback lengths (in rows) for the direction classifiers and close price forecasters.
CLASSIFIER_FEATURES = (
    "close_ret",
    "volume_ret",
    "rsi",
    "macd",
    "signal_line",
    "atr",
    "sentiment",
    "hour",
    "day_of_week",
    "volatility",
)
CLASSIFIER_LOOKBACK = 24
FORECAST_FEATURES = ("close", "sma_20", "sma_50", "rsi", "sentiment")
FORECAST_LOOKBACK = 60

RETURN_FEATURES = ("close_ret", "volume_ret", "volatility")
TRAINING_COLUMNS = ("ticker", "ts", "split", "label", *CLASSIFIER_FEATURES)


def sequence(value: Column, length: int, lag: int = 1) -> Indicator:
    """Collect ``value`` into ``x``, oldest first, over a window of ``length`` rows ending ``lag`` rows back.

    The array is shorter if there are too few preceding rows or some values are null.
    """
    max_lag = lag + length - 1

    def collect_steps(window: WindowSpec) -> Column:
        return F.collect_list(value).over(window.rowsBetween(-max_lag, -lag))

    return Indicator({"x": F.col("_steps")}, {"_steps": collect_steps}, before=max_lag)


def _with_ticker_order(features: DataFrame, symbols: DataFrame) -> DataFrame:
    return replicated_join(
        features, symbols.select("ticker", "ticker_ord"), "ticker", F.col("ts")
    )


def _with_labels_and_returns(
    features: DataFrame, series: Series, *extra_cols: str
) -> DataFrame:
    passthrough_cols = (
        name for name in CLASSIFIER_FEATURES if name not in RETURN_FEATURES
    )
    inputs = features.select(
        *extra_cols, "ticker", "ts", "close", "volume", *passthrough_cols
    )
    return add_indicators(inputs, [forward_label(), *return_features()], series).filter(
        all_not_null(RETURN_FEATURES)
    )


def build_training_rows(
    features: DataFrame, symbols: DataFrame, series: Series
) -> DataFrame:
    """Build labels and classifier features, with a global 80/20 split ordered by symbol list position, then time."""
    labelled = _with_labels_and_returns(
        _with_ticker_order(features, symbols), series, "ticker_ord"
    )
    df = materialize(
        labelled.select("ticker_ord", "ticker", "ts", "label", *CLASSIFIER_FEATURES)
    )
    return df.withColumn("split", ticker_ordered_split(df)).select(*TRAINING_COLUMNS)


def build_training_rows_by_time(features: DataFrame, series: Series) -> DataFrame:
    """Like ``build_training_rows``, but hold out each ticker's latest period and drop rows with no future return."""
    labelled = _with_labels_and_returns(features, series).filter(
        F.isnotnull("future_return")
    )
    df = ordered_split(
        labelled.select("ticker", "ts", "label", *CLASSIFIER_FEATURES), series
    )
    return materialize(df.select(*TRAINING_COLUMNS))


def build_labelled_sequences(
    df: DataFrame,
    scaler: Scaler,
    series: Series,
    feature_cols: Sequence[str] = CLASSIFIER_FEATURES,
    lookback: int = CLASSIFIER_LOOKBACK,
) -> DataFrame:
    """Build a scaled sequence and label for each row with ``lookback`` preceding rows in its ticker and split."""
    indicators = [
        sequence(scaler.vector(feature_cols), lookback),
        has_earlier_rows("is_sample", lookback),
    ]
    samples = add_indicators(df, indicators, series.divided_by("split")).filter(
        "is_sample"
    )
    return samples.select("ticker", "ts", "split", "x", "label")


def sample_labels(df: DataFrame, series: Series) -> DataFrame:
    """Return the samples from ``build_labelled_sequences`` without their inputs, which counting doesn't need."""
    return build_labelled_sequences(df, UNSCALED, series).drop("x")


def sample_counts(df: DataFrame, lookback: int = CLASSIFIER_LOOKBACK) -> dict[str, int]:
    """Count the samples that ``build_labelled_sequences`` produces per split, using only the series lengths."""
    lengths = df.groupBy("ticker", "split").count().filter(F.col("count") > lookback)
    return {TRAIN: 0, TEST: 0} | dict(
        lengths.groupBy("split").agg(F.sum(F.col("count") - lookback)).collect()
    )


def class_weights(samples: DataFrame) -> DataFrame:
    """Compute a balanced class ``weight`` for each label, normalized to a mean of 1 across samples."""
    weight = F.col("total_rows") / (F.col("class_count") * F.col("row_count"))
    counts = class_counts(samples, "label")
    return counts.select(
        "label", F.col("row_count").alias("sample_count"), weight.alias("weight")
    )


def with_class_weights(samples: DataFrame) -> DataFrame:
    """Add each sample's class ``weight``, computed from the training split."""
    weights = dict(
        class_weights(filter_split(samples, TRAIN)).select("label", "weight").collect()
    )
    return samples.withColumn(
        "weight",
        F.when(F.col("label") == 1, weights.get(1, 1.0)).otherwise(weights.get(0, 1.0)),
    )


def build_forecast_rows(
    features: DataFrame, symbols: DataFrame, series: Series
) -> DataFrame:
    """Return forecast features for all rows. Rows with a full lookback are split 80/20; others get a null ``split``."""
    inputs = _with_ticker_order(features, symbols).select(
        "ticker_ord", "ticker", "ts", *FORECAST_FEATURES
    )
    df = materialize(
        add_indicators(
            inputs, [has_earlier_rows("is_sample", FORECAST_LOOKBACK)], series
        )
    )
    split = F.when(F.col("is_sample"), ticker_ordered_split(df.filter("is_sample")))
    return df.select("ticker", "ts", split.alias("split"), *FORECAST_FEATURES)


def build_forecast_sequences(
    df: DataFrame, scaler: Scaler, series: Series
) -> DataFrame:
    """Build one sample for each row of ``build_forecast_rows`` with a non-null ``split``.

    Each sample has the scaled lookback sequence, the scaled close as its target, and the raw close.
    Sequences cross the split boundary, so the first test samples include training rows in their lookback.
    """
    inputs = add_indicators(
        df, [sequence(scaler.vector(FORECAST_FEATURES), FORECAST_LOOKBACK)], series
    )
    samples = inputs.filter(F.isnotnull("split"))
    return samples.select(
        "ticker", "ts", "split", "x", scaler.scaled("close").alias("target"), "close"
    )


def latest_test_sequences(df: DataFrame, scaler: Scaler, count: int) -> DataFrame:
    """Return each ticker's last ``count`` test samples of ``build_forecast_sequences``, using only the rows needed."""
    recent = tail_rows(df, count + FORECAST_LOOKBACK)
    masked = recent.withColumn(
        "split", F.when(F.col("rows_back") < count, F.col("split"))
    )
    return filter_split(build_forecast_sequences(masked, scaler, Series()), TEST)
