"""Order-preserving train/test splits."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.selection import row_at_fraction
from tickloom.operators.series import Series

TRAIN, TEST = "train", "test"
TRAIN_SHARE = Fraction(4, 5)


def _split_column(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col("split") == split)


def ordered_split(
    df: DataFrame, series: Series | None = None, share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Split each series by time, assigning its first ``floor(share * n)`` rows to training. Also adds row numbers."""
    numbered = (series or Series.measure(df)).numbered(df)
    is_train = (
        F.col("row_no") * share.denominator <= F.col("series_rows") * share.numerator
    )
    return numbered.withColumn("split", _split_column(is_train))


def global_ordered_split(
    df: DataFrame, *order_cols: Column, share: Fraction = TRAIN_SHARE
) -> Column:
    """Return a ``split`` column that assigns the first ``floor(share * n)`` rows of the table to training.

    Only the first test row is looked up. The split is then a comparison with a literal, so the rows
    themselves are never sorted or shuffled. ``order_cols`` must form a unique, non-null sort key.
    """
    aliased_cols = [
        column.alias(f"order_{index}") for index, column in enumerate(order_cols)
    ]
    sort_keys = df.select(*aliased_cols)
    first_test_row = row_at_fraction(sort_keys, share)
    if first_test_row is None:
        return F.lit(TEST)
    boundary = [
        F.lit(first_test_row[name]).cast(dtype).alias(name)
        for name, dtype in sort_keys.dtypes
    ]
    return _split_column(F.struct(*aliased_cols) < F.struct(*boundary))


def ticker_ordered_split(df: DataFrame, share: Fraction = TRAIN_SHARE) -> Column:
    """Return a global ``split`` column ordered by symbol list position, then time, holding out the last tickers."""
    return global_ordered_split(
        df, F.col("ticker_ord"), F.col("ticker"), F.unix_micros("ts"), share=share
    )
