"""Queries over price bars, trades and provider files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import ingest
from tickloom.jobs.workspace import Workspace
from tickloom.operators import bar_files, bars, series, splits
from tickloom.sources.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from tickloom.sources.tables import read_table

HISTORY_MONTHS = 24


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated hourly bars for the listed tickers over the trailing two years."""
    recent = bars.filter_trailing_months(
        read_table(spark, data_dir, "bars"), HISTORY_MONTHS
    )
    listed = bars.nullify_non_finite(bars.deduplicate_bars(recent)).join(
        read_table(spark, data_dir, "symbols"), "ticker"
    )
    return listed.select(*BAR_KEY, *BAR_VALUE_COLUMNS, "ticker_ord")


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the provider's hourly and daily CSV exports and return the stored, typed bars. Quarantines bad lines."""
    stored = ingest.normalize_bars(
        read_table(spark, data_dir, "bar_files"), Workspace.temporary(spark)
    )
    return stored.drop("fetched_at")


def rejected_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines from the provider's exports, each with its location and rejection reason."""
    return bar_files.bad_lines(
        bar_files.parse_bar_lines(read_table(spark, data_dir, "bar_files"))
    )


def _read_file_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_files.filter_valid_bars(
        bar_files.parse_bar_lines(read_table(spark, data_dir, "bar_files"))
    )


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bar table and the provider's files by column name, keeping duplicates."""
    table_bars = bars.nullify_non_finite(read_table(spark, data_dir, "bars"))
    return bars.union_series(
        table=table_bars, file=_read_file_bars(spark, data_dir).drop("fetched_at")
    )


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bar table and then the provider's files into the current bars table, and return its contents."""
    table = ingest.current_bars(spark, Workspace.temporary(spark))
    ingest.upsert_fetched_bars(read_table(spark, data_dir, "bars"), table)
    ingest.upsert_file_bars(_read_file_bars(spark, data_dir), table)
    return table.read().drop("line_no")


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trades into hourly OHLCV bars."""
    return bars.aggregate_ohlcv_bars(read_table(spark, data_dir, "trades"))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly bars into daily bars by each exchange's local date."""
    hourly = bars.deduplicate_bars(read_table(spark, data_dir, "bars"))
    return bars.aggregate_daily_bars(hourly, read_table(spark, data_dir, "symbols"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, hour and weekday of each listed ticker's bars in the exchange's time zone."""
    bar_keys = read_table(spark, data_dir, "bars").select(*BAR_KEY).distinct()
    return bars.with_calendar(bar_keys, read_table(spark, data_dir, "symbols"))


def tail_rows(spark: SparkSession, data_dir: str, count: int = 24) -> DataFrame:
    """Return each ticker's latest ``count`` bars, with a zero-based rank in ``bars_back``, newest first."""
    current = bars.nullify_non_finite(
        bars.deduplicate_bars(read_table(spark, data_dir, "bars"), ["close", "volume"])
    )
    return series.tail_rows(current, count).select(
        *BAR_KEY, F.col("rows_back").alias("bars_back"), "close", "volume"
    )


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticker's bars by time: the first 80 percent for training, the rest for testing."""
    raw_bars = read_table(spark, data_dir, "bars")
    profile = bars.profile_bars(raw_bars)
    return splits.ordered_split(
        profile.without_repeats(raw_bars.select(*BAR_KEY)), profile
    )
