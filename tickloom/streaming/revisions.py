"""Incremental updates to time series tables, applying new and late-arriving rows without a full recompute.

Each row's ``context_from`` holds the timestamp of the earliest row that the next row's windows need.
Recomputation starts at the ``context_from`` of the last row before a change, and only the rows
from the change onwards are written. Unchanged tickers are neither shuffled nor written.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.indicators import Indicator, lagged, running
from tickloom.operators.joins import bloom_prefilter
from tickloom.operators.series import Series
from tickloom.sources.keyed_table import KeyedTable, partition_by_period
from tickloom.sources.schemas import BAR_KEY, BAR_PARTITION_DAYS
from tickloom.sources.scratch import materialize

_PARTITIONING = partition_by_period(BAR_PARTITION_DAYS)
# How far back to search for the row preceding a change. A ticker with a longer gap is fully recomputed.
_SEARCH_HORIZON = timedelta(days=60)
_MAX_FILTER_TICKERS = 100
_WEEKLY_PARTITIONING = partition_by_period(days=7)


def open_series_table(
    spark: SparkSession, path: str, schema: str, *extra_keys: str
) -> KeyedTable:
    """Open a time-partitioned table keyed by ``ts``, ``ticker`` and any ``extra_keys``."""
    return KeyedTable(spark, path, schema, ("ts", "ticker", *extra_keys), _PARTITIONING)


def read_current_rows(table: KeyedTable) -> DataFrame:
    """Return the latest version of each row in a table opened with ``open_series_table``.

    Equivalent to ``table.read()``, but only shuffles the (ticker, week) groups that contain multiple versions.
    """
    versions_df = table.versions().withColumn("_week", _WEEKLY_PARTITIONING("ts"))
    group_keys = ("ticker", "_week")
    multi_version_groups = (
        versions_df.groupBy(*group_keys)
        .agg((F.min("version") < F.max("version")).alias("again"))
        .filter("again")
    )
    single_version_df = bloom_prefilter(
        versions_df, multi_version_groups, group_keys, "left_anti"
    ).drop("part", "version")
    return (
        table.newest(bloom_prefilter(versions_df, multi_version_groups, group_keys))
        .unionByName(single_version_df)
        .drop("_week")
    )


def context_marker(lookback_rows: int) -> Indicator:
    """Build the ``context_from`` indicator for windows that span ``lookback_rows`` preceding rows."""
    windows = {
        "_oldest_ts": lagged("ts", lookback_rows - 1),
        "_first_ts": running(F.min("ts")),
    }
    return Indicator(
        {"context_from": F.coalesce("_oldest_ts", "_first_ts")},
        windows,
        before=lookback_rows - 1,
    )


def _build_lookback_filter(
    tickers_df: DataFrame, start_column: str, margin: timedelta = timedelta()
) -> Column:
    """Build a predicate that keeps at least each ticker's rows from ``start_column`` minus ``margin`` onwards.

    The predicate uses literals to enable partition pruning and pushdown. The tickers with the earliest starts
    are listed explicitly, so that one new or very late ticker does not force a full history scan for all tickers.
    """
    start_micros = (
        F.unix_micros(start_column) - margin // timedelta(microseconds=1)
    ).alias("micros")
    earliest_starts = (
        tickers_df.select("ticker", start_micros)
        .orderBy("micros")
        .take(_MAX_FILTER_TICKERS)
    )
    if not earliest_starts:
        return F.lit(False)
    min_start, max_start = (
        F.timestamp_micros(F.lit(earliest_starts[i].micros)) for i in (0, -1)
    )
    is_listed = F.col("ticker").isin([row.ticker for row in earliest_starts])
    fallback_filter = (
        F.col("ts") >= max_start
        if len(earliest_starts) == _MAX_FILTER_TICKERS
        else F.lit(False)
    )
    return (F.col("part") >= _PARTITIONING(min_start)) & (
        fallback_filter | (is_listed & (F.col("ts") >= min_start))
    )


def filter_newer_fetches(bars: DataFrame, table: KeyedTable) -> DataFrame:
    """Return bars that are new or have a later ``fetched_at`` than the stored row. Expects deduplicated input."""
    bars = materialize(bars)
    if table.is_empty():
        return bars
    (max_ts_micros,) = table.last_partition().agg(F.unix_micros(F.max("ts"))).first()
    if max_ts_micros is None:
        return bars
    # Bars after the table's latest timestamp are always new, so they need no lookup.
    is_late = F.col("ts") <= F.timestamp_micros(F.lit(max_ts_micros))
    late_bars = bars.filter(is_late)
    stored_df = table.sharing_keys_with(late_bars)(table.versions())
    lookup_df = stored_df.select(
        *(F.col(name).alias(f"known_{name}") for name in (*BAR_KEY, "fetched_at"))
    )
    key_conditions = [F.col(name) == F.col(f"known_{name}") for name in BAR_KEY]
    newer_bars = late_bars.join(
        lookup_df,
        [*key_conditions, F.col("fetched_at") <= F.col("known_fetched_at")],
        "left_anti",
    )
    return bars.filter(~is_late.eqNullSafe(True)).unionByName(materialize(newer_bars))


def _get_recompute_ranges(updates_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return each updated ticker's earliest change (``revised_from``) and lookback start (``needed_from``)."""
    first_changes_df = updates_df.groupBy("ticker").agg(
        F.min("ts").alias("revised_from")
    )
    lookback_starts_df = (
        table.versions()
        .filter(
            _build_lookback_filter(first_changes_df, "revised_from", _SEARCH_HORIZON)
        )
        .join(first_changes_df, "ticker")
        .filter(F.col("ts") < F.col("revised_from"))
        .groupBy("ticker")
        .agg(F.max_by("context_from", F.struct("ts", "version")).alias("needed_from"))
    )
    needed_from = F.coalesce("needed_from", F.expr("TIMESTAMP '0001-01-01 00:00:00Z'"))
    return first_changes_df.join(lookback_starts_df, "ticker", "left").withColumn(
        "needed_from", needed_from
    )


def _read_context_rows(updates_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Read stored rows in the recompute ranges, excluding updated keys, and add each ticker's ``revised_from``."""
    ranges_df = materialize(_get_recompute_ranges(updates_df, table))
    stored_df = table.versions().filter(
        _build_lookback_filter(ranges_df, "needed_from")
    )
    context_df = table.newest(
        stored_df.join(ranges_df, "ticker").filter(F.col("ts") >= F.col("needed_from"))
    )
    # Force a sort-merge join: the batch's keys look small on disk but must not be broadcast.
    return context_df.join(
        updates_df.select(*BAR_KEY).hint("merge"), list(BAR_KEY), "left_anti"
    )


def upsert_and_recompute(
    table: KeyedTable,
    updates_df: DataFrame,
    recompute: Callable[[DataFrame, Series], DataFrame],
    resumed: Sequence[str] = (),
    looks_ahead: bool = False,
) -> DataFrame:
    """Upsert ``updates_df`` into the table, recompute dependent rows, and return the rows written.

    ``recompute`` receives the tail of each updated series, with the columns of ``updates_df`` and the stored
    values of the ``resumed`` columns. It must add the derived columns and a ``context_marker``. Set
    ``looks_ahead`` if its windows include following rows, so that the preceding context rows are rewritten too.
    Materialize ``updates_df`` first, because it is read several times.
    """
    if table.is_empty():
        input_df = updates_df.withColumns(
            dict.fromkeys(resumed, F.lit(None).cast("double"))
        )
        return table.upsert(
            recompute(input_df, Series.measure(input_df)), rebalance=False
        )
    stored_context = F.col("context_from").alias("stored_context")
    context_df = _read_context_rows(updates_df, table).select(
        *updates_df.columns, *resumed, "revised_from", stored_context
    )
    input_df = materialize(context_df).unionByName(
        updates_df.withColumn("revised_from", F.col("ts")), allowMissingColumns=True
    )
    recomputed_df = recompute(input_df, Series.measure(input_df))
    is_context = F.col("ts") < F.col("revised_from")
    if not looks_ahead:
        return table.upsert(recomputed_df.filter(~is_context), rebalance=False)
    # A context row's own lookback starts before the loaded range, so keep its stored context_from.
    context_from = F.when(is_context, F.col("stored_context")).otherwise(
        F.col("context_from")
    )
    return table.upsert(
        recomputed_df.withColumn("context_from", context_from), rebalance=False
    )
