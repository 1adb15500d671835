"""Build hourly OHLCV bars from a streaming trade feed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.workspace import Workspace
from tickloom.operators.bars import (
    OHLCV_COLUMNS,
    combine_bars,
    clean_trades,
    trades_to_partial_bars,
)
from tickloom.sources.keyed_table import KeyedTable, partition_by_period
from tickloom.streaming.feeds import process_available_batches, read_feed
from tickloom.streaming.revisions import open_series_table

_TRADE_SCHEMA = (
    "trade_id bigint, ticker string, ts timestamp, price double, shares bigint"
)
_BAR_SCHEMA = (
    "ticker string, ts timestamp, open double, high double, low double, close double, volume bigint, "
    "trade_count bigint, first_trade struct<ts: timestamp, trade_id: bigint, price: double>, "
    "last_trade struct<ts: timestamp, trade_id: bigint, price: double>"
)


def stream_ohlcv_bars(
    spark: SparkSession, inbox: str, workspace: Workspace
) -> DataFrame:
    """Ingest new trades from ``inbox`` and return all bars.

    Each trade is counted exactly once in its event-time hour, however late it arrives. Trades are
    deduplicated against a table of processed trades and then merged into the stored bars, so a late
    trade updates one bar without rereading that bar's earlier trades.
    """
    folder = workspace.path("live_bars")
    trade_table = KeyedTable(
        spark,
        f"{folder}/trades",
        _TRADE_SCHEMA,
        ("ts", "trade_id"),
        partition_by_period(days=1),
    )
    bar_table = open_series_table(spark, f"{folder}/bars", _BAR_SCHEMA)

    def ingest_batch(trades: DataFrame, batch_id: int) -> None:
        processed_trades = trade_table.for_batch(batch_id)
        new_trades = processed_trades.upsert(
            processed_trades.unseen(clean_trades(trades))
        )
        bar_table.for_batch(batch_id).merge(
            trades_to_partial_bars(new_trades), combine_bars
        )

    process_available_batches(read_feed(spark, inbox, "trades"), folder, ingest_batch)
    return bar_table.read().select(*OHLCV_COLUMNS)
