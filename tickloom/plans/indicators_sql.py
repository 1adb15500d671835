"""DuckDB SQL implementations of the indicator queries. EMAs are computed row by row with a recursive CTE."""

from tickloom.plans.bars_sql import (
    DEDUPLICATED_BARS_SQL,
    OHLCV_BARS_SQL,
    CLEAN_TRADES_SQL,
)
from tickloom.sources.schemas import BAR_VALUE_COLUMNS, INDICATOR_COLUMNS

TICKER_WINDOW = "(PARTITION BY ticker ORDER BY ts)"


def rolling_sql(agg_func: str, expr: str, window_size: int, window: str = "w") -> str:
    frame = f"OVER ({window} ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({expr}) {frame} = {window_size} THEN {agg_func}({expr}) {frame} END"


def returns_sql(source_sql: str, window: str = TICKER_WINDOW) -> str:
    """Build SQL adding log returns of close and volume, and rolling volatility, to ``source_sql``."""
    ratio_template = "(({0} + 1e-6) / nullif(lag({0}) OVER w + 1e-6, 0))"
    return f"""
    SELECT *, {rolling_sql("stddev_samp", "close_ret", 10)} AS volatility
    FROM (
        SELECT *, CASE WHEN close_growth > 0 AND isfinite(close_growth) THEN ln(close_growth) END AS close_ret,
               CASE WHEN volume_growth > 0 AND isfinite(volume_growth) THEN ln(volume_growth) END AS volume_ret
        FROM (
            SELECT *, {ratio_template.format("close")} AS close_growth, {ratio_template.format("volume::DOUBLE")} AS volume_growth
            FROM ({source_sql}) WINDOW w AS {window}
        )
    )
    WINDOW w AS {window}
    """


def labels_sql(source_sql: str) -> str:
    """Build SQL adding the six-row forward return and its label to ``source_sql``."""
    return f"""
    SELECT *, if(future_return > 0.003::DOUBLE, 1, 0) AS label
    FROM (SELECT *, (lead(close, 6) OVER {TICKER_WINDOW} - close) / nullif(close, 0) AS future_return FROM ({source_sql}))
    """


def _with_emas_sql(source_sql: str) -> str:
    """Build SQL adding both EMAs, MACD and its signal line. The source must have a per-ticker row number ``n``."""
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED ({source_sql}),
    histories AS MATERIALIZED (SELECT ticker, list(close ORDER BY n) AS closes FROM numbered GROUP BY ticker),
    averages(ticker, n, ema_12, ema_26, signal_line) AS (
        SELECT ticker, 1, closes[1], closes[1], 0::DOUBLE FROM histories
        UNION ALL
        SELECT ticker, n, fast, slow, (1 - 2 / 10) * signal_line + 2 / 10 * (fast - slow)
        FROM (
            SELECT ticker, n + 1 AS n, signal_line,
                   (1 - 2 / 13) * ema_12 + 2 / 13 * closes[averages.n + 1] AS fast,
                   (1 - 2 / 27) * ema_26 + 2 / 27 * closes[averages.n + 1] AS slow
            FROM averages JOIN histories USING (ticker)
            WHERE averages.n < len(closes)
        )
    )
    SELECT *, ema_12 - ema_26 AS macd FROM numbered JOIN averages USING (ticker, n)
    """


def _with_price_changes_sql(source_sql: str, order_by: str = "ts") -> str:
    return f"""
    SELECT *, row_number() OVER w AS n, coalesce(close - lag(close) OVER w, 0) AS move,
           close / nullif(lag(close) OVER w, 0) - 1 AS pct_change
    FROM ({source_sql}) WINDOW w AS (PARTITION BY ticker ORDER BY {order_by})
    """


_FILLED = ", ".join(f"coalesce({name}, 0) AS {name}" for name in BAR_VALUE_COLUMNS)
_SERIES_SQL = _with_price_changes_sql(
    f"SELECT ticker, ts, {_FILLED} FROM ({DEDUPLICATED_BARS_SQL})"
)

_MEAN = rolling_sql("avg", "close", 20)
_DEVIATION = rolling_sql("stddev_samp", "close", 20)
_IS_FLAT = f"{rolling_sql('min', 'close', 20)} = {rolling_sql('max', 'close', 20)}"
_LOWEST = rolling_sql("min", "low", 14)
_HIGHEST = rolling_sql("max", "high", 14)
_RISES = rolling_sql("sum", "greatest(move, 0)", 14)
_FALLS = rolling_sql("sum", "greatest(-move, 0)", 14)

_SMA = f"{_MEAN} AS sma_20, {rolling_sql('avg', 'close', 50)} AS sma_50"
_BANDS = f"""
    {_MEAN} AS ma_20, if({_IS_FLAT}, 0, {_DEVIATION}) AS std_20,
    ma_20 + 2 * std_20 AS upper_band, ma_20 - 2 * std_20 AS lower_band,
    (close - lower_band) / nullif(upper_band - lower_band, 0) AS bollinger_b
"""
_RSI = f"100 * {_RISES} / nullif({_RISES} + {_FALLS}, 0) AS rsi"
_ROC = "100 * (close - lag(close, 10) OVER w) / nullif(lag(close, 10) OVER w, 0) AS roc"
_STOCHASTIC = (
    f"100 * (close - {_LOWEST}) / nullif({_HIGHEST} - {_LOWEST}, 0) AS stoch_k"
)
_ATR = f"{rolling_sql('avg', 'high - low', 14)} AS atr"
_OBV = "(sum(sign(move) * volume) OVER (w ROWS UNBOUNDED PRECEDING))::DOUBLE AS obv"
_LAGS = ", ".join(
    f"lag(pct_change, {offset}) OVER w AS lag_{offset}" for offset in range(1, 11)
)
_ALL_INDICATORS = ", ".join(
    ["macd", "signal_line", _BANDS, _SMA, _RSI, _ROC, _STOCHASTIC, _ATR, _OBV, _LAGS]
)


def _window_select_sql(columns: str, source_sql: str = _SERIES_SQL) -> str:
    return (
        f"SELECT ticker, ts, {columns} FROM ({source_sql}) WINDOW w AS {TICKER_WINDOW}"
    )


PRICE_CHANGES_SQL = _window_select_sql(
    "close - lag(close) OVER w AS price_diff, pct_change"
)
LAGGED_RETURNS_SQL = _window_select_sql(_LAGS)
SMA_SQL = _window_select_sql(_SMA)
EMA_SQL = _window_select_sql("ema_12, ema_26", _with_emas_sql(_SERIES_SQL))
MACD_SQL = _window_select_sql("macd, signal_line", _with_emas_sql(_SERIES_SQL))
BOLLINGER_BANDS_SQL = _window_select_sql(_BANDS)
RSI_SQL = _window_select_sql(_RSI)
RATE_OF_CHANGE_SQL = _window_select_sql(_ROC)
STOCHASTIC_K_SQL = _window_select_sql(_STOCHASTIC)
ATR_SQL = _window_select_sql(_ATR)
OBV_SQL = _window_select_sql(_OBV)
LOG_RETURNS_VOLATILITY_SQL = _window_select_sql(
    "close_ret, volume_ret, volatility", returns_sql(_SERIES_SQL)
)
FORWARD_LABEL_SQL = _window_select_sql("future_return, label", labels_sql(_SERIES_SQL))

BARS_WITH_INDICATORS_SQL = _window_select_sql(
    f"{', '.join(BAR_VALUE_COLUMNS)}, {_ALL_INDICATORS}", _with_emas_sql(_SERIES_SQL)
)
WITH_INDICATORS_SQL = f"SELECT ticker, ts, close, {', '.join(INDICATOR_COLUMNS)} FROM ({BARS_WITH_INDICATORS_SQL})"

TRADE_BAR_INDICATORS_SQL = f"""
SELECT * FROM ({_window_select_sql(f"close, {_MEAN} AS sma_20, {_RSI}", _with_price_changes_sql(OHLCV_BARS_SQL))})
WHERE sma_20 IS NOT NULL AND rsi IS NOT NULL
"""

_TRADE_SERIES_SQL = _with_price_changes_sql(
    f"SELECT *, price AS close FROM ({CLEAN_TRADES_SQL})", "ts, trade_id"
)

TRADE_MACD_OBV_SQL = f"""
SELECT trade_id, ticker, ts, macd, signal_line,
       (sum(sign(move) * shares) OVER (PARTITION BY ticker ORDER BY n))::BIGINT AS obv
FROM ({_with_emas_sql(_TRADE_SERIES_SQL)})
"""
