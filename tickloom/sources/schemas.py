"""Explicit table schemas. This package never uses schema inference."""

TABLES = {
    "symbols": "ticker string, ticker_ord bigint, company string, tz string",
    "trades": "trade_id bigint, ticker string, ts timestamp, price double, shares bigint, received_at timestamp",
    "bars": (
        "ticker string, ts timestamp, open double, high double, low double, close double, volume bigint, "
        "dividends double, stock_splits double, fetched_at timestamp"
    ),
    "bar_files": "file_id bigint, ticker string, fetched_at timestamp, content string",
    "news_responses": "response_id bigint, ticker string, fetched_at timestamp, body string",
    "headlines": "headline_id bigint, published_at timestamp, lang string, outlet string, title string, label string",
    "lexicon": "word string, polarity int",
    "requests": "request_id bigint, received_at timestamp, body string",
    "saved_models": (
        "model string, lookback int, features array<string>, centers array<double>, scales array<double>, "
        "layers array<struct<name: string, kernel: array<array<double>>, recurrent: array<array<double>>, "
        "bias: array<double>>>"
    ),
    "experiments": "experiment string, created_at timestamp",
    "runs": (
        "run_id string, experiment string, status string, start_time timestamp, params map<string, string>, "
        "metrics map<string, double>, val_losses array<double>"
    ),
    "predictions": (
        "run_id string, ticker string, ts timestamp, probability double, forecast_close double, logged_at timestamp"
    ),
    "text_model": "file_name string, content binary",
}

BAR_KEY = ("ticker", "ts")
# Partition width, in days, for tables that are updated incrementally as bars arrive.
BAR_PARTITION_DAYS = 28
BAR_VALUE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "stock_splits",
)

INDICATOR_COLUMNS = (
    "macd",
    "signal_line",
    "ma_20",
    "std_20",
    "upper_band",
    "lower_band",
    "sma_20",
    "sma_50",
    "rsi",
    "roc",
    "bollinger_b",
    "stoch_k",
    "atr",
    "obv",
    *(f"lag_{lag}" for lag in range(1, 11)),
)

DATASET_COLUMNS = (
    *BAR_KEY,
    *BAR_VALUE_COLUMNS,
    "hour",
    "day_of_week",
    "sentiment",
    *INDICATOR_COLUMNS,
)
_COLUMN_TYPE_OVERRIDES = {
    "ticker": "string",
    "ts": "timestamp",
    "volume": "bigint",
    "hour": "int",
    "day_of_week": "int",
}
DATASET_SCHEMA = ", ".join(
    f"{name} {_COLUMN_TYPE_OVERRIDES.get(name, 'double')}" for name in DATASET_COLUMNS
)
