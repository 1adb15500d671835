"""Helpers for building small test inputs and comparing results."""

import io
import json
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tickloom.sources.schemas import TABLES
from tickloom.sources.tables import create_local_dataframe, table_path

START = datetime(2024, 3, 4, tzinfo=UTC)
LEXICON = [("gains", 1), ("strong", 1), ("falls", -1), ("weak", -1)]
NAN, INF = float("nan"), float("inf")


def hour(offset):
    return START + timedelta(hours=offset)


def table(spark, name, rows):
    return create_local_dataframe(spark, rows, TABLES[name])


def make_bar(ticker, hour_offset, close, volume=10, fetched=0, spread=1.0):
    high, low = (None, None) if close is None else (close + spread, close - spread)
    return (
        ticker,
        hour(hour_offset),
        close,
        high,
        low,
        close,
        volume,
        0.0,
        0.0,
        hour(hour_offset + 1 + fetched),
    )


def random_bars(ticker, count, seed=0):
    rng = np.random.default_rng(seed)
    closes = np.round(100 * np.exp(np.cumsum(rng.normal(0, 0.005, count))), 2)
    return [
        make_bar(ticker, n, float(close), int(rng.integers(0, 5000)))
        for n, close in enumerate(closes)
    ]


def make_sliding_window_samples(spark, task, count, noise=0.0, decimals=6):
    """Build weighted sliding windows over a random series. Labels derive from the oldest step's first feature."""
    rng = np.random.default_rng(0)
    steps = (
        rng.normal(size=(count + task.lookback, len(task.features))).round(decimals)
        + 0.0
    )
    signal = steps[:count, 0] + noise * rng.normal(size=count)
    labels = 1.0 * (signal > 0) if task.is_classifier else signal
    weights = 1 + labels / 2 if task.is_classifier else np.ones(count)
    splits = np.where(np.arange(count) < 0.8 * count, "train", "test")
    rows = [
        (
            hour(n),
            splits[n],
            steps[n : n + task.lookback].tolist(),
            labels[n],
            weights[n],
        )
        for n in range(count)
    ]
    schema = f"ts timestamp, split string, x array<array<double>>, {task.truth} double, weight double"
    return create_local_dataframe(spark, rows, schema).coalesce(1)


def make_news_response(response_id, ticker, articles, fetched=0):
    return (
        response_id,
        ticker,
        hour(fetched),
        json.dumps({"status": "ok", "articles": articles}),
    )


def article(title, published="2024-03-04T12:00:00Z", **extra_fields):
    return {"title": title, "publishedAt": published, **extra_fields}


def make_scoring_record(index, **overrides):
    """Build one record for a scoring request."""
    prices = {
        "close": 50 + index % 7,
        "volume": 900 + 13 * index,
        "rsi": 40.5,
        "macd": 0.2,
        "signal_line": 0.1,
    }
    return {
        "timestamp": "any",
        **prices,
        "atr": 0.7,
        "sentiment": 0,
        "hour": index % 24,
        "day_of_week": 2,
        **overrides,
    }


def make_scoring_request(request_id, body):
    return (
        request_id,
        hour(request_id),
        json.dumps(body) if isinstance(body, list) else body,
    )


def history(length):
    return [make_scoring_record(index) for index in range(length)]


def write_tables(spark, folder, **tables):
    """Append rows to the input tables in ``folder``."""
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(
            table_path(str(folder), name)
        )
    return str(folder)


def collect_dicts(df, *order_by):
    """Collect rows as dictionaries, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_tuples(df, *order_by):
    return [tuple(row.values()) for row in collect_dicts(df, *order_by)]


def column(df, name, *order_by):
    return [row[name] for row in collect_dicts(df, *(order_by or ["ts"]))]


def plan_text(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables present in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _is_float_or_list(data_type):
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _to_numpy(values):
    values = values.combine_chunks()
    while pa.types.is_list(values.type):
        values = values.flatten()
    assert values.type == pa.float64()
    return values.to_numpy(zero_copy_only=False)


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-9):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable = [field for field in actual.schema if not pa.types.is_list(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable, key=lambda f: _is_float_or_list(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if _is_float_or_list(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                _to_numpy(actual_col),
                _to_numpy(expected_col),
                rtol=rtol,
                atol=atol,
                err_msg=field.name,
            )
        else:
            assert actual_col.type == expected_col.type, field.name
            assert actual_col.equals(expected_col), field.name
