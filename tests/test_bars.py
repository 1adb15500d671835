"""Tests for processing fetched bars, trades and provider CSV files."""

from datetime import UTC, date, datetime, timedelta

from tests.helpers import INF, NAN, START, make_bar, column, hour, collect_dicts, table
from tickloom.jobs import ingest
from tickloom.jobs.workspace import Workspace
from tickloom.operators import bars
from tickloom.operators.bar_files import filter_valid_bars, parse_bar_lines


def at(ticker, ts, close=1.0):
    return ticker, ts, close, close, close, close, None, None, None, ts


def test_deduplication_keeps_latest_fetch_even_with_null_values(spark):
    fetches = [
        make_bar("A", 0, 1.0),
        make_bar("A", 0, None, fetched=2),
        make_bar("A", 1, 3.0),
        make_bar("A", 1, 3.0),
        make_bar("a", 1, NAN),
    ]
    latest_df = bars.nullify_non_finite(
        bars.deduplicate_bars(table(spark, "bars", fetches))
    )
    assert column(latest_df, "close", "ticker", "ts") == [None, 3, None]


def test_two_year_cutoff_from_leap_day_is_february_28(spark):
    cutoff = datetime(2022, 2, 28, 23, 30, tzinfo=UTC)
    latest_ts = datetime(2024, 2, 29, 23, 30, tzinfo=UTC)
    after_cutoff = cutoff + timedelta(microseconds=1)
    bars_df = table(
        spark, "bars", [at("A", ts) for ts in (cutoff, after_cutoff, latest_ts)]
    )
    assert column(bars.filter_trailing_months(bars_df, 24), "ts") == [
        after_cutoff,
        latest_ts,
    ]


def test_calendar_uses_exchange_timezone_across_dst(spark):
    symbols = table(
        spark,
        "symbols",
        [("NY", 0, None, "America/New_York"), ("IN", 1, None, "Asia/Kolkata")],
    )
    bar_rows = [
        at("IN", datetime(1969, 12, 28, 18, 30, tzinfo=UTC)),
        at("NY", datetime(2024, 3, 10, 6, 59, 59, tzinfo=UTC)),
        at("NY", datetime(2024, 3, 10, 7, 0, tzinfo=UTC)),
        at("UNLISTED", START),
    ]
    rows = collect_dicts(
        bars.with_calendar(table(spark, "bars", bar_rows), symbols), "ts"
    )
    assert [(row["local_date"], row["hour"], row["day_of_week"]) for row in rows] == [
        (date(1969, 12, 29), 0, 0),
        (date(2024, 3, 10), 1, 6),
        (date(2024, 3, 10), 3, 6),
    ]


def test_daily_bars_ignore_null_and_non_finite_values_per_column(spark):
    hourly_df = table(
        spark,
        "bars",
        [at("A", hour(n), close) for n, close in enumerate([None, 2.0, 0.0, INF])],
    )
    (daily_bar,) = collect_dicts(
        bars.aggregate_daily_bars(
            hourly_df, table(spark, "symbols", [("A", 0, None, "UTC")])
        )
    )
    assert list(daily_bar.values())[2:] == [2, 2, 0, 0, None, 4]


def test_ohlcv_bars_ignore_duplicate_trades_and_invalid_prices(spark):
    prices = {7: 3.0, 2: 5.0, 9: 4.0, 10: NAN, 11: INF, 12: 0.0, 13: None}
    trades = [
        (trade_id, "A", hour(0.5), price, None if trade_id == 9 else 10, hour(1))
        for trade_id, price in prices.items()
    ]
    (row,) = collect_dicts(
        bars.aggregate_ohlcv_bars(table(spark, "trades", trades + trades[:1]))
    )
    assert list(row.values()) == ["A", hour(0), 5, 5, 3, 4, 20, 3]


# Synthetic test data with intentionally malformed lines.
MALFORMED_CSV = "\r\n".join(
    [
        "Volume,Date,Datetime,Close,Note",
        "5,x,2024-03-04 09:30:00-05:00,-1.5,any",
        "",
        ",,2024-03-04,,",
        "5,x,2024-03-04",
        "5,x,2024-02-30,1,",
        "5,x,2024-03-04 09:30:00,1,",
        "5,x,2024-03-04,1e3,",
        "5,x,2024-03-04, 1,",
        "5.0,x,2024-03-04,1,",
        "9223372036854775808,x,2024-03-04,1,",
    ]
)


def test_parses_each_file_by_header_and_quarantines_malformed_lines(spark, workspace):
    contents = [
        MALFORMED_CSV,
        "Date,Open\n2024-03-05,2\n",
        None,
        "date,Open\n2024-03-05,2",
        "\nDate\n2024-03-05",
    ]
    files = table(
        spark,
        "bar_files",
        [(n, "A", START, content) for n, content in enumerate(contents)],
    )
    valid_rows = collect_dicts(
        ingest.normalize_bars(files, workspace), "file_id", "line_no"
    )
    assert [
        [
            row[name]
            for name in ("line_no", "bar_interval", "ts", "open", "close", "volume")
        ]
        for row in valid_rows
    ] == [
        [2, "1h", hour(14.5), None, -1.5, 5],
        [4, "1h", hour(0), None, None, None],
        [2, "1d", hour(24), 2, None, None],
    ]
    assert column(
        spark.read.parquet(workspace.path("bad_lines")), "reason", "line_no"
    ) == [
        "wrong number of cells",
        *["unreadable time"] * 2,
        *["unreadable close"] * 2,
        *["unreadable volume"] * 2,
    ]
    assert column(
        spark.read.parquet(workspace.path("bad_files")), "file_id", "file_id"
    ) == [2, 3, 4]


def test_bar_upserts_are_order_independent(spark, workspace):
    def make_file_bars(file_id, fetched_hour, *lines):
        content = "\n".join(
            [
                "Datetime,Close",
                *(f"2024-03-04 0{n}:00:00+00:00,{close}" for n, close in lines),
            ]
        )
        return filter_valid_bars(
            parse_bar_lines(
                table(spark, "bar_files", [(file_id, "A", hour(fetched_hour), content)])
            )
        )

    fetched_df = table(
        spark,
        "bars",
        [
            make_bar("A", 0, 1.0, fetched=4),
            make_bar("A", 1, 2.0, fetched=9),
            make_bar("A", 2, 3.0),
        ],
    )
    upserts = [
        lambda target: ingest.upsert_fetched_bars(fetched_df, target),
        lambda target: ingest.upsert_file_bars(
            make_file_bars(1, 5, (0, 10), (1, 20), (3, 40)), target
        ),
        lambda target: ingest.upsert_file_bars(
            make_file_bars(2, 5, (2, ""), (3, 41), (3, 39)), target
        ),
    ]
    for index, order in enumerate([upserts, upserts[::-1]]):
        target = ingest.current_bars(spark, Workspace(workspace.path(str(index))))
        for upsert in (*order, order[0]):
            upsert(target)
        actual = [
            (row["close"], row["file_id"]) for row in collect_dicts(target.read(), "ts")
        ]
        assert actual == [(10, 1), (2, None), (None, 2), (39, 2)]
