"""DuckDB SQL implementations of the bar queries."""

from tickloom.operators.bar_files import VALUE_HEADERS
from tickloom.sources.schemas import BAR_VALUE_COLUMNS


def finite_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


_VALUES = ", ".join(BAR_VALUE_COLUMNS)
_FINITE_VALUES = ", ".join(
    f"{finite_sql(name)} AS {name}" for name in BAR_VALUE_COLUMNS
)

DEDUPLICATED_BARS_SQL = f"""
SELECT ticker, ts, {_FINITE_VALUES}, fetched_at
FROM bars
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC) = 1
"""

READ_BARS_SQL = f"""
SELECT ticker, ts, {_VALUES}, ticker_ord
FROM ({DEDUPLICATED_BARS_SQL}) JOIN symbols USING (ticker)
WHERE timezone('UTC', ts) > (SELECT timezone('UTC', max(ts)) - INTERVAL 2 YEARS FROM bars)
"""

_CELLS = ", ".join(
    f"cells[list_position(header, '{header}')] AS {name}_cell"
    for name, header in VALUE_HEADERS.items()
)
_NUMBERS = ", ".join(
    (
        rf"try_cast(regexp_extract({name}_cell, '^-?\d+$') AS BIGINT) AS {name}"
        if name == "volume"
        else rf"try_cast(regexp_extract({name}_cell, '^-?\d+(\.\d+)?$') AS DOUBLE) AS {name}"
    )
    for name in BAR_VALUE_COLUMNS
)
_INVALID_NUMBER_CASES = " ".join(
    f"WHEN {name}_cell <> '' AND {name} IS NULL THEN 'unreadable {name}'"
    for name in BAR_VALUE_COLUMNS
)

_BAR_LINES_SQL = rf"""
WITH files AS (
    SELECT *, regexp_split_to_array(content, '\r?\n') AS lines, string_split(lines[1], ',') AS header FROM bar_files
), lines AS (
    SELECT file_id, ticker, fetched_at, header, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no,
           CASE WHEN 'Datetime' IN header THEN '1h' WHEN 'Date' IN header THEN '1d' END AS bar_interval
    FROM files
), split AS (
    SELECT *, string_split(line, ',') AS cells, {_CELLS},
           cells[list_position(header, if(bar_interval = '1h', 'Datetime', 'Date'))] AS time_cell
    FROM lines
    WHERE line_no > 1 AND line <> '' AND bar_interval IS NOT NULL
), typed AS (
    SELECT *, {_NUMBERS},
           try_cast(CASE
               WHEN time_cell SIMILAR TO '\d{{4}}-\d\d-\d\d' THEN time_cell || ' 00:00:00+00:00'
               WHEN time_cell SIMILAR TO '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d:\d\d' THEN time_cell
           END AS TIMESTAMPTZ) AS ts
    FROM split
)
SELECT *, CASE WHEN len(cells) <> len(header) THEN 'wrong number of cells'
               WHEN ts IS NULL THEN 'unreadable time' {_INVALID_NUMBER_CASES} END AS reason
FROM typed
"""

NORMALIZE_BARS_SQL = f"""
SELECT file_id, line_no, bar_interval, ticker, ts, {_VALUES} FROM ({_BAR_LINES_SQL}) WHERE reason IS NULL
"""

REJECTED_BAR_LINES_SQL = f"""
SELECT file_id, line_no, ticker, line, reason FROM ({_BAR_LINES_SQL}) WHERE reason IS NOT NULL
"""

UNION_SERIES_SQL = f"""
SELECT 'table' AS feed, ticker, ts, {_FINITE_VALUES}, fetched_at FROM bars
UNION ALL BY NAME
SELECT 'file' AS feed, * FROM ({NORMALIZE_BARS_SQL})
"""

UPSERT_BARS_SQL = f"""
SELECT ticker, ts, {_VALUES}, fetched_at, file_id
FROM (
    SELECT * FROM ({DEDUPLICATED_BARS_SQL})
    UNION ALL BY NAME
    SELECT * FROM ({_BAR_LINES_SQL}) WHERE reason IS NULL AND bar_interval = '1h'
)
QUALIFY row_number() OVER (
    PARTITION BY ticker, ts ORDER BY fetched_at DESC, file_id DESC NULLS LAST, line_no DESC
) = 1
"""

CLEAN_TRADES_SQL = """
SELECT DISTINCT trade_id, ticker, ts, price, coalesce(shares, 0) AS shares
FROM trades
WHERE isfinite(price) AND price > 0
"""

OHLCV_BARS_SQL = f"""
SELECT ticker, hour_start AS ts, first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY traded_at, trade_id) AS close, sum(shares)::BIGINT AS volume,
       count(*) AS trade_count
FROM (
    SELECT * RENAME (ts AS traded_at), timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start
    FROM ({CLEAN_TRADES_SQL})
)
GROUP BY ticker, hour_start
"""

DAILY_BARS_SQL = f"""
SELECT ticker, timezone(tz, ts)::DATE AS local_date,
       first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close, sum(volume)::BIGINT AS volume,
       count(*) AS bar_count
FROM ({DEDUPLICATED_BARS_SQL}) JOIN symbols USING (ticker)
GROUP BY ticker, local_date
"""

CALENDAR_FEATURES_SQL = """
SELECT DISTINCT ticker, ts, timezone(tz, ts)::DATE AS local_date, hour(timezone(tz, ts))::INT AS hour,
       (isodow(timezone(tz, ts)) - 1)::INT AS day_of_week
FROM bars JOIN symbols USING (ticker)
"""

TAIL_ROWS_SQL = f"""
SELECT ticker, ts, (row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) - 1)::INT AS bars_back, close, volume
FROM ({DEDUPLICATED_BARS_SQL})
QUALIFY bars_back < 24
"""

ORDERED_SPLIT_SQL = """
SELECT *, if(row_no <= series_rows * 4 // 5, 'train', 'test') AS split
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS row_no,
           count(*) OVER (PARTITION BY ticker) AS series_rows
    FROM (SELECT DISTINCT ticker, ts FROM bars)
)
"""
