"""Parse the provider's CSV exports. Each input row holds one file with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import is_full_match, parse_decimal, parse_integer
from tickloom.operators.bars import nullify_non_finite
from tickloom.sources.schemas import BAR_VALUE_COLUMNS

# The provider's headers for the hourly and daily time columns and for the value columns.
HOURLY_TIME, DAILY_TIME = "Datetime", "Date"
VALUE_HEADERS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
}
HOURLY, DAILY = "1h", "1d"

_DATE = r"\d{4}-\d\d-\d\d"
_TIME_WITH_OFFSET = rf"{_DATE} \d\d:\d\d:\d\d[+-]\d\d:\d\d"


def _with_header(bar_files: DataFrame) -> DataFrame:
    header = F.col("header")
    interval = F.when(F.array_contains(header, HOURLY_TIME), HOURLY).when(
        F.array_contains(header, DAILY_TIME), DAILY
    )
    first_line = F.regexp_extract("content", r"\A([^\n]*?)(?:\r?\n|\z)", 1)
    return bar_files.withColumn("header", F.split(first_line, ",")).withColumn(
        "bar_interval", interval
    )


def _parse_bar_time(cell: Column) -> Column:
    midnight_utc = F.concat(cell, F.lit(" 00:00:00+00:00"))
    timestamp_str = F.when(is_full_match(cell, _TIME_WITH_OFFSET), cell).when(
        is_full_match(cell, _DATE), midnight_utc
    )
    return timestamp_str.try_cast("timestamp")


def _parse_bar_value(name: str) -> Column:
    parse = parse_integer if name == "volume" else parse_decimal
    return parse(F.col(f"{name}_cell"))


def find_invalid_files(bar_files: DataFrame) -> DataFrame:
    """Return files that yield no bars because they are empty or their header has no time column."""
    reason = F.when(F.length("content") > 0, "no time column").otherwise("no content")
    invalid_files = _with_header(bar_files).filter(F.col("bar_interval").isNull())
    return invalid_files.select("file_id", "ticker", reason.alias("reason"))


def parse_bar_lines(bar_files: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a typed bar, with a rejection ``reason`` that is null for valid lines."""
    time_header = F.when(F.col("bar_interval") == HOURLY, HOURLY_TIME).otherwise(
        DAILY_TIME
    )
    headers = {"ts": time_header, **VALUE_HEADERS}
    metadata_columns = ("file_id", "bar_interval", "ticker", "fetched_at")
    # Resolve column indices once per file, so exploded rows hold a few integers instead of the full header.
    column_indices = {
        f"{name}_at": F.array_position("header", header).cast("int") - 1
        for name, header in headers.items()
    }
    valid_files = _with_header(bar_files).filter(F.isnotnull("bar_interval"))
    indexed_files = valid_files.withColumns(
        {**column_indices, "width": F.size("header")}
    )
    lines = (
        indexed_files.select(
            "*", F.posexplode(F.split("content", r"\r?\n")).alias("index", "line")
        )
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .withColumn("cells", F.split("line", ","))
        .withColumns({f"{name}_cell": F.get("cells", f"{name}_at") for name in headers})
        .withColumns(
            {
                "ts": _parse_bar_time(F.col("ts_cell")),
                **{name: _parse_bar_value(name) for name in BAR_VALUE_COLUMNS},
            }
        )
    )
    reason = F.when(F.size("cells") != F.col("width"), "wrong number of cells").when(
        F.isnull("ts"), "unreadable time"
    )
    for name in BAR_VALUE_COLUMNS:
        reason = reason.when(
            F.isnull(name) & (F.length(f"{name}_cell") > 0), f"unreadable {name}"
        )
    parse_result = F.struct("ts", *BAR_VALUE_COLUMNS, reason.alias("reason"))
    # The generator blocks predicate pushdown. Otherwise, filtering on reason would re-parse each line dozens of times.
    return lines.select(
        *metadata_columns,
        (F.col("index") + 1).alias("line_no"),
        "line",
        F.inline(F.array(parse_result)),
    )


def filter_valid_bars(lines: DataFrame) -> DataFrame:
    """Return the valid bars from ``parse_bar_lines``, with their source file's ``fetched_at``."""
    columns = (
        "file_id",
        "line_no",
        "bar_interval",
        "ticker",
        "ts",
        *BAR_VALUE_COLUMNS,
        "fetched_at",
    )
    return nullify_non_finite(lines.filter(F.isnull("reason")).select(*columns))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines from ``parse_bar_lines``, with their location, raw text and rejection reason."""
    return lines.filter(F.isnotnull("reason")).select(
        "file_id", "line_no", "ticker", "line", "reason"
    )
