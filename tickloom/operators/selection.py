"""Exact order statistics without a global sort.

Spark's exact ``percentile`` collects every distinct value in one task, and a global ``row_number`` every
row. Here each pass builds a histogram with a bounded number of bins and keeps only the bin that contains
the target rank. A pass shuffles only the bin counts and narrows the search by a factor of thousands,
so millions of rows take two passes and trillions about four. Equal values fall into one bin
and end the search immediately, regardless of their count.

The input is scanned once per pass, so it should be materialized.
"""

import math
import os.path
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.sources.tables import create_local_dataframe

# Approximate number of bins that each pass divides a range into.
HISTOGRAM_BINS = 16_384
# The range is unknown in the first pass, so it uses log-scale bins, with this many per power of two.
_BINS_PER_OCTAVE = 64


@dataclass(frozen=True)
class _RankSearch:
    """Search state: the target is at zero-based ``rank`` among a column's ``size`` values in ``[low, high]``."""

    column: int
    rank: int
    size: int
    low: float | int | str
    high: float | int | str

    @property
    def found(self) -> bool:
        return self.low == self.high

    def cell_width(self, bins: int) -> float | int:
        """Return the bin width for the next pass (a prefix length for strings); 0 means one bin per value."""
        if self.size <= bins:
            return 0
        if isinstance(self.low, str):
            return len(os.path.commonprefix([self.low, self.high])) + 1
        return (
            (self.high - self.low) // bins
            if isinstance(self.low, int)
            else (self.high - self.low) / bins
        )


def _unpivot(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    return df.select(F.posexplode(F.array(*columns)).alias("column", "value")).where(
        F.isnotnull("value")
    )


def _compute_histograms(
    values: DataFrame, group_col: str, bin_expr: Column
) -> dict[int, pd.DataFrame]:
    bin_stats = values.groupBy(group_col, bin_expr).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
    )
    stats_pdf = bin_stats.select(group_col, "low", "high", "rows").toArrow().to_pandas()
    return {
        group: histogram.sort_values("low")
        for group, histogram in stats_pdf.groupby(group_col)
    }


def _find_bin_at_rank(histogram: pd.DataFrame, column: int, rank: int) -> _RankSearch:
    cum_counts = histogram["rows"].cumsum()
    index = cum_counts.searchsorted(rank, side="right")
    (stats,) = histogram.iloc[[index]].itertuples()
    return _RankSearch(
        column,
        rank - (int(cum_counts.iloc[index]) - stats.rows),
        stats.rows,
        stats.low,
        stats.high,
    )


def _init_searches(
    values: DataFrame, get_ranks: Callable[[int], Iterable[int]]
) -> dict[tuple[int, int, int], _RankSearch]:
    """Initialize a search for each target rank of each column, keyed by (column, value count, rank)."""
    value = F.col("value")
    if dict(values.dtypes)["value"] == "string":
        bin_expr = F.substring(value, 1, 1)
    else:
        log_magnitude = (
            F.log2(F.abs(value.cast("double"))) - math.log2(math.ulp(0.0)) + 1
        )
        bin_expr = F.zeroifnull(
            F.signum(value) * F.floor(log_magnitude * _BINS_PER_OCTAVE)
        )
    searches = {}
    for column, histogram in _compute_histograms(values, "column", bin_expr).items():
        total = int(histogram["rows"].sum())
        searches |= {
            (column, total, rank): _find_bin_at_rank(histogram, column, rank)
            for rank in get_ranks(total)
        }
    return searches


def _refine_searches(
    values: DataFrame, searches: Sequence[_RankSearch], bins: int
) -> list[_RankSearch]:
    dtype = dict(values.dtypes)["value"]
    ranges = list(
        dict.fromkeys((s.column, s.low, s.high, s.cell_width(bins)) for s in searches)
    )
    range_df = create_local_dataframe(
        values.sparkSession,
        [(index, *bounds) for index, bounds in enumerate(ranges)],
        f"search int, column int, start {dtype}, stop {dtype}, width {'int' if dtype == 'string' else dtype}",
    )
    bin_sql = {
        "double": "floor((value - start) / width)",
        "bigint": "value div width",
        "string": "left(value, width)",
    }
    bin_expr = F.when(F.col("width") == 0, F.col("value")).otherwise(
        F.expr(bin_sql[dtype])
    )
    # The broadcast side has one row per search, regardless of table size.
    in_range = values.join(F.broadcast(range_df), "column").where(
        F.col("value").between(F.col("start"), F.col("stop"))
    )
    histograms = _compute_histograms(in_range, "search", bin_expr)
    return [
        _find_bin_at_rank(
            histograms[ranges.index((s.column, s.low, s.high, s.cell_width(bins)))],
            s.column,
            s.rank,
        )
        for s in searches
    ]


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    bins: int = HISTOGRAM_BINS,
) -> dict[str, list[float]]:
    """Compute exact quantiles with linear interpolation. Values must be finite; columns with no values are omitted."""

    def get_positions(total: int) -> list[Fraction]:
        return [Fraction(probability) * (total - 1) for probability in probabilities]

    def get_adjacent_ranks(total: int) -> set[int]:
        return {
            round_fn(position)
            for position in get_positions(total)
            for round_fn in (math.floor, math.ceil)
        }

    values = _unpivot(df, [F.col(name).cast("double") for name in columns])
    searches = _init_searches(values, get_adjacent_ranks)
    while pending := {
        key: search for key, search in searches.items() if not search.found
    }:
        searches.update(
            zip(pending, _refine_searches(values, list(pending.values()), bins))
        )

    def interpolate(column: int, total: int, position: Fraction) -> float:
        lower, upper = (
            searches[column, total, round_fn(position)].low
            for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * float(position % 1)

    totals = {column: total for column, total, _ in searches}
    return {
        columns[column]: [
            interpolate(column, total, position) for position in get_positions(total)
        ]
        for column, total in totals.items()
    }


def row_at_fraction(
    df: DataFrame, fraction: Fraction, bins: int = HISTOGRAM_BINS
) -> Row | None:
    """Return the row at zero-based index ``floor(fraction * n)`` of the n rows, sorted by all columns.

    Columns must be non-null bigints, doubles or strings. Returns ``None`` if the input is empty.
    """
    if not 0 <= fraction < 1:
        raise ValueError(
            f"The fraction must be at least 0 and below 1, not {fraction}."
        )
    search = None

    def get_ranks(total: int) -> list[int]:
        return [search.rank if search else math.floor(fraction * total)]

    for name in df.columns:
        values = _unpivot(df, [F.col(name)])
        search = next(iter(_init_searches(values, get_ranks).values()), None)
        if search is None:
            return None
        while search.size > bins and not search.found:
            (search,) = _refine_searches(values, [search], bins)
        df = df.where(F.col(name).between(search.low, search.high))
        if search.size <= bins:
            return df.orderBy(*df.columns).offset(search.rank).first()
    return df.first()
