"""Technical indicators, returns and labels over price series.

Indicators are declarative, and ``add_indicators`` computes any number of them in shared window passes::

    add_indicators(bars, [sma(20), rsi(), macd()])

Lookbacks count rows, not time, so nights and weekends are not gaps. A value is null until its
lookback window is full, and on division by zero.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import numeric
from tickloom.functions.numeric import finite_or_null, safe_divide
from tickloom.operators.series import Series
from tickloom.operators.smoothing import Average, average_in_blocks

Windowed = Callable[[WindowSpec], Column]

# A bar is labelled positive if the close gains more than 0.3 percent over the next six bars.
LABEL_HORIZON = 6
LABEL_THRESHOLD = 0.003
VOLATILITY_ROWS = 10


@dataclass(frozen=True, eq=False)
class Indicator:
    """Specification of an indicator's output columns (``results``) and the helper columns they depend on.

    Helpers are lag-1 columns (``previous``), exponential ``averages``, and window expressions (``windows``),
    which may use the other helpers and span ``before`` preceding and ``after`` following rows. Helpers with
    the same name are shared across indicators. Results are null before row ``starts_at`` (1-based).
    """

    results: Mapping[str, Column]
    windows: Mapping[str, Windowed] = field(default_factory=dict)
    previous: Sequence[str] = ()
    averages: Sequence[Average] = ()
    before: int = 0
    after: int = 0
    starts_at: int = 1
    running_totals: Sequence[str] = ()

    def after_warmup(self, result: Column) -> Column:
        return (
            F.when(F.col("_row_no") >= self.starts_at, result)
            if self.starts_at > 1
            else result
        )


def add_indicators(
    df: DataFrame, indicators: Sequence[Indicator], series: Series | None = None
) -> DataFrame:
    """Add the indicator columns. If ``series`` is omitted, ``df`` is profiled by ticker and ordered by ``ts``."""
    averages = list(
        dict.fromkeys(average for spec in indicators for average in spec.averages)
    )
    windows = {
        name: window_fn
        for spec in indicators
        for name, window_fn in spec.windows.items()
    }
    windows["_row_no"] = F.row_number().over
    results = {
        name: spec.after_warmup(result)
        for spec in indicators
        for name, result in spec.results.items()
    }

    def compute(subset: DataFrame, short_series: Series) -> DataFrame:
        passthrough_columns, window = [
            name for name in subset.columns if name not in results
        ], short_series.window
        first_pass = {
            f"_previous_{name}": F.lag(name).over(window)
            for spec in indicators
            for name in spec.previous
        }
        if averages:
            subset = subset.withColumns(
                {**first_pass, "_index": F.row_number().over(window) - 1}
            )
            subset, window, last_pass = average_in_blocks(
                subset, short_series.keys, averages
            )
        else:
            subset, last_pass = subset.withColumns(first_pass), {}
        subset = subset.withColumns(
            last_pass | {name: window_fn(window) for name, window_fn in windows.items()}
        )
        return subset.withColumns(results).selectExpr(
            *(f"`{name}`" for name in (*passthrough_columns, *results))
        )

    return (series or Series.measure(df)).windowed(
        df,
        compute,
        before=max(
            [spec.before for spec in indicators]
            + [average.memory for average in averages]
        ),
        after=max(spec.after for spec in indicators),
        running_totals=[name for spec in indicators for name in spec.running_totals],
    )


def previous(column: str) -> Column:
    """Return the previous row's value of ``column``, which must be listed in ``Indicator.previous``."""
    return F.col(f"_previous_{column}")


def lagged(value: Column | str, offset: int) -> Windowed:
    """Lag ``value`` by ``offset`` rows."""
    return F.lag(value, offset).over


def running(aggregate: Column) -> Windowed:
    """Apply a cumulative aggregate from the first row through the current row."""
    return lambda window: aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def rolling(
    aggregate: Callable[[Column], Column], value: Column, period: int
) -> Windowed:
    """Apply a rolling sum, standard deviation or maximum over ``period`` rows ending at the current row.

    Any null in the window makes the result NaN, which is cheaper than counting non-null values.
    """
    agg_expr = aggregate(F.coalesce(value, F.lit(math.nan)))
    return lambda window: agg_expr.over(window.rowsBetween(1 - period, 0))


def _rolling_indicator(
    period: int, results: Mapping[str, Column], windows: Mapping[str, Windowed]
) -> Indicator:
    return Indicator(results, windows, before=period - 1, starts_at=period)


def has_earlier_rows(name: str, min_rows: int) -> Indicator:
    """``name``: whether at least ``min_rows`` rows precede the current row in its series."""
    return Indicator({name: F.col("_row_no") > min_rows}, before=min_rows)


def _one_row_change(
    name: str, column: str, change_fn: Callable[[Column, Column], Column]
) -> Indicator:
    return Indicator(
        {name: change_fn(F.col(column), previous(column))}, previous=[column], before=1
    )


def price_diff(column: str = "close") -> Indicator:
    """``price_diff``: the change since the previous row."""
    return _one_row_change(
        "price_diff", column, lambda current, prev: finite_or_null(current - prev)
    )


def pct_change(column: str = "close") -> Indicator:
    """``pct_change``: the change since the previous row, as a fraction."""
    return _one_row_change("pct_change", column, numeric.pct_change)


def log_returns(column: str) -> Indicator:
    """``<column>_ret``: the log return since the previous row."""
    return _one_row_change(f"{column}_ret", column, numeric.log_return)


def volatility(period: int = VOLATILITY_ROWS, column: str = "close") -> Indicator:
    """``volatility``: the sample standard deviation of the last ``period`` log returns."""
    stddev = rolling(
        F.stddev_samp, numeric.log_return(F.col(column), previous(column)), period
    )
    return Indicator(
        {"volatility": finite_or_null(F.col("_volatility"))},
        {"_volatility": stddev},
        [column],
        before=period,
    )


def lagged_returns(lags: int = 10, column: str = "close") -> Indicator:
    """``lag_1`` to ``lag_<lags>``: the single-period return lagged by 1 to ``lags`` rows."""
    change = numeric.pct_change(F.col(column), previous(column))
    offsets = range(1, lags + 1)
    return Indicator(
        results={f"lag_{offset}": F.col(f"_lag_{offset}") for offset in offsets},
        windows={f"_lag_{offset}": lagged(change, offset) for offset in offsets},
        previous=[column],
        before=lags + 1,
    )


def rate_of_change(period: int = 10, column: str = "close") -> Indicator:
    """``roc``: the percentage change over ``period`` rows."""
    base = F.col("_roc_base")
    change = safe_divide(100 * (F.col(column) - base), base)
    return Indicator(
        {"roc": change}, {"_roc_base": lagged(column, period)}, before=period
    )


def sma(period: int, column: str = "close") -> Indicator:
    """``sma_<period>``: the simple moving average."""
    sum_column = f"_{column}_sum_{period}"
    return _rolling_indicator(
        period,
        {f"sma_{period}": finite_or_null(F.col(sum_column) / period)},
        {sum_column: rolling(F.sum, F.col(column), period)},
    )


def rolling_std(period: int = 20, column: str = "close") -> Indicator:
    """``std_<period>``: the rolling sample standard deviation."""
    std_column = f"_{column}_std_{period}"
    stddev = rolling(F.stddev_samp, F.col(column), period)
    return _rolling_indicator(
        period,
        {f"std_{period}": finite_or_null(F.col(std_column))},
        {std_column: stddev},
    )


def bollinger_bands(
    period: int = 20, num_std: float = 2.0, column: str = "close"
) -> Indicator:
    """``ma_<period>``, ``std_<period>``, bands ``num_std`` standard deviations from the mean, and ``bollinger_b``.

    ``bollinger_b`` (%B) is the price's position between the bands: 0 at the lower, 1 at the upper, and not clamped.
    """
    sma_spec = sma(period, column)
    std_spec = rolling_std(period, column)
    (total,), (stddev,) = map(F.col, sma_spec.windows), map(F.col, std_spec.windows)
    mean = total / period
    half_width = num_std * stddev
    results = {
        f"ma_{period}": finite_or_null(mean),
        **std_spec.results,
        "upper_band": finite_or_null(mean + half_width),
        "lower_band": finite_or_null(mean - half_width),
        "bollinger_b": 0.5 + safe_divide(F.col(column) - mean, 2 * half_width),
    }
    return _rolling_indicator(period, results, {**sma_spec.windows, **std_spec.windows})


def rsi(period: int = 14, column: str = "close") -> Indicator:
    """``rsi``: gains as a percentage of absolute changes over ``period`` rows, using unsmoothed sums.

    The first change in a series is treated as 0. The RSI is null if all changes in the window are 0.
    """
    change = F.zeroifnull(F.col(column) - previous(column))
    sums = {
        "_rises": rolling(F.sum, F.greatest(change, F.lit(0.0)), period),
        "_moves": rolling(F.sum, F.abs(change), period),
    }
    rsi_expr = 100 * safe_divide(F.col("_rises"), F.col("_moves"))
    return Indicator({"rsi": rsi_expr}, sums, [column], before=period, starts_at=period)


def stochastic_k(period: int = 14) -> Indicator:
    """``stoch_k``: the position of the close between the lowest low and the highest high, in percent."""
    extremes = {
        "_highest": rolling(F.max, F.col("high"), period),
        "_deepest": rolling(F.max, -F.col("low"), period),
    }
    highest = F.col("_highest")
    lowest = -F.col("_deepest")
    return _rolling_indicator(
        period,
        {"stoch_k": safe_divide(100 * (F.col("close") - lowest), highest - lowest)},
        extremes,
    )


def atr(period: int = 14) -> Indicator:
    """``atr``: the rolling mean of high minus low. Unlike the standard true range, it ignores the previous close."""
    range_sum = rolling(F.sum, F.col("high") - F.col("low"), period)
    return _rolling_indicator(
        period,
        {"atr": finite_or_null(F.col("_ranges") / period)},
        {"_ranges": range_sum},
    )


def ema(span: int, column: str = "close") -> Indicator:
    """``ema_<span>``: the exponential moving average over the whole history."""
    average = Average(column, span)
    return Indicator({f"ema_{span}": F.col(average.name)}, averages=[average])


def macd(
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    column: str = "close",
    resume: bool = False,
) -> Indicator:
    """``macd`` (fast EMA minus slow EMA), ``signal_line`` (EMA of the MACD), and ``ema_<span>`` for each span.

    With ``resume``, the EMAs are seeded from the ``ema_<span>`` values in the first row of each series.
    """
    averages = [
        Average(column, span, f"ema_{span}" if resume else None)
        for span in (fast, slow, signal)
    ]
    fast_ema, slow_ema, signal_ema = averages
    results = {
        **{f"ema_{average.span}": F.col(average.name) for average in averages},
        "macd": finite_or_null(F.col(fast_ema.name) - F.col(slow_ema.name)),
        "signal_line": finite_or_null(
            fast_ema.lead_over(signal_ema) - slow_ema.lead_over(signal_ema)
        ),
    }
    return Indicator(results, averages=averages)


def obv(
    column: str = "close", volume: Column | None = None, resume: bool = False
) -> Indicator:
    """``obv``: on-balance volume, a running total that adds volume on up bars and subtracts it on down bars.

    The total has the type of ``volume``, by default the volume column as a double. With ``resume``, it
    is seeded from the ``obv`` value in the first row of each series.
    """
    price = F.col(column)
    prev_price = previous(column)
    volume_expr = F.col("volume").cast("double") if volume is None else volume
    signed_volume = F.when(price > prev_price, volume_expr).when(
        price < prev_price, -volume_expr
    )
    if resume:
        signed_volume = signed_volume.when(prev_price.isNull(), F.col("obv"))
    total = running(F.sum(F.zeroifnull(signed_volume)))
    return Indicator(
        {"obv": F.col("_obv")},
        {"_obv": total},
        [column],
        before=1,
        running_totals=["obv"],
    )


def forward_label(
    horizon: int = LABEL_HORIZON, threshold: float = LABEL_THRESHOLD
) -> Indicator:
    """``future_return`` of the close over the next ``horizon`` rows, and ``label``: 1 if it exceeds ``threshold``.

    The label is also 0 when the return is null; filter on ``future_return`` to exclude those rows.
    """
    close = F.col("close")
    future_return = safe_divide(F.col("_close_ahead") - close, close)
    results = {
        "future_return": future_return,
        "label": F.when(future_return > threshold, 1).otherwise(0),
    }
    return Indicator(
        results, {"_close_ahead": F.lead(close, horizon).over}, after=horizon
    )


def standard_indicators(resume: bool = False) -> list[Indicator]:
    """Return the feature dataset's 14 indicators and ten lagged returns."""
    return [
        macd(resume=resume),
        bollinger_bands(),
        sma(20),
        sma(50),
        rsi(),
        rate_of_change(),
        stochastic_k(),
        atr(),
        obv(resume=resume),
        lagged_returns(),
    ]


def return_features() -> list[Indicator]:
    """Return the classifier features derived from close and volume, shared by training and scoring."""
    return [log_returns("close"), log_returns("volume"), volatility()]
