"""Exponential moving averages (EMAs) computed as window sums, entirely in the JVM.

With ``a = 2 / (span + 1)`` and ``r = 1 - a``, the recurrence ``e[t] = r * e[t-1] + a * x[t]`` unrolls to
``e[t] = r**t * sum(a * x[i] * r**-i)``: a running sum. The factors ``r**-i`` would overflow after a few
thousand rows, so the sum is computed per block, and each row then adds the decayed final values
of the preceding blocks. History is not truncated. As in the recurrence, a row stops contributing
only when its weight underflows a double.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_SMALLEST_DOUBLE = math.ulp(0.0)
# Weights within a block stay between this and its reciprocal, so values up to 1e100 don't overflow.
_LARGEST_WEIGHT = 1e200


@dataclass(frozen=True)
class Average:
    """The EMA of a non-null column, seeded with the first value of the series.

    If ``resume_from`` is set, the first row's value in that column is the seed instead, unless it is null.
    """

    column: str
    span: int
    resume_from: str | None = None

    def __post_init__(self) -> None:
        if self.span < 2:
            raise ValueError(
                f"An exponential average needs a span of at least 2, not {self.span}."
            )

    @property
    def name(self) -> str:
        return f"_{self.column}_ema_{self.span}"

    @property
    def decay(self) -> float:
        return 1 - 2 / (self.span + 1)

    @property
    def memory(self) -> int:
        """The number of rows after which a value's weight underflows to zero."""
        return math.ceil(math.log(_SMALLEST_DOUBLE, self.decay))

    def lead_over(self, outer: "Average") -> Column:
        """Return this EMA smoothed again with the span of ``outer``, minus ``outer`` itself.

        Two chained EMAs equal a fixed linear combination of the individual EMAs (by partial fractions),
        so an EMA of an EMA needs no second pass. The spans must differ.
        """
        if self.span == outer.span:
            raise ValueError(
                f"The inner and the outer span must differ, but both are {self.span}."
            )
        coefficient = (1 - outer.decay) * self.decay / (self.decay - outer.decay)
        return coefficient * (F.col(self.name) - F.col(outer.name))


def average_in_blocks(
    df: DataFrame, keys: Sequence[str], averages: Sequence[Average]
) -> tuple[DataFrame, WindowSpec, dict[str, Column]]:
    """Compute partial EMAs per block for short series with a zero-based row number in ``_index``.

    Returns the DataFrame, a window in series order, and the expressions over it that give the final EMAs.
    That window reuses the block sort, and the caller's window functions can run in the same pass.
    """
    block_size = 2 * int(
        -math.log(_LARGEST_WEIGHT, min(average.decay for average in averages))
    )
    midpoint, step = block_size // 2, F.col("_step")
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    series_window = Window.partitionBy(*keys).orderBy("_block", step)
    is_first = F.col("_index") == 0
    is_block_end = step == block_size - 1

    offset = F.col("_index") % block_size
    block_cols = {"_block": F.expr(f"_index div {block_size}"), "_step": offset}
    partial, final = {}, {}
    for average in averages:
        name, decay, value = average.name, average.decay, F.col(average.column)
        block_ema = F.col(name)
        weight = F.col(f"{name}_weight")
        block_cols[f"{name}_weight"] = F.pow(decay, midpoint - offset)

        seed = F.when(
            is_first,
            F.coalesce(average.resume_from, value) if average.resume_from else value,
        )
        partial[name] = seed.otherwise(
            F.sum(seed.otherwise((1 - decay) * value) * weight).over(block_window)
            / weight
        )

        end_value = F.last(F.when(is_block_end, block_ema), ignorenulls=True)
        carryover = sum(
            decay**lag
            * F.zeroifnull(
                end_value.over(
                    series_window.rowsBetween(Window.unboundedPreceding, -1 - lag)
                )
            )
            for lag in range(0, average.memory, block_size)
        )
        final[name] = block_ema + carryover * (decay ** (midpoint + 1) / weight)
    return df.withColumns(block_cols).withColumns(partial), series_window, final
