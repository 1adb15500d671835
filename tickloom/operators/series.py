"""Skew-tolerant window functions over keyed, ordered series of any length.

A standard window sends all rows for a key to one task. That is the cheapest plan for short series,
but it stalls the job when one key holds a large share of the table, so the series are profiled first.
Short series use the standard window. Long series are split into equal-sized segments, each padded
with the overlapping rows that its window frames need, which gives the same results in parallel.
The task count scales with the row count, so the sort size per task doesn't grow with the table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.session import with_settings
from tickloom.sources.scratch import materialize

# Row count above which a series is treated as long.
LONG_SERIES_SETTING = "spark.tickloom.longSeriesRows"
DEFAULT_LONG_SERIES_ROWS = 200_000
# Segments are a fraction of that threshold, to balance the load across tasks.
_SEGMENTS_PER_LIMIT = 4
# Up to this many long-series keys are inlined in the plan. More use a Bloom filter, sized in 64-bit words.
MAX_NAMED_KEYS = 1_000
_BITMAP_WORDS = 4_096
# Target rows per task. Spark sizes partitions by compressed bytes, but a sort needs ten times that much memory.
TASK_ROWS_SETTING = "spark.tickloom.taskRows"
DEFAULT_TASK_ROWS = 250_000


def _long_series_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(LONG_SERIES_SETTING, str(DEFAULT_LONG_SERIES_ROWS))
    )


def _target_task_count(df: DataFrame, row_count: int) -> int | None:
    spark = df.sparkSession
    tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def _bloom_might_contain(keys: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate for ``key`` in ``keys``, allowing false positives. Collects only the bitmap."""
    slot = F.pmod(F.xxhash64(key), F.lit(64 * _BITMAP_WORDS)).cast("int")
    word, bit = F.shiftright(slot, 6), slot % 64
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    for word_index, bits in keys.groupBy(word).agg(F.bit_or(mask)).collect():
        bitmap[word_index] = bits
    return F.bit_get(F.lit(bitmap)[word], bit) == 1


def latest_versions(
    df: DataFrame, key: Sequence[str], version_col: str | None
) -> DataFrame:
    """Return the row with the highest ``version_col`` per ``key``, preserving nulls. Tied rows must be identical.

    Uses a hash aggregate, so any number of duplicates are combined map-side before the shuffle.
    """
    if version_col is None:
        return df.distinct()
    value_cols = [name for name in df.columns if name not in (*key, version_col)]
    latest_values = (F.max_by(name, version_col).alias(name) for name in value_cols)
    return df.groupBy(*key).agg(*latest_values, F.max(version_col).alias(version_col))


@dataclass(frozen=True, eq=False)
class Series:
    """A table's partitioning into series: non-null ``keys``, an ``order`` without ties, and a skew profile.

    ``is_crowded`` matches the skewed series, which exceed the threshold before deduplication, and ``is_long`` those
    that still exceed it afterwards. Each is ``None`` if there are none, and may also match some shorter series.
    ``tasks`` is the task count for the whole table, or ``None`` if one task per core is enough.
    ``long_tasks`` is the same for the long series only.

    Create instances with ``measure``. The result is valid for any table derived from the profiled one, so a job
    only profiles once. Use the constructor directly only for series that are known to be short.
    """

    keys: tuple[str, ...] = ("ticker",)
    order: tuple[str | Column, ...] = ("ts",)
    is_long: Column | None = None
    is_crowded: Column | None = None
    tasks: int | None = None
    long_tasks: int | None = None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: str = "ticker",
        order: Sequence[str | Column] = ("ts",),
        one_row_per: str | None = None,
    ) -> "Series":
        """Detect long series in one pass that shuffles only counts, or two passes if there are very many.

        If ``df`` is not yet deduplicated, ``one_row_per`` names the column whose distinct values will
        remain. An approximate distinct count is enough, as it affects the plan but not the result.
        """
        length = (
            F.approx_count_distinct(one_row_per, rsd=0.15)
            if one_row_per
            else F.count("*")
        )
        threshold = _long_series_threshold(df)
        sizes = df.groupBy(key).agg(
            F.count("*").alias("_rows"), length.alias("_length")
        )
        over_threshold = F.col("_rows") > threshold
        # Series within the threshold are collapsed into one group, which sorts first.
        groups = (
            sizes.groupBy(
                over_threshold.alias("_crowded"),
                F.when(over_threshold, F.col(key)).alias(key),
            )
            .agg(F.sum("_rows").alias("_rows"), F.max("_length").alias("_length"))
            .orderBy("_crowded", F.desc("_length"))
            .take(MAX_NAMED_KEYS + 2)
        )
        skewed_groups = [row for row in groups if row["_crowded"]]
        total_rows = sum(row["_rows"] for row in groups)
        non_skewed_rows = sum(row["_rows"] for row in groups if not row["_crowded"])
        if len(skewed_groups) > MAX_NAMED_KEYS:
            sizes = materialize(sizes)
            (total_rows,), sizes = sizes.agg(F.sum("_rows")).first(), sizes.filter(
                over_threshold
            )

        def build_key_filter(size_col: str) -> Column | None:
            # A key predicate is pushed down to the scans, so the short and long branches don't duplicate work.
            skewed_keys = [
                row[key] for row in skewed_groups if row[size_col] > threshold
            ]
            if len(skewed_keys) > MAX_NAMED_KEYS:
                return _bloom_might_contain(
                    sizes.filter(F.col(size_col) > threshold), key
                )
            return F.col(key).isin(skewed_keys) if skewed_keys else None

        is_long = build_key_filter("_length")
        is_skewed = build_key_filter("_rows") if one_row_per else is_long
        tasks = _target_task_count(df, total_rows)
        long_tasks = _target_task_count(df, total_rows - non_skewed_rows)
        return cls((key,), tuple(order), is_long, is_skewed, tasks, long_tasks)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def divided_by(self, column: str) -> "Series":
        """Return a copy with ``column`` added to the partition keys."""
        return replace(self, keys=(*self.keys, column))

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition short series by key across ``tasks``. Spark skips the shuffle if the partitioning matches."""
        return df.repartition(self.tasks, *self.keys) if self.tasks else df

    def separately(
        self, df: DataFrame, transform: Callable[[DataFrame, "Series"], DataFrame]
    ) -> DataFrame:
        """Apply a multi-step ``transform`` to short and long series separately, so short series shuffle only once."""
        if self.is_long is None:
            return transform(df, self)
        short_df = transform(self._short(df), replace(self, is_long=None))
        return short_df.unionByName(
            transform(df.filter(self.is_long), replace(self, is_long=F.lit(True)))
        )

    def without_repeats(
        self, df: DataFrame, version_col: str | None = None
    ) -> DataFrame:
        """Deduplicate on the key and order columns like ``latest_versions``, reusing the window shuffle and sort.

        Only skewed series are pre-aggregated, so that their duplicates don't all land in one task.
        """
        dedup_key = (*self.keys, *self.order)
        if self.is_long is not None:
            return latest_versions(df, dedup_key, version_col)
        if self.is_crowded is not None:
            deduplicated = latest_versions(
                df.filter(self.is_crowded), dedup_key, version_col
            )
            df = df.filter(~self.is_crowded).unionByName(deduplicated)
        oldest_first = (
            self.window.orderBy(*self.order, version_col)
            if version_col
            else self.window
        )
        matches_next = [
            F.lead(name).over(oldest_first).eqNullSafe(F.col(name))
            for name in self.order
        ]
        flagged = self.spread(df).withColumn("_repeated", reduce(and_, matches_next))
        return flagged.filter("NOT _repeated").drop("_repeated")

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``row_no``, the one-based row number within each series, and ``series_rows``, the series length."""
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        short_df = self.spread(self._short(df)).withColumns(
            {
                "row_no": F.row_number().over(self.window).cast("bigint"),
                "series_rows": F.count("*").over(full_window),
            }
        )
        return (
            short_df
            if self.is_long is None
            else short_df.unionByName(self._long_numbered(df))
        )

    def windowed(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, "Series"], DataFrame],
        before: int = 0,
        after: int = 0,
        running_totals: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``transform(df, short_series)``, which adds window columns over the series passed to it.

        Window frames may span ``before`` preceding and ``after`` following rows. Only the columns in
        ``running_totals`` may be cumulative sums from the start of the series; these are carried across segments.
        """
        if self.is_long is None:
            return transform(self.spread(df), self)
        short_df = self._short(df).withColumns(
            {"_segment": F.lit(-1), "_own": F.lit(True)}
        )
        segmented_df = short_df.unionByName(
            self._long_segments(df, before, after), allowMissingColumns=True
        )
        segments = Series((*self.keys, "_segment"), self.order, tasks=self.tasks)
        result = transform(segments.spread(segmented_df), segments)
        if running_totals:
            result = self._carry_over(result, running_totals)
        return result.filter("_own").drop("_segment", "_offset", "_own")

    def _short(self, df: DataFrame) -> DataFrame:
        return df if self.is_long is None else df.filter(~self.is_long)

    def _long(self, df: DataFrame) -> DataFrame:
        """Filter to the long series, using ``long_tasks`` partitions for upstream shuffles such as deduplication."""
        long_df = df.filter(self.is_long)
        if not self.long_tasks:
            return long_df
        # Repartitioning would also size these shuffles, but duplicates would no longer be combined map-side.
        shuffle_conf = {"spark.sql.shuffle.partitions": str(self.long_tasks)}
        return with_settings(
            long_df,
            {**shuffle_conf, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
        )

    def _long_numbered(
        self, df: DataFrame, row_no: str = "row_no", length_col: str = "series_rows"
    ) -> DataFrame:
        """Number the rows of long series with a distributed sort: sequential IDs plus an offset per range partition."""
        sort_order = (*self.keys, *self.order)
        repartition_args = (
            (self.long_tasks, *sort_order) if self.long_tasks else sort_order
        )
        # Spark samples the input to choose range boundaries. Materialize it first to avoid recomputing it for the
        # sample, and materialize the output so that a second read or executor loss can't change the boundaries.
        partitioned = materialize(
            materialize(self._long(df))
            .repartitionByRange(*repartition_args)
            .sortWithinPartitions(*sort_order)
            .withColumns(
                {
                    "_range": F.spark_partition_id(),
                    "_serial": F.monotonically_increasing_id(),
                }
            )
        )
        key_window = Window.partitionBy(*self.keys)
        offsets = materialize(
            partitioned.groupBy(*self.keys, "_range")
            .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
            .select(
                *self.keys,
                "_range",
                (
                    F.sum("_rows").over(key_window.orderBy("_range")) - F.col("_last")
                ).alias("_shift"),
                F.sum("_rows").over(key_window).alias(length_col),
            )
        )
        return (
            partitioned.join(offsets, [*self.keys, "_range"])
            .withColumn(row_no, F.col("_serial") + F.col("_shift"))
            .drop("_range", "_serial", "_shift")
        )

    def _long_segments(self, df: DataFrame, before: int, after: int) -> DataFrame:
        """Split long series into segments, replicating each row to any other segment whose window frames need it."""
        segment_size = max(
            _long_series_threshold(df) // _SEGMENTS_PER_LIMIT, before + after, 1
        )
        first_segment = F.expr(f"greatest(_row_no - 1 - {after}, 0) div {segment_size}")
        last_segment = F.expr(
            f"(least(_row_no + {before}, _length) - 1) div {segment_size}"
        )
        return (
            self._long_numbered(df, "_row_no", "_length")
            .withColumn("_segment", F.explode(F.sequence(first_segment, last_segment)))
            .withColumn(
                "_offset", F.col("_row_no") - 1 - F.col("_segment") * segment_size
            )
            .withColumn("_own", F.col("_offset").between(0, segment_size - 1))
            .drop("_row_no", "_length")
        )

    def _carry_over(self, df: DataFrame, total_cols: Sequence[str]) -> DataFrame:
        """Convert per-segment running totals, which start at the overlap rows, into totals over the whole series."""
        segment_key = [*self.keys, "_segment"]
        offset = F.col("_offset")
        prior_segments = (
            Window.partitionBy(*self.keys)
            .orderBy("_segment")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        for total_col in total_cols:
            opening = F.coalesce(
                F.max_by(total_col, F.when(offset < 0, offset)), F.lit(0)
            )
            closing = F.max_by(total_col, F.when(F.col("_own"), offset))
            correction = F.coalesce(
                F.sum("_gain").over(prior_segments), F.lit(0)
            ) - F.col("_opening")
            corrections = (
                df.filter(F.col("_segment") >= 0)
                .groupBy(*segment_key)
                .agg(opening.alias("_opening"), (closing - opening).alias("_gain"))
                .select(*segment_key, correction.alias("_correction"))
            )
            df = (
                df.join(materialize(corrections), segment_key, "left")
                .withColumn(
                    total_col, F.col(total_col) + F.coalesce("_correction", F.lit(0))
                )
                .drop("_correction")
            )
        return df


def tail_rows(
    df: DataFrame, count: int, keys: Sequence[str] = ("ticker",), order: str = "ts"
) -> DataFrame:
    """Return the last ``count`` rows of each series, with a zero-based rank in ``rows_back``, newest first.

    Spark also applies the limit before the shuffle, so a long series is never sent to one task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(order)))
    latest = df.withColumn("rows_back", rank).filter(F.col("rows_back") <= count)
    return latest.withColumn("rows_back", F.col("rows_back") - 1)
