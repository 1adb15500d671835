"""Task counts scale with the row count, regardless of the session's shuffle partition setting."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, hour, plan_text, table
from tickloom.operators import series
from tickloom.operators.bars import aggregate_ohlcv_bars
from tickloom.operators.series import LONG_SERIES_SETTING, TASK_ROWS_SETTING, Series


def test_task_count_scales_with_trade_count(spark, configure):
    num_tasks = spark.sparkContext.defaultParallelism + 3
    trades = table(
        spark,
        "trades",
        [
            (n, f"T{n // 2}", hour(0), 1.0 + n, 1, hour(1))
            for n in range(40 * num_tasks)
        ],
    )
    expected = aggregate_ohlcv_bars(trades).toArrow()
    configure(TASK_ROWS_SETTING, 40)
    bars = aggregate_ohlcv_bars(trades)
    assert plan_text(bars).count("Exchange ") == 1
    assert bars.select(F.spark_partition_id()).distinct().count() == num_tasks
    assert_same_rows(bars, expected)


@pytest.mark.parametrize("named_keys", [1000, 0])
def test_range_partition_count_scales_with_series_length(
    spark, configure, monkeypatch, named_keys
):
    configure(LONG_SERIES_SETTING, 100)
    configure(TASK_ROWS_SETTING, 100)
    configure("spark.sql.shuffle.partitions", 2)
    row_count = 100 * (spark.sparkContext.defaultParallelism + 3)
    materialized_dfs = []
    materialize = series.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(series, "MAX_NAMED_KEYS", named_keys)
    monkeypatch.setattr(series, "materialize", materialize_spy)
    df = spark.range(row_count).select(
        F.lit("HOT").alias("ticker"), F.col("id").alias("ts")
    )
    assert (
        Series.measure(df).numbered(df).filter("row_no = ts + 1").count() == row_count
    )
    (partitioned_df,) = (
        output_df for output_df in materialized_dfs if "_serial" in output_df.columns
    )
    assert (
        partitioned_df.groupBy("_range").count().agg(F.max("count")).first()[0] <= 150
    )


def test_deduplication_task_count_scales_with_series_length(
    spark, configure, monkeypatch
):
    configure(LONG_SERIES_SETTING, 100)
    configure(TASK_ROWS_SETTING, 200)
    configure("spark.sql.shuffle.partitions", 2)
    row_count = 100 * (spark.sparkContext.defaultParallelism + 3)
    materialized_dfs = []
    materialize = series.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(series, "materialize", materialize_spy)
    df = spark.range(2 * row_count).select(
        F.lit("HOT").alias("ticker"), (F.col("id") % row_count).alias("ts")
    )
    profile = Series.measure(df)
    numbered_df = profile.numbered(profile.without_repeats(df))
    assert numbered_df.sparkSession is spark
    assert (
        numbered_df.count()
        == numbered_df.filter("row_no = ts + 1").count()
        == row_count
    )
    assert (
        materialized_dfs[0]
        .groupBy("_metadata.file_name")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 200
    )
