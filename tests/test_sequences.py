"""Tests for train/test splits, scalers and sequence generation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import column, hour, collect_dicts, run_sql, table, collect_tuples
from tickloom.errors import MissingInputError
from tickloom.operators import scaling, sequences
from tickloom.operators.scaling import UNSCALED, Scaler
from tickloom.operators.series import Series
from tickloom.operators.splits import ordered_split, ticker_ordered_split
from tickloom.plans import features, features_sql
from tickloom.sources.tables import create_local_dataframe


def make_sequential_rows(spark, **lengths):
    rows = [
        (ticker, hour(n), float(n), n % 2)
        for ticker, length in lengths.items()
        for n in range(length)
    ]
    return create_local_dataframe(
        spark, rows, "ticker string, ts timestamp, close double, label int"
    )


def count_by_group(df, *group_cols):
    return {
        tuple(row[:-1]): row[-1] for row in df.groupBy(*group_cols).count().collect()
    }


def test_ordered_split_holds_out_last_20_percent_of_each_series(spark):
    split_df = ordered_split(make_sequential_rows(spark, A=200, B=1))
    assert count_by_group(split_df, "ticker", "split") == {
        ("A", "train"): 160,
        ("A", "test"): 40,
        ("B", "test"): 1,
    }


def test_ticker_ordered_split_sorts_by_ordinal_then_ticker(spark):
    df = make_sequential_rows(spark, A=10, B=4, Z=7).withColumn(
        "ticker_ord", (F.col("ticker") != "Z").cast("bigint")
    )
    expected = {
        ("Z", "train"): 7,
        ("A", "train"): 9,
        ("A", "test"): 1,
        ("B", "test"): 4,
    }
    assert (
        count_by_group(
            df.withColumn("split", ticker_ordered_split(df)), "ticker", "split"
        )
        == expected
    )


def test_sequences_exclude_current_row_and_do_not_cross_splits(spark):
    df = ordered_split(make_sequential_rows(spark, A=200, B=30))
    samples = sequences.build_labelled_sequences(
        df, Scaler({"close": (1.0, 2.0)}), Series(), ["close"]
    )
    assert count_by_group(samples, "ticker", "split") == {
        ("A", "train"): 136,
        ("A", "test"): 16,
    }
    assert sequences.sample_counts(df) == {"train": 136, "test": 16}
    first_test = collect_dicts(samples.filter("split = 'test'"), "ts")[0]
    assert (first_test["ts"], first_test["x"]) == (
        hour(184),
        [[(n - 1) / 2] for n in range(160, 184)],
    )


def test_forecast_samples_are_split_after_windowing(spark):
    dataset = make_sequential_rows(spark, A=200).withColumns(
        dict.fromkeys(sequences.FORECAST_FEATURES[1:], F.lit(0.0))
    )
    df = sequences.build_forecast_rows(
        dataset, table(spark, "symbols", [("A", 0, None, "UTC")]), Series()
    )
    assert count_by_group(
        sequences.build_forecast_sequences(df, UNSCALED, Series()), "split"
    ) == {("train",): 112, ("test",): 28}
    latest_samples = collect_dicts(
        sequences.latest_test_sequences(df, UNSCALED, 3), "ts"
    )
    bounds_and_targets = [
        (row["x"][0][0], row["x"][-1][0], row["target"]) for row in latest_samples
    ]
    assert bounds_and_targets == [(n - 60, n - 1, n) for n in (197, 198, 199)]


@pytest.mark.parametrize(
    ("labels", "weights"), [([0, 0, 0, 1], [2 / 3, 2]), ([1, 1], [1]), ([], [])]
)
def test_class_weights_balance_observed_labels(spark, labels, weights):
    samples = create_local_dataframe(spark, zip(labels), "label int")
    assert column(sequences.class_weights(samples), "weight", "label") == pytest.approx(
        weights
    )


def test_robust_scaler_interpolates_quantiles_and_only_centers_zero_iqr_features(spark):
    df = create_local_dataframe(
        spark, zip([1, 2, 3, 4, 5, 10], [0, 0, 0, 0, 0, 1]), "a int, b double"
    )
    scaler = scaling.fit_robust_scaler(df, ["b", "a"])
    assert scaler.rows() == [("b", 0, 0, 1), ("a", 1, 3.5, 2.5)]
    assert column(scaler.transform(df, ["b"]), "b", "a")[-1] == 1


def test_inverse_scaling_undoes_min_max_scaling(spark):
    df = create_local_dataframe(
        spark, [(2.0, 7.0), (4.0, 7.0), (10.0, 7.0)], "a double, b double"
    )
    scaler = scaling.fit_minmax_scaler(df, ["a", "b"])
    scaled_df = scaler.transform(df, ["a", "b"]).withColumn(
        "back", scaler.inverse_scale("a", F.col("a"))
    )
    assert collect_tuples(scaled_df, "a") == [(0, 0, 2), (0.25, 0, 4), (1, 0, 10)]


def test_scaler_save_and_load_round_trip(spark, workspace):
    with pytest.raises(MissingInputError, match="no scaler"):
        scaling.load_scaler(spark, workspace.scaler)
    scaler = Scaler({"z": (0.1 + 0.2, 1e-300), "a": (-1 / 3, 7.0)})
    scaling.save_scaler(spark, scaler, workspace.scaler)
    assert scaling.load_scaler(spark, workspace.scaler).rows() == scaler.rows()


def test_approximate_quartiles_are_within_rank_error_tolerance(spark, data_dir):
    train = run_sql(
        f"SELECT * FROM ({features_sql.TRAINING_ROWS_SQL}) WHERE split = 'train'",
        data_dir,
    )
    estimates = collect_dicts(
        features.approx_robust_scaler(spark, data_dir), "position"
    )
    assert tuple(row["feature"] for row in estimates) == sequences.CLASSIFIER_FEATURES
    for row in estimates:
        values = np.sort(train[row["feature"]])
        count = train.num_rows
        assert row["row_count"] == count
        assert row["scale"] == (row["upper_quartile"] - row["lower_quartile"] or 1)
        for prob, name in (
            (0.25, "lower_quartile"),
            (0.5, "center"),
            (0.75, "upper_quartile"),
        ):
            assert (
                values[int((prob - 0.001) * count) - 1]
                <= row[name]
                <= values[int((prob + 0.001) * count) + 1]
            )
