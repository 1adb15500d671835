"""End-to-end query tests on synthetic tables with hand-calculated expected values."""

import math
from collections import Counter

import pytest

from tests.helpers import (
    INF,
    LEXICON,
    NAN,
    START,
    make_bar,
    column,
    hour,
    collect_dicts,
    collect_tuples,
    write_tables,
)
from tickloom.operators.sequences import CLASSIFIER_FEATURES, FORECAST_FEATURES
from tickloom.plans import bars, features, indicators, runs, scoring


def linear_model(name, inputs, lookback, weights, bias, center=0.0, scale=1.0):
    """Build a ``saved_models`` row. ``weights`` maps (step, feature) to a weight; missing entries default to 0."""
    kernel = [
        [weights.get((step, feature), 0.0)]
        for step in range(lookback)
        for feature in inputs
    ]
    layer = {"name": "output", "kernel": kernel, "bias": [bias]}
    return (
        name,
        lookback,
        inputs,
        [center] * len(inputs),
        [scale] * len(inputs),
        [layer],
    )


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Write input tables where DOWN closes at 500 - n in hours 0 to 108, and UP at 100 + n in hours 0 to 264.

    After 49 bars of warm-up the dataset has 60 rows of DOWN and 216 of UP.
    """
    models = [
        linear_model(
            "Linear",
            CLASSIFIER_FEATURES,
            24,
            {(0, "hour"): 1.0, (23, "rsi"): 0.1},
            -2.0,
            10.0,
            4.0,
        ),
        linear_model(
            "Fast", FORECAST_FEATURES, 60, {(59, "close"): 1.0}, 0.0, 50.0, 10.0
        ),
        linear_model(
            "Slow", FORECAST_FEATURES, 60, {(0, "sma_20"): 1.0}, 0.5, 50.0, 10.0
        ),
        linear_model(
            "Trend",
            FORECAST_FEATURES,
            60,
            {(59, "close"): 2.0, (58, "close"): -1.0},
            0.0,
            7.0,
            3.0,
        ),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("market"),
        bars=[make_bar("DOWN", n, 500.0 - n) for n in range(109)]
        + [make_bar("UP", n, 100.0 + n) for n in range(265)],
        symbols=[("DOWN", 0, None, "UTC"), ("UP", 1, None, "UTC")],
        news_responses=[],
        lexicon=LEXICON,
        saved_models=models,
    )


def test_price_changes(spark, tmp_path):
    raw_bars = [
        make_bar("A", n, close) for n, close in enumerate([10.0, 99.0, NAN, 5.0, 4.0])
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        bars=[*raw_bars, make_bar("A", 1, 12.5, fetched=1), make_bar("B", 9, 7.0)],
    )
    changes = indicators.price_changes(spark, data_dir)
    assert column(changes, "price_diff") == [None, 2.5, -12.5, 5.0, -1.0, None]
    assert column(changes, "pct_change") == [
        None,
        0.25,
        -1.0,
        None,
        pytest.approx(-0.2),
        None,
    ]


def test_bollinger_bands(spark, market):
    rows = collect_tuples(
        indicators.bollinger_bands(spark, market).filter("ticker = 'UP'"), "ts"
    )
    # The sample variance of 20 consecutive integers is 20 * 21 / 12.
    stddev = math.sqrt(35)
    assert rows[18][2:] == (None,) * 5
    assert rows[19][2:6] == pytest.approx(
        (109.5, stddev, 109.5 + 2 * stddev, 109.5 - 2 * stddev)
    )
    assert rows[19][6] == pytest.approx(0.5 + 9.5 / (4 * stddev))


def test_class_balance_counts_first_row_per_ticker_as_negative(spark, market):
    balance = collect_tuples(features.class_balance(spark, market), "direction")
    assert balance == [(0, 61, 276, 61 / 276), (1, 215, 276, 215 / 276)]


def test_dataset_summary(spark, market):
    # Computing returns drops 10 more rows per ticker, leaving 50 + 206. The train split has 204: 50 DOWN and 154 UP.
    assert collect_tuples(features.dataset_summary(spark, market), "dataset") == [
        ("features", 276, 2, hour(49), hour(264), 1, 36),
        ("test", 52 - 24, 1, hour(59 + 154 + 24), hour(264), 24, 10),
        ("train", 50 - 24 + 154 - 24, 2, hour(59 + 24), hour(59 + 153), 24, 10),
    ]


def test_time_split_drops_last_six_rows_per_ticker(spark, market):
    # This leaves 44 DOWN rows (35 for training) and 200 UP rows (160 for training).
    rows = collect_dicts(features.prepare_training_by_time(spark, market), "ts")
    counts = Counter((row["ticker"], row["split"], row["label"]) for row in rows)
    assert counts == {
        ("DOWN", "train", 0): 11,
        ("UP", "train", 1): 136,
        ("UP", "test", 1): 16,
    }
    assert [row["ts"] for row in rows if row["split"] == "test"] == [
        hour(n) for n in range(243, 259)
    ]


def test_linear_classifier_reads_oldest_timestep_first(spark, market):
    rows = collect_dicts(scoring.score_sequences(spark, market))
    assert len(rows) == 184
    for row in rows:
        # The oldest timestep is exactly one day earlier. RSI is 100 for UP and 0 for DOWN.
        logit = (
            (row["ts"].hour - 10) / 4
            + 0.1 * (100 * (row["ticker"] == "UP") - 10) / 4
            - 2
        )
        assert row["probability"] == pytest.approx(1 / (1 + math.exp(-logit)))
        assert row["prediction"] == (row["probability"] > 0.5)


def test_forecast_comparison(spark, market):
    # Only UP has samples: 156, with the last 32 in the test split. The 20-bar SMA trails the latest close by 9.5.
    rows = collect_tuples(scoring.forecast_comparison(spark, market), "ts")
    assert [row[:2] for row in rows] == [("UP", hour(n)) for n in range(233, 265)]
    for close, row in zip(range(333, 365), rows):
        assert row[2:] == pytest.approx((close, close - 1, close - 60 - 9.5 + 5, close))


def test_union_series_keeps_every_row_of_both_feeds(spark, tmp_path):
    csv_text = "Date,Close,Open,High,Low,Volume\n2024-03-04,4,1,5,0.5,70\n"
    fetched_bar = ("A", START, 1.0, INF, 0.5, 2.0, 9, 0.0, 0.0, hour(1))
    data_dir = write_tables(
        spark, tmp_path, bars=[fetched_bar] * 2, bar_files=[(7, "A", hour(2), csv_text)]
    )
    assert collect_tuples(bars.union_series(spark, data_dir), "feed") == [
        ("file", "A", START, 1.0, 5.0, 0.5, 4.0, 70, None, None, None, 7, 2, "1d"),
        *[
            (
                "table",
                "A",
                START,
                1.0,
                None,
                0.5,
                2.0,
                9,
                0.0,
                0.0,
                hour(1),
                None,
                None,
                None,
            )
        ]
        * 2,
    ]


RUNS = [
    (
        "a",
        "direction_v3",
        "FAILED",
        START,
        {"model_type": "GRU ", "other": "x"},
        {"loss": NAN, "f1_score": 0.25},
        [],
    ),
    ("b", "direction_v3", "RUNNING", None, None, {}, None),
    ("c", "Direction_V3", "FINISHED", START, {"lookback": "024"}, None, [0.5]),
]


def test_read_runs_returns_one_experiment_in_wide_format(spark, tmp_path):
    assert collect_tuples(
        runs.read_runs(spark, write_tables(spark, tmp_path, runs=RUNS)), "run_id"
    ) == [
        ("a", "FAILED", START, "GRU ", None, None, None, None, 0.25, None, None),
        ("b", "RUNNING", *[None] * 9),
    ]


def test_log_runs_returns_one_row_per_param_or_metric(spark, tmp_path):
    assert collect_tuples(
        runs.log_runs(spark, write_tables(spark, tmp_path, runs=RUNS)),
        "run_id",
        "kind",
        "name",
    ) == [
        ("a", "metric", "f1_score", "direction_v3", "FAILED", START, None, 0.25),
        ("a", "metric", "loss", "direction_v3", "FAILED", START, None, None),
        ("a", "param", "model_type", "direction_v3", "FAILED", START, "GRU ", None),
        ("a", "param", "other", "direction_v3", "FAILED", START, "x", None),
        ("b", "none", "", "direction_v3", "RUNNING", None, None, None),
        ("c", "param", "lookback", "Direction_V3", "FINISHED", START, "024", None),
    ]


def test_realized_leaderboard_pools_predictions_but_averages_logged_accuracy(
    spark, tmp_path
):
    # The price always rises, so a prediction is correct if its probability exceeds 0.5.
    run_probs = {
        "a": [0.9, 0.9, 0.9],
        "b": [0.1],
        "c": [0.9, 0.5],
        "d": [0.9, 0.1],
        "unlogged": [0.9],
    }
    logged_runs = [
        ("a", "GRU", 0.5),
        ("b", "GRU", 0.75),
        ("c", "LSTM", NAN),
        ("d", None, 0.125),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        bars=[make_bar("A", n, 100.0 + n) for n in range(10)],
        predictions=[
            (run, "A", hour(n), p, None, START)
            for run, probs in run_probs.items()
            for n, p in enumerate(probs)
        ],
        runs=[
            (
                run,
                "e",
                "KILLED",
                START,
                {"model_type": model},
                {"directional_accuracy": accuracy},
                None,
            )
            for run, model, accuracy in logged_runs
        ],
    )
    assert collect_tuples(runs.realized_leaderboard(spark, data_dir), "place") == [
        ("e", 1, "GRU", 2, 4, 0.75, 0.625),
        ("e", 2, "LSTM", 1, 2, 0.5, None),
        ("e", 3, None, 1, 2, 0.5, 0.125),
    ]
