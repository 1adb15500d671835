"""Tests for the run store, run reports and evaluation of logged predictions."""

import math

import pytest

from tests.helpers import (
    INF,
    NAN,
    START,
    make_bar,
    column,
    hour,
    collect_dicts,
    table,
    collect_tuples,
)
from tickloom.operators import monitoring, runs


def run(
    run_id,
    model=None,
    accuracy=None,
    started=0,
    status="FINISHED",
    experiment="e",
    losses=None,
    **metrics
):
    params = None if model is None else {"model_type": model}
    start_time = None if started is None else hour(started)
    return (
        run_id,
        experiment,
        status,
        start_time,
        params,
        {"directional_accuracy": accuracy, **metrics},
        losses,
    )


def test_leaderboard_shows_latest_run_and_serving_selects_best_run(spark):
    run_rows = [
        run("a", "GRU", 0.9, started=1),
        run("c", "GRU", 0.5, started=2),
        run("b", "GRU", 0.6, started=2),
        run("d", "GRU", 0.95, started=None),
        run("e", "GRU", 0.95, started=9, status="FAILED"),
        run("f", "gru", NAN),
        run("g", None, 0.7),
    ]
    leaderboard = collect_dicts(
        runs.model_leaderboard(table(spark, "runs", run_rows), "e"), "place"
    )
    assert [(row["run_id"], row["accuracy"]) for row in leaderboard] == [
        ("g", "70.00%"),
        ("b", "60.00%"),
        ("f", "N/A"),
    ]
    normalized_df = runs.normalize_runs(table(spark, "runs", run_rows))
    assert column(runs.best_run(normalized_df), "run_id", "run_id") == ["e"]
    assert column(runs.high_accuracy_runs(normalized_df), "run_id", "run_id") == [
        "a",
        "d",
        "e",
    ]
    assert runs.model_leaderboard(table(spark, "runs", run_rows), "E").isEmpty()


def test_metrics_are_formatted_from_their_exact_binary_value(spark):
    runs_df = table(
        spark,
        "runs",
        [run("a", "m", 0.61125, f1_score=0.03125, loss=0.00015, val_loss=12345.6)],
    )
    (row,) = collect_dicts(runs.model_leaderboard(runs_df, "e"))
    assert list(row.values())[3:7] == ["61.12%", "0.0312", "0.0001", "12345.6000"]


@pytest.mark.parametrize(
    ("known", "chosen"),
    [(["new", "old"], ["new", "old"]), (["new"], ["new"]), (["NEW"], [])],
)
def test_fallback_applies_only_to_missing_experiments(spark, known, chosen):
    experiments = table(spark, "experiments", [(name, None) for name in known])
    assert (
        column(
            runs.resolve_experiment(experiments, ["new", "newer"], "old"),
            "experiment",
            "preferred",
        )
        == chosen
    )


def test_early_stopping_triggers_after_ten_epochs_without_improvement(spark):
    cases = {
        "a": ([3.0, 2.0, 2.5], (3, False, 2, 2.0)),
        "b": ([1.0] * 11, (11, True, 1, 1.0)),
        "c": ([1.0] + [2.0] * 10 + [0.5], (11, True, 1, 1.0)),
        "d": ([1.0] + [2.0] * 9 + [0.5], (11, False, 11, 0.5)),
        "e": ([None, NAN, -INF] * 4, (10, True, None, None)),
    }
    run_rows = [run(run_id, losses=losses) for run_id, (losses, _) in cases.items()] + [
        run("y", losses=[]),
        run("z"),
    ]
    rows = collect_dicts(runs.best_iteration(table(spark, "runs", run_rows)), "run_id")
    assert [tuple(row.values())[2:] for row in rows] == [
        expected for _, expected in cases.values()
    ]


def test_only_valid_predictions_for_labelled_bars_are_evaluated(spark):
    bars = table(
        spark,
        "bars",
        [
            make_bar("A", n, close)
            for n, close in enumerate([1.0, 9.0, 9.0, 0.0] + [2.0] * 7)
        ],
    )
    predictions = {
        "r": {0: 0.0, 1: 0.5, 2: 0.25, 3: 0.9, 5: 0.9, 99: 0.9},
        "quiet": {1: 0.1},
        "odd": {0: NAN, 1: 1.5, 2: None},
    }
    rows = [
        (run_id, "A", hour(n), p, None, START)
        for run_id, by_bar in predictions.items()
        for n, p in by_bar.items()
    ]
    labelled_df = monitoring.label_direction_predictions(
        table(spark, "predictions", rows * 2), bars
    )
    assert column(
        monitoring.run_accuracy(labelled_df), "directional_accuracy", "run_id"
    ) == [1, 2 / 3]
    assert collect_tuples(monitoring.run_f1(labelled_df), "run_id") == [
        ("quiet", 0, 0, 0, 1, 0),
        ("r", 0, 0, 1, 2, 0),
    ]
    up_loss = -math.log(1e-7)
    down_loss = -(math.log(0.5) + math.log(0.75)) / 2
    balanced_losses = column(
        monitoring.run_log_loss(labelled_df), "balanced_log_loss", "run_id"
    )
    assert balanced_losses == pytest.approx([-math.log(0.9), (up_loss + down_loss) / 2])


def test_forecasts_are_evaluated_against_finite_closes_including_zero(spark):
    bars = table(
        spark,
        "bars",
        [make_bar("A", n, close) for n, close in enumerate([0.0, 4.0, None, NAN])],
    )
    forecasts = table(
        spark, "predictions", [("r", "A", hour(n), None, 1.0, START) for n in range(5)]
    )
    assert collect_tuples(monitoring.run_squared_error(forecasts, bars)) == [
        ("r", 2, 5, 5 / 16)
    ]
