"""Tests for the training jobs, evaluated on held-out samples."""

import numpy as np
import pytest

from tests.helpers import column, history, hour, collect_dicts, run_sql, table
from tickloom.functions.metrics import log_loss
from tickloom.jobs import training as training_job
from tickloom.models import estimators
from tickloom.models.networks import DIRECTION, NEXT_CLOSE
from tickloom.plans import features, features_sql
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import create_local_dataframe


def load_split_arrays(sql, data_dir, split, target_col):
    rows = run_sql(f"SELECT * FROM ({sql}) WHERE split = '{split}'", data_dir)
    return (
        rows["x"]
        .combine_chunks()
        .flatten()
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1),
        rows[target_col].to_numpy(),
    )


def mean_baseline_mse(data_dir):
    """Return the test MSE of a baseline that always predicts the mean training target."""
    _, y_train = load_split_arrays(
        features_sql.FORECAST_SEQUENCES_SQL, data_dir, "train", "target"
    )
    _, y_test = load_split_arrays(
        features_sql.FORECAST_SEQUENCES_SQL, data_dir, "test", "target"
    )
    return np.mean((y_train.mean() - y_test) ** 2)


def refuse(samples):
    raise RuntimeError("This candidate always fails.")


@pytest.fixture(scope="module")
def compared(spark, data_dir):
    workspace = features.workspace_with_dataset(spark, data_dir)
    data = training_job.prepare_training(spark, data_dir, workspace)
    candidates = [
        estimators.Candidate("Broken", refuse),
        *estimators.standard_classifiers(),
    ]
    return (
        workspace,
        data,
        collect_dicts(
            training_job.compare_models(data, candidates, workspace), "candidate"
        ),
    )


def test_candidate_failure_is_isolated_and_other_candidates_beat_chance(compared):
    _, _, (failed, *finished) = compared
    assert (failed["status"], failed["directional_accuracy"], failed["f1_score"]) == (
        "FAILED",
        None,
        None,
    )
    assert [row["status"] for row in finished] == ["FINISHED"] * 3
    assert all(
        row["directional_accuracy"] >= 0.56 and row["f1_score"] >= 0.45
        for row in finished
    )


def test_train_candidate_propagates_fit_error(compared, workspace):
    with pytest.raises(RuntimeError, match="always fails"):
        training_job.train_candidate(
            compared[1], estimators.Candidate("Broken", refuse), workspace
        )


@pytest.mark.parametrize("number", range(3))
@pytest.mark.parametrize("task", [DIRECTION, NEXT_CLOSE], ids=lambda task: task.truth)
def test_every_candidate_learns_signal_in_oldest_timestep(spark, task, number):
    x = np.random.default_rng(0).normal(size=(1_500, *task.input_shape))
    y_true = 1.0 * (x[:, 0, 0] > 0) if task.is_classifier else x[:, 0, 0]
    rows = [
        (hour(n), "train" if n < 1_300 else "test", x[n].tolist(), y_true[n], 1.0)
        for n in range(len(x))
    ]
    schema = f"ts timestamp, split string, x array<array<double>>, {task.truth} double, weight double"
    samples = materialize(create_local_dataframe(spark, rows, schema).coalesce(1))
    candidates = (
        estimators.standard_classifiers()
        if task.is_classifier
        else estimators.standard_regressors()
    )
    y_pred = column(
        candidates[number]
        .fit(samples)
        .model.predict(samples.filter("split = 'test'"), "y"),
        "y",
    )
    assert np.mean((y_pred - y_true[1_300:]) ** 2) < 0.3 * y_true.var()


def test_recurrent_networks_use_default_max_epochs():
    candidates = estimators.recurrent_classifiers() + estimators.recurrent_regressors()
    assert [candidate.params["max_epochs"] for candidate in candidates] == [
        "50"
    ] * 3 + ["5"] * 3
