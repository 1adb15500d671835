"""Tests that training does not cache expanded sequences for large datasets."""

import pytest

from tests.helpers import column, make_sliding_window_samples
from tickloom.jobs.training import TrainingSet, train_candidates, train_early_stopping
from tickloom.models import estimators
from tickloom.models.blocks import SMALL_DATASET_SETTING
from tickloom.models.estimators import Candidate, logistic_candidate
from tickloom.models.networks import DIRECTION
from tickloom.operators.scaling import Scaler


@pytest.mark.parametrize(("few", "is_cached"), [(399, False), (400, True)])
def test_candidate_training_caches_only_small_datasets(
    spark, configure, workspace, few, is_cached
):
    configure(SMALL_DATASET_SETTING, few)
    scaler = Scaler(dict.fromkeys(DIRECTION.features, (0.0, 1.0)))
    cache_states = []

    def fit_spy(samples):
        cache_states.append(samples.is_cached)
        return logistic_candidate().fit(samples)

    data = TrainingSet(
        make_sliding_window_samples(spark, DIRECTION, 500, noise=3.0), scaler, 400, 100
    )
    (run,) = train_candidates(data, [Candidate("Watched", fit_spy)], workspace)
    assert (run.status, cache_states) == ("FINISHED", [is_cached])


def test_early_stopping_skips_caching_large_datasets_without_changing_loss(
    spark, configure, workspace, monkeypatch
):
    scaler = Scaler(dict.fromkeys(DIRECTION.features, (0.0, 1.0)))
    cache_states = []
    original = estimators.newton_epochs

    def newton_epochs_spy(blocks):
        cache_states.append(blocks.frame.is_cached)
        return original(blocks)

    monkeypatch.setattr(estimators, "newton_epochs", newton_epochs_spy)
    data = TrainingSet(
        make_sliding_window_samples(spark, DIRECTION, 500, noise=3.0), scaler, 400, 100
    )
    expected = column(train_early_stopping(data, workspace), "val_loss", "epoch")
    configure(SMALL_DATASET_SETTING, 399)
    assert column(
        train_early_stopping(data, workspace), "val_loss", "epoch"
    ) == pytest.approx(expected, rel=1e-9)
    assert cache_states == [True, False]
