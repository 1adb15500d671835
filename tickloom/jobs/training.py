"""Train models on the stored feature dataset and log the runs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import metrics
from tickloom.jobs.workspace import Workspace, new_run_id
from tickloom.models.blocks import (
    cache_if_small,
    with_small_arrow_batches,
    merge_small_partitions,
)
from tickloom.models.estimators import (
    Candidate,
    Fitted,
    Model,
    early_stopping_candidate,
)
from tickloom.models.networks import DIRECTION, Task
from tickloom.models.serving import Predictor, save_model, score_sequences
from tickloom.operators.runs import CURRENT_EXPERIMENT, FAILED, FINISHED
from tickloom.operators.scaling import Scaler, fit_robust_scaler, save_scaler
from tickloom.operators.sequences import (
    CLASSIFIER_FEATURES,
    CLASSIFIER_LOOKBACK,
    build_labelled_sequences,
    sample_counts,
    build_training_rows,
    build_training_rows_by_time,
    with_class_weights,
)
from tickloom.operators.series import Series
from tickloom.operators.splits import TEST, TRAIN, filter_split
from tickloom.session import fit_in_parallel
from tickloom.sources.dataset import read_dataset
from tickloom.sources.run_store import log_runs
from tickloom.sources.schemas import TABLES
from tickloom.sources.tables import create_local_dataframe, read_table

log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = (
    "candidate int, model_type string, status string, lookback int, train_samples bigint, test_samples bigint, "
    "directional_accuracy double, f1_score double"
)
_EPOCH_SCHEMA = "epoch int, train_samples bigint, test_samples bigint, train_loss double, val_loss double, is_best boolean"


@dataclass(frozen=True)
class TrainingSet:
    """Train and test samples, with the fitted scaler and the sample count of each split."""

    samples: DataFrame
    scaler: Scaler
    train_samples: int
    test_samples: int
    task: Task = DIRECTION

    def for_fitting(self) -> DataFrame:
        """Return the samples with partitions merged to suit the sample count, adding class weights for classifiers."""
        samples_df = (
            with_class_weights(self.samples)
            if self.task.is_classifier
            else self.samples
        )
        return merge_small_partitions(samples_df, self.train_samples)


@dataclass(frozen=True)
class Run:
    """A single training run. ``fitted`` is set on success and ``error`` on failure."""

    experiment: str
    params: Mapping[str, str]
    metrics: Mapping[str, float] = field(default_factory=dict)
    fitted: Fitted | None = None
    error: Exception | None = None
    run_id: str = field(default_factory=new_run_id)
    start_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def status(self) -> str:
        return FINISHED if self.fitted else FAILED

    def as_row(self) -> tuple:
        """Convert the run to a row of the ``runs`` table."""
        val_losses = (
            [losses.val_loss for losses in self.fitted.history] if self.fitted else None
        )
        return (
            self.run_id,
            self.experiment,
            self.status,
            self.start_time,
            self.params,
            self.metrics,
            val_losses or None,
        )


def build_training_set(
    df: DataFrame, series: Series, workspace: Workspace
) -> TrainingSet:
    """Fit and save the scaler, log the sample shapes, and build sequences from labelled rows with assigned splits."""
    scaler = fit_robust_scaler(filter_split(df, TRAIN), CLASSIFIER_FEATURES)
    save_scaler(df.sparkSession, scaler, workspace.scaler)
    split_sizes = sample_counts(df)
    for split, size in split_sizes.items():
        log.info(
            "Shape of the %s samples: %s",
            split,
            (size, CLASSIFIER_LOOKBACK, len(CLASSIFIER_FEATURES)),
        )
    return TrainingSet(
        build_labelled_sequences(df, scaler, series),
        scaler,
        split_sizes[TRAIN],
        split_sizes[TEST],
    )


def prepare_training(
    spark: SparkSession, data_dir: str, workspace: Workspace, by_time: bool = False
) -> TrainingSet:
    """Build the training set, holding out the last tickers or, if ``by_time``, each ticker's latest rows."""
    features_df = read_dataset(spark, workspace.dataset)
    series = Series.measure(features_df)
    if by_time:
        labelled_df = build_training_rows_by_time(features_df, series)
    else:
        labelled_df = build_training_rows(
            features_df, read_table(spark, data_dir, "symbols"), series
        )
    return build_training_set(labelled_df, series, workspace)


def _evaluate(model: Model, data: TrainingSet) -> dict[str, float]:
    test_df = with_small_arrow_batches(filter_split(data.samples, TEST))
    target = F.col(data.task.truth)
    if not data.task.is_classifier:
        mse = metrics.mean_squared_error(target, F.col("forecast"))
        return (
            model.predict(test_df, "forecast")
            .agg(mse.alias("val_loss"))
            .first()
            .asDict()
        )
    metrics_df = score_sequences(test_df, model).agg(
        metrics.directional_accuracy(target, F.col("prediction")).alias(
            "directional_accuracy"
        ),
        metrics.f1_score(target, F.col("prediction")).alias("f1_score"),
        metrics.log_loss(target, F.col("probability")).alias("val_loss"),
    )
    return metrics_df.first().asDict()


def _try_train_candidate(
    candidate: Candidate,
    number: int,
    data: TrainingSet,
    workspace: Workspace,
    experiment: str,
) -> Run:
    inputs = {
        "lookback": str(data.task.lookback),
        "features": ",".join(data.task.features),
    }
    run = Run(
        experiment,
        {
            "candidate": str(number),
            "model_type": candidate.model_type,
            **inputs,
            **candidate.params,
        },
    )
    try:
        if not data.train_samples:
            raise ValueError("There are no train samples.")
        fitted = candidate.fit(data.samples)
        run_metrics = {"loss": fitted.train_loss} | (
            _evaluate(fitted.model, data) if data.test_samples else {}
        )
        predictor = Predictor(candidate.model_type, fitted.model, data.scaler)
        save_model(data.samples.sparkSession, predictor, workspace.model(run.run_id))
    except Exception as error:
        log.exception("Candidate %d, %s, failed", number, candidate.model_type)
        return replace(run, error=error)
    log.info("Candidate %d, %s: %s", number, candidate.model_type, run_metrics)
    return replace(run, metrics=run_metrics, fitted=fitted)


def train_candidates(
    data: TrainingSet,
    candidates: Sequence[Candidate],
    workspace: Workspace,
    experiment: str = CURRENT_EXPERIMENT,
) -> list[Run]:
    """Fit, evaluate and save each candidate, logging one run each. Failures are logged and don't stop the others.

    Small training sets are cached and shared across candidates. For large ones, candidates keep only the packed form.
    """
    spark = data.samples.sparkSession
    with cache_if_small(data.for_fitting(), data.train_samples) as samples_df:
        train_fns = [
            partial(
                _try_train_candidate,
                candidate,
                number,
                replace(data, samples=samples_df),
                workspace,
                experiment,
            )
            for number, candidate in enumerate(candidates, start=1)
        ]
        runs = fit_in_parallel(spark, train_fns)
    log_runs(
        create_local_dataframe(spark, map(Run.as_row, runs), TABLES["runs"]),
        workspace.runs,
    )
    return runs


def train_candidate(
    data: TrainingSet,
    candidate: Candidate,
    workspace: Workspace,
    experiment: str = CURRENT_EXPERIMENT,
) -> Run:
    """Run ``train_candidates`` for a single candidate. On failure, log the run and re-raise the error."""
    (run,) = train_candidates(data, [candidate], workspace, experiment)
    if run.error:
        raise run.error
    return run


def compare_models(
    data: TrainingSet,
    candidates: Sequence[Candidate],
    workspace: Workspace,
    experiment: str = CURRENT_EXPERIMENT,
) -> DataFrame:
    """Run ``train_candidates`` and return one row per candidate with its metrics on the test split."""
    sizes = CLASSIFIER_LOOKBACK, data.train_samples, data.test_samples
    metric_names = "directional_accuracy", "f1_score"
    rows = [
        (
            number,
            run.params["model_type"],
            run.status,
            *sizes,
            *map(run.metrics.get, metric_names),
        )
        for number, run in enumerate(
            train_candidates(data, candidates, workspace, experiment), start=1
        )
    ]
    return create_local_dataframe(data.samples.sparkSession, rows, _COMPARISON_SCHEMA)


def train_early_stopping(
    data: TrainingSet, workspace: Workspace, experiment: str = CURRENT_EXPERIMENT
) -> DataFrame:
    """Fit a linear classifier until test loss plateaus, save and log the best epoch, and return per-epoch losses."""
    spark = data.samples.sparkSession
    split_sizes = (data.train_samples, data.test_samples)
    if not all(split_sizes):
        return create_local_dataframe(spark, [], _EPOCH_SCHEMA)
    _, _, history, best_epoch = train_candidate(
        data, early_stopping_candidate(), workspace, experiment
    ).fitted
    rows = [
        (epoch, *split_sizes, *losses, epoch == best_epoch)
        for epoch, losses in enumerate(history, start=1)
    ]
    return create_local_dataframe(spark, rows, _EPOCH_SCHEMA)
