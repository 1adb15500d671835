"""Candidate estimators for the training jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import lru_cache, partial
from threading import Lock
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import metrics
from tickloom.models.blocks import (
    Block,
    Blocks,
    is_small_dataset,
    cached_blocks,
    pack,
    store_blocks,
    store_train_blocks,
)
from tickloom.models.epochs import LOSS_SUMS, Losses, Training, loss_sums, run_epochs
from tickloom.models.linear import fit_least_squares, fit_logistic, newton_epochs
from tickloom.models.network_training import (
    DIRECTION_SCHEDULE,
    FORECAST_SCHEDULE,
    Schedule,
    deal_portions,
    fit_network,
)
from tickloom.models.networks import (
    DIRECTION,
    NEXT_CLOSE,
    Design,
    Task,
    direction_design,
    next_close_design,
)
from tickloom.models.trees import Growth, grow_trees
from tickloom.operators.splits import TRAIN, filter_split

LOGISTIC_REGRESSION = "LogisticRegression"
RECURRENT_CELLS = ("GRU", "LSTM", "SimpleRNN")
_SEED = 0

Packing = Callable[[DataFrame, Task], Blocks]


class Model(Protocol):
    """Interface for models that score sequences."""

    def predict(self, samples: DataFrame, column: str) -> DataFrame:
        """Add ``column`` with the probability of a price increase, or the forecast, for each sequence ``x``."""


class Fitted(NamedTuple):
    """A fitted model and its training metrics."""

    model: Model
    train_loss: float | None = None
    history: Sequence[Losses] = ()
    kept_epoch: int | None = None

    @classmethod
    def of(cls, training: Training) -> "Fitted":
        network, history, best_epoch = training
        return cls(network, history[best_epoch - 1].train_loss, history, best_epoch)


@dataclass(frozen=True)
class Candidate:
    """A model type to train. ``fit`` receives both splits and may use the test split only for validation."""

    model_type: str
    fit: Callable[[DataFrame], Fitted]
    params: Mapping[str, str] = field(default_factory=dict)


def _with_feature_vectors(samples: DataFrame) -> DataFrame:
    return samples.withColumn("features", array_to_vector(F.flatten("x")))


def _prediction_column(predictions: DataFrame) -> Column:
    return (
        vector_to_array("probability")[1]
        if "probability" in predictions.columns
        else F.col("prediction")
    )


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib model whose features are the full sequence, flattened with the oldest time step first."""

    pipeline: PipelineModel

    def predict(self, samples: DataFrame, column: str) -> DataFrame:
        predictions = self.pipeline.transform(_with_feature_vectors(samples))
        return predictions.select(
            *samples.columns, _prediction_column(predictions).alias(column)
        )


def mllib_candidate(estimator: Estimator, task: Task) -> Candidate:
    """Wrap an MLlib classifier or regressor as a candidate that trains on flattened sequences."""

    def fit(samples: DataFrame) -> Fitted:
        train_df = _with_feature_vectors(filter_split(samples, TRAIN))
        pipeline = Pipeline(stages=[estimator]).fit(train_df)
        if not task.is_classifier:
            return Fitted(MllibModel(pipeline))
        predictions = pipeline.transform(train_df)
        (loss,) = predictions.agg(
            metrics.log_loss(
                F.col(task.truth), _prediction_column(predictions), F.col("weight")
            )
        ).first()
        return Fitted(MllibModel(pipeline), loss)

    return Candidate(type(estimator).__name__, fit)


def _compute_once(func: Callable) -> Callable:
    """Memoize the latest call to ``func`` under a lock, so candidates training concurrently share one result."""
    cached_func = lru_cache(maxsize=1)(func)
    lock = Lock()

    def wrapper(*args):
        with lock:
            return cached_func(*args)

    return wrapper


def _build_tree_estimator(tree_config: Growth, task: Task) -> Estimator:
    tree_params = {
        "maxDepth": tree_config.depth,
        "maxBins": tree_config.bins,
        "minInstancesPerNode": tree_config.min_samples,
    }
    column_params = {"labelCol": task.truth} | (
        {"weightCol": "weight"} if task.is_classifier else {}
    )
    if tree_config.step_size:
        gbt_cls = GBTClassifier if task.is_classifier else GBTRegressor
        return gbt_cls(
            maxIter=tree_config.trees,
            stepSize=tree_config.step_size,
            seed=tree_config.seed,
            **tree_params,
            **column_params
        )
    forest_cls = RandomForestClassifier if task.is_classifier else RandomForestRegressor
    return forest_cls(
        numTrees=tree_config.trees,
        featureSubsetStrategy="onethird",
        seed=tree_config.seed,
        **tree_params,
        **column_params
    )


def tree_candidate(
    tree_config: Growth, task: Task, pack_fn: Packing = store_train_blocks
) -> Candidate:
    """Build a random forest or gradient-boosted trees candidate that trains on flattened sequences.

    Uses MLlib if the dataset is small enough, and trains on packed blocks otherwise.
    """
    mllib_variant = mllib_candidate(_build_tree_estimator(tree_config, task), task)

    def fit(samples: DataFrame) -> Fitted:
        blocks = pack_fn(samples, task)
        (sample_count,) = blocks.frame.agg(F.zeroifnull(F.sum("samples"))).first()
        if is_small_dataset(samples, sample_count):
            return mllib_variant.fit(samples)
        trees = grow_trees(blocks, tree_config)

        def aggregate_partition(partition: Iterator[Block]) -> np.ndarray:
            return sum(
                (loss_sums(task, block, trees.outputs(block.x)) for block in partition),
                np.zeros(LOSS_SUMS),
            )

        return Fitted(
            trees,
            (
                Losses.from_sums(blocks.total(aggregate_partition)).train_loss
                if task.is_classifier
                else None
            ),
        )

    return Candidate(mllib_variant.model_type, fit)


def network_candidates(
    designs: Sequence[Design], schedule: Schedule
) -> list[Candidate]:
    """Build recurrent network candidates that validate on the test split. Samples are sharded once for all of them."""
    get_shards = _compute_once(deal_portions)

    def fit(design: Design, samples: DataFrame) -> Fitted:
        return Fitted.of(
            fit_network(get_shards(samples, design.task, schedule), design, schedule)
        )

    settings = {
        "batch_size": schedule.batch_size,
        "max_epochs": schedule.epochs,
        "shards": schedule.shards,
    }
    params = {name: str(value) for name, value in settings.items()}
    return [Candidate(design.cell, partial(fit, design), params) for design in designs]


def logistic_candidate(pack_fn: Packing = store_train_blocks) -> Candidate:
    """Build a class-weighted logistic regression candidate that trains on flattened sequences."""

    def fit(samples: DataFrame) -> Fitted:
        network, losses = fit_logistic(pack_fn(samples, DIRECTION))
        return Fitted(network, losses.train_loss)

    return Candidate(LOGISTIC_REGRESSION, fit)


def early_stopping_candidate() -> Candidate:
    """Build a variant of ``logistic_candidate`` that stops when the test loss plateaus and keeps the best iteration.

    The packed blocks are cached on the executors only if the samples were small enough to be cached themselves.
    """

    def fit(samples: DataFrame) -> Fitted:
        blocks_context = (
            cached_blocks(samples, DIRECTION)
            if samples.is_cached
            else nullcontext(store_blocks(samples, DIRECTION))
        )
        with blocks_context as blocks:
            return Fitted.of(run_epochs(LOGISTIC_REGRESSION, newton_epochs(blocks)))

    return Candidate(LOGISTIC_REGRESSION, fit)


def least_squares_candidate(pack_fn: Packing = pack) -> Candidate:
    """Build a linear regression candidate that predicts the next close from the flattened sequence."""

    def fit(samples: DataFrame) -> Fitted:
        return Fitted(fit_least_squares(pack_fn(samples, NEXT_CLOSE)))

    return Candidate("LinearRegression", fit)


def standard_classifiers() -> list[Candidate]:
    """Return three direction classifiers that each train in a few passes over the samples."""
    tree_params = {"seed": _SEED, "min_samples": 20}
    pack_fn = _compute_once(store_train_blocks)
    return [
        logistic_candidate(pack_fn),
        tree_candidate(Growth(trees=20, depth=6, **tree_params), DIRECTION, pack_fn),
        tree_candidate(
            Growth(trees=8, depth=3, step_size=0.25, **tree_params), DIRECTION, pack_fn
        ),
    ]


def standard_regressors() -> list[Candidate]:
    """Return three next-close regressors that each train in a few passes over the samples."""
    tree_params = {"seed": _SEED, "bins": 128}
    pack_fn = _compute_once(store_train_blocks)
    return [
        least_squares_candidate(pack_fn),
        tree_candidate(Growth(trees=10, depth=7, **tree_params), NEXT_CLOSE, pack_fn),
        tree_candidate(
            Growth(trees=5, depth=5, step_size=0.3, **tree_params), NEXT_CLOSE, pack_fn
        ),
    ]


def recurrent_classifiers(
    epochs: int | None = None, shards: int | None = None
) -> list[Candidate]:
    """Return the bidirectional GRU, LSTM and SimpleRNN direction classifiers."""
    schedule = DIRECTION_SCHEDULE.adjusted(epochs, shards)
    return network_candidates(
        [direction_design(cell) for cell in RECURRENT_CELLS], schedule
    )


def recurrent_regressors(
    epochs: int | None = None, shards: int | None = None
) -> list[Candidate]:
    """Return the GRU, LSTM and SimpleRNN next-close regressors."""
    schedule = FORECAST_SCHEDULE.adjusted(epochs, shards)
    return network_candidates(
        [next_close_design(cell) for cell in RECURRENT_CELLS], schedule
    )
