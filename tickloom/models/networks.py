"""Linear and recurrent networks over sequences: their designs, their stored form, and scoring with them."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import MissingInputError
from tickloom.models import layers
from tickloom.models.shipping import ship_package
from tickloom.operators.scaling import Scaler
from tickloom.operators.sequences import (
    CLASSIFIER_FEATURES,
    CLASSIFIER_LOOKBACK,
    FORECAST_FEATURES,
    FORECAST_LOOKBACK,
)

# Sequences are scored this many at a time, which keeps a layer's states in the processor's cache.
SCORING_BATCH = 256
# Inputs beyond this saturate every model. Limiting them keeps overflows, and with them NaN, out of the sums.
_INPUT_LIMIT = 1e150
# This times the sum of the squared weights is added to a classifier's mean loss.
L2_PENALTY = 0.001
_LAYER_PARTS = ("kernel", "recurrent", "bias")


@dataclass(frozen=True)
class Task:
    """What a network reads and learns. A classifier ends in a sigmoid; a regressor's output is left as it is."""

    features: tuple[str, ...]
    lookback: int
    truth: str
    activation: str
    is_classifier: bool

    @property
    def input_shape(self) -> tuple[int, int]:
        return self.lookback, len(self.features)

    def unpack(self, x: pa.Array) -> np.ndarray:
        """An Arrow column of sequences as one array shaped (sample, step, feature)."""
        return x.flatten().flatten().to_numpy().reshape(len(x), *self.input_shape)


DIRECTION = Task(
    CLASSIFIER_FEATURES, CLASSIFIER_LOOKBACK, "label", "tanh", is_classifier=True
)
NEXT_CLOSE = Task(
    FORECAST_FEATURES, FORECAST_LOOKBACK, "target", "relu", is_classifier=False
)


@dataclass(frozen=True, eq=False)
class Network:
    """A network's weights. Their number is fixed by its design, so they travel with the tasks."""

    task: Task
    weights: layers.Weights

    def outputs(self, x: np.ndarray) -> np.ndarray:
        """The probability or forecast for each sequence of ``x``."""
        raw = np.empty(len(x))
        for start in range(0, len(x), SCORING_BATCH):
            # The last batch is filled up with repeats: matrix products of another shape differ in the last bit,
            # and equal inputs are to get equal outputs wherever they stand.
            batch = np.arange(start, start + SCORING_BATCH).clip(max=len(x) - 1)
            raw[batch] = layers.forward(
                self.weights, x[batch], self.task.activation, learning=False
            )[0]
        return layers.sigmoid(raw) if self.task.is_classifier else raw

    def output(self, scaler: Scaler | None = None) -> Column:
        """The output for the column ``x``. With a ``scaler``, ``x`` is unscaled, and several models can share it."""
        center, scale = (
            np.transpose([scaler.statistics[name] for name in self.task.features])
            if scaler
            else (0, 1)
        )

        @F.arrow_udf("double")
        def network_output(x: pa.Array) -> pa.Array:
            with np.errstate(over="ignore"):
                inputs = (self.task.unpack(x) - center) / scale
            return pa.array(
                self.outputs(inputs.clip(-_INPUT_LIMIT, _INPUT_LIMIT, out=inputs))
            )

        ship_package(SparkSession.active())
        return network_output("x")

    def predict(self, samples: DataFrame, column: str) -> DataFrame:
        return samples.withColumn(column, self.output())

    def as_saved_model(self, name: str, scaler: Scaler) -> tuple:
        """This network and its scaler as a row of the ``saved_models`` table."""
        centers, scales = zip(
            *(scaler.statistics[feature] for feature in self.task.features)
        )
        stored: dict[str, dict] = {}
        for (layer, part), values in self.weights.items():
            stored.setdefault(layer, {"name": layer})[part] = values.tolist()
        return (
            name,
            self.task.lookback,
            self.task.features,
            centers,
            scales,
            list(stored.values()),
        )


def load_networks(
    saved_models: DataFrame, names: Sequence[str]
) -> dict[str, tuple[Network, Scaler]]:
    """The named rows of a ``saved_models`` table, each with its scaler. Fails if a model or a scaler is missing."""
    rows = {
        row.model: row
        for row in saved_models.filter(F.col("model").isin(*names)).take(len(names))
    }
    loaded = {}
    for name in names:
        row = rows.get(name)
        if row is None or not row.layers:
            raise MissingInputError(f"There is no saved model {name!r}.")
        task = next(
            (
                it
                for it in (DIRECTION, NEXT_CLOSE)
                if it.features == tuple(row.features)
            ),
            None,
        )
        if task is None or task.lookback != row.lookback:
            raise ValueError(
                f"The saved model {name!r} takes unknown inputs: {row.lookback} rows of {row.features}."
            )
        if not len(row.centers or ()) == len(row.scales or ()) == len(task.features):
            raise MissingInputError(f"The saved model {name!r} has no scaler.")
        weights = {
            (it.name, part): np.array(it[part])
            for it in row.layers
            for part in _LAYER_PARTS
            if it[part]
        }
        loaded[name] = Network(task, weights), Scaler(
            dict(zip(task.features, zip(row.centers, row.scales)))
        )
    return loaded


@dataclass(frozen=True)
class Design:
    """A network yet to be trained: recurrent layers of ``units``, then an optional hidden layer, then one output.

    ``cell`` is ``SimpleRNN``, ``GRU`` or ``LSTM``. ``l2`` penalises the recurrent layers' input kernels.
    """

    task: Task
    cell: str
    units: tuple[int, ...]
    bidirectional: bool = False
    hidden_units: int = 0
    dropout: tuple[float, ...] = ()
    l2: float = 0.0

    def penalty(self, layer: str, part: str) -> float:
        return self.l2 if layer.startswith("rnn") and part == "kernel" else 0.0

    def initial_weights(self, seed: int) -> layers.Weights:
        """Uniform Glorot kernels, orthogonal recurrent matrices, and zero biases but for an open forget gate."""
        random = np.random.default_rng(seed)
        weights: layers.Weights = {}

        def add_layer(name: str, inputs: int, outputs: int) -> None:
            limit = np.sqrt(6 / (inputs + outputs))
            weights[name, "kernel"] = random.uniform(-limit, limit, (inputs, outputs))
            weights[name, "bias"] = np.zeros(outputs)

        directions = list(layers.DIRECTIONS)[: 2 if self.bidirectional else 1]
        width = len(self.task.features)
        for depth, units in enumerate(self.units, start=1):
            gate_units = layers.GATES[self.cell] * units
            for name in (f"rnn{depth}_{direction}" for direction in directions):
                add_layer(name, width, gate_units)
                weights[name, "recurrent"] = np.linalg.qr(
                    random.normal(size=(gate_units, units))
                )[0].T
                if self.cell == "GRU":
                    weights[name, "bias"] = np.zeros(2 * gate_units)
                if self.cell == "LSTM":
                    weights[name, "bias"][units : 2 * units] = 1
            width = units * len(directions)
        if self.hidden_units:
            add_layer("hidden", width, self.hidden_units)
        add_layer("output", self.hidden_units or width, 1)
        return weights


def direction_design(cell: str) -> Design:
    """The standard direction classifier: two bidirectional layers and a small hidden one, strongly regularised."""
    units = (32, 16) if cell == "SimpleRNN" else (64, 32)
    return Design(
        DIRECTION,
        cell,
        units,
        bidirectional=True,
        hidden_units=16,
        dropout=(0.4, 0.4, 0.3),
        l2=L2_PENALTY,
    )


def next_close_design(cell: str) -> Design:
    """The standard close forecaster: two one-way layers."""
    return Design(NEXT_CLOSE, cell, (50, 50), dropout=(0.2, 0.2))
