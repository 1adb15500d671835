"""The arithmetic that one task does on one batch of sequences: a network's outputs and their gradients.

Each layer returns its output together with a function that turns the output's gradient into the input's.
Matrices are indexed [input][unit]. Gates are in the usual order of exported weights: update, reset and
candidate for a GRU (with a second bias for its recurrent part), and input, forget, cell and output for an LSTM.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import iadd

import numpy as np

Weights = dict[tuple[str, str], np.ndarray]
Backward = Callable[[np.ndarray], np.ndarray]

GATES = {"SimpleRNN": 1, "GRU": 3, "LSTM": 4}
DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}

# Each activation, and its slope in terms of its output.
ACTIVATIONS = {
    "tanh": (np.tanh, lambda out: 1 - out * out),
    "relu": (lambda z: np.maximum(z, 0), lambda out: out > 0),
}


def sigmoid(z: np.ndarray) -> np.ndarray:
    """The logistic function, accurate in both tails."""
    small = np.exp(-np.abs(z))
    return np.where(z >= 0, 1, small) / (1 + small)


def _gate_activation(z: np.ndarray) -> np.ndarray:
    opening = 0.5 * z
    np.tanh(opening, out=opening)
    opening *= 0.5
    opening += 0.5
    return opening


# A cell takes its gates' inputs from the sequence and from the last state, each shaped (gate, sample, unit).
# It returns the new state and memory, and a function from their gradients to those of the last state and memory.
# That function writes the gradients of the gates' inputs to ``d_fed`` and ``d_recalled``, which differ only in a GRU.


def _simple_cell(fed, recalled, state, memory, activate, slope):
    new_state = activate(fed[0] + recalled[0])

    def backward(d_state, d_memory, d_fed, d_recalled):
        np.multiply(d_state, slope(new_state), out=d_fed[0])
        return 0, 0

    return new_state, memory, backward


def _gru_cell(fed, recalled, state, memory, activate, slope):
    update, reset = _gate_activation(fed[:2] + recalled[:2])
    candidate = activate(fed[2] + reset * recalled[2])

    def backward(d_state, d_memory, d_fed, d_recalled):
        d_new = d_state * (1 - update)
        np.multiply(d_new, slope(candidate), out=d_fed[2])
        np.multiply(d_fed[2], reset, out=d_recalled[2])
        np.multiply(d_new * update, state - candidate, out=d_fed[0])
        np.multiply(d_recalled[2] * recalled[2], 1 - reset, out=d_fed[1])
        d_recalled[:2] = d_fed[:2]
        return d_state * update, 0

    return candidate + update * (state - candidate), memory, backward


def _lstm_cell(fed, recalled, state, memory, activate, slope):
    total = fed + recalled
    (admit, keep), candidate, emit = (
        _gate_activation(total[:2]),
        activate(total[2]),
        _gate_activation(total[3]),
    )
    new_memory = keep * memory + admit * candidate
    shown = activate(new_memory)

    def backward(d_state, d_memory, d_fed, d_recalled):
        d_shown = d_state * emit
        d_memory = d_memory + d_shown * slope(shown)
        d_admitted = d_memory * admit
        d_kept = d_memory * keep
        np.multiply(d_admitted * candidate, 1 - admit, out=d_fed[0])
        np.multiply(d_kept * memory, 1 - keep, out=d_fed[1])
        np.multiply(d_admitted, slope(candidate), out=d_fed[2])
        np.multiply(d_shown * shown, 1 - emit, out=d_fed[3])
        return 0, d_kept

    return emit * shown, new_memory, backward


_CELLS = {
    GATES["SimpleRNN"]: _simple_cell,
    GATES["GRU"]: _gru_cell,
    GATES["LSTM"]: _lstm_cell,
}


def _recurrent_layer(
    weights: Weights,
    gradients: Weights,
    name: str,
    inputs: np.ndarray,
    activation: str,
    learning: bool,
) -> tuple[np.ndarray, Backward]:
    """Read ``inputs``, shaped (step, sample, feature), from a zero state, and return the state after each step."""
    steps, samples, width = inputs.shape
    units = len(weights[name, "recurrent"])
    kernel, recurrent = (
        np.ascontiguousarray(matrix.reshape(len(matrix), -1, units).swapaxes(0, 1))
        for matrix in (weights[name, "kernel"], weights[name, "recurrent"])
    )
    gates = len(kernel)
    # Repeated for every sample up front, as adding arrays of one shape is twice as fast as broadcasting.
    biases = weights[name, "bias"].reshape(-1, gates, 1, units).repeat(samples, axis=2)

    states = np.zeros((steps + 1, samples, units), inputs.dtype)
    memory = 0
    tape = []
    for step in range(steps):
        fed = inputs[step] @ kernel
        recalled = states[step] @ recurrent
        for part, bias in zip((fed, recalled), biases):
            part += bias
        states[step + 1], memory, back = _CELLS[gates](
            fed, recalled, states[step], memory, *ACTIVATIONS[activation]
        )
        if learning:
            tape.append(back)

    def backward(d_states: np.ndarray) -> np.ndarray:
        d_parts = np.empty(
            (2 if gates == GATES["GRU"] else 1, gates, steps, samples, units),
            inputs.dtype,
        )
        d_fed, d_recalled = d_parts[0], d_parts[-1]
        d_state = d_memory = 0
        recurrent_back, kernel_back = (
            np.ascontiguousarray(matrix.swapaxes(1, 2))
            for matrix in (recurrent, kernel)
        )
        for step in reversed(range(steps)):
            d_state, d_memory = tape[step](
                d_state + d_states[step], d_memory, d_fed[:, step], d_recalled[:, step]
            )
            d_state = d_state + (d_recalled[:, step] @ recurrent_back).sum(axis=0)
        d_parts = d_parts.reshape(len(d_parts), gates, -1, units)
        d_fed, d_recalled = d_parts[0], d_parts[-1]
        gradients[name, "kernel"] = np.hstack(inputs.reshape(-1, width).T @ d_fed)
        gradients[name, "recurrent"] = np.hstack(
            states[:-1].reshape(-1, units).T @ d_recalled
        )
        gradients[name, "bias"] = d_parts[: len(biases)].sum(axis=2).ravel()
        return reduce(iadd, map(np.matmul, d_fed, kernel_back)).reshape(inputs.shape)

    return states[1:], backward


def _bidirectional_layer(
    weights: Weights,
    gradients: Weights,
    depth: int,
    inputs: np.ndarray,
    activation: str,
    learning: bool,
) -> tuple[np.ndarray, Backward]:
    """The recurrent layers of one depth, side by side: all their states, or at the last depth their final ones."""
    is_last = (f"rnn{depth + 1}_forward", "kernel") not in weights
    outputs, passes = [], []
    for direction, order in DIRECTIONS.items():
        if (name := f"rnn{depth}_{direction}", "kernel") in weights:
            states, back = _recurrent_layer(
                weights, gradients, name, inputs[order], activation, learning
            )
            taken = -1 if is_last else order
            outputs.append(states[taken])
            passes.append((back, order, taken, states))

    def backward(d_outputs: np.ndarray) -> np.ndarray:
        d_inputs = 0
        for (back, order, taken, states), d_part in zip(
            passes, np.split(d_outputs, len(passes), axis=-1)
        ):
            d_states = np.zeros_like(states)
            d_states[taken] = d_part
            d_inputs = d_inputs + back(d_states)[order]
        return d_inputs

    return np.concatenate(outputs, axis=-1), backward


def _dense_layer(
    weights: Weights, gradients: Weights, name: str, inputs: np.ndarray
) -> tuple[np.ndarray, Backward]:
    def backward(d_outputs: np.ndarray) -> np.ndarray:
        gradients[name, "kernel"], gradients[name, "bias"] = (
            inputs.T @ d_outputs,
            d_outputs.sum(axis=0),
        )
        return d_outputs @ weights[name, "kernel"].T

    return inputs @ weights[name, "kernel"] + weights[name, "bias"], backward


def _apply_mask(inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, Backward]:
    return inputs * mask, lambda d_outputs: d_outputs * mask


def forward(
    weights: Weights,
    x: np.ndarray,
    activation: str,
    dropout: Sequence[float] = (),
    random: np.random.Generator | None = None,
    learning: bool = True,
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """The raw output for each sequence of ``x``, and a function from the outputs' gradients to the weights'.

    The layer names decide the shape of the network: any ``rnn<depth>_<direction>`` layers (without them the
    input is flattened), then ``hidden`` if present, then ``output``. ``dropout`` has one rate per depth and
    one for the hidden layer, and is for training only. Unless ``learning``, the gates of past steps are not kept,
    so there are no gradients.
    """
    gradients: Weights = {}
    tape: list[Backward] = []
    rates = iter(dropout)

    def record(values: np.ndarray, back: Backward) -> np.ndarray:
        tape.append(back)
        return values

    def thin_out(values: np.ndarray) -> np.ndarray:
        if not (rate := next(rates, 0)):
            return values
        kept = random.random(values.shape, np.float32) >= rate
        return record(*_apply_mask(values, kept / values.dtype.type(1 - rate)))

    depths = sum(
        name.endswith("_forward") and part == "kernel" for name, part in weights
    )
    values = np.ascontiguousarray(x.swapaxes(0, 1)) if depths else x.reshape(len(x), -1)
    for depth in range(1, depths + 1):
        values = thin_out(
            record(
                *_bidirectional_layer(
                    weights, gradients, depth, values, activation, learning
                )
            )
        )
    if ("hidden", "kernel") in weights:
        values = record(*_dense_layer(weights, gradients, "hidden", values))
        values = thin_out(record(*_apply_mask(values, values > 0)))
    values = record(*_dense_layer(weights, gradients, "output", values))

    def backward(d_outputs: np.ndarray) -> Weights:
        gradient = d_outputs[:, None]
        for back in reversed(tape):
            gradient = back(gradient)
        return gradients

    return values[:, 0], backward
