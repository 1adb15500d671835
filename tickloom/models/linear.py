"""Linear models fitted with Newton's method. Each step aggregates the loss, gradient and Hessian in one pass.

A zero price makes a log return thousands of times the usual size. MLlib's logistic solver rescales features by
their standard deviations, which such outliers dominate, and then needs hundreds of passes. Newton's
method is scale-invariant and converges in a few.
"""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from tickloom.models.blocks import Block, Blocks
from tickloom.models.epochs import LOSS_SUMS, Losses, loss_sums
from tickloom.models.layers import sigmoid
from tickloom.models.networks import L2_PENALTY, Network, Task

_TOLERANCE = 1e-9
_MAX_STEPS = 200


class _NewtonState(NamedTuple):
    """Solver state: coefficients (bias last), losses, objective, and the Newton step with its predicted decrease."""

    coefficients: np.ndarray
    losses: Losses
    objective: float
    step: np.ndarray
    promised: float


def _compute_loss_terms(
    task: Task, margins: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sample's output, loss and second derivative of the loss. The first is always output minus target."""
    if not task.is_classifier:
        return margins, (margins - targets) ** 2 / 2, np.ones_like(margins)
    probabilities = sigmoid(margins)
    return (
        probabilities,
        np.logaddexp(0, margins) - targets * margins,
        probabilities * (1 - probabilities),
    )


def _compute_newton_state(
    blocks: Blocks, coefficients: np.ndarray, l2: float
) -> _NewtonState:
    task, size = blocks.task, len(coefficients)

    def aggregate_partition(partition: Iterator[Block]) -> np.ndarray:
        sums = np.zeros(LOSS_SUMS)
        objective = 0.0
        gradient = np.zeros(size)
        hessian = np.zeros((size, size))
        for block in partition:
            inputs = np.column_stack(
                [block.x.reshape(-1, size - 1), np.ones(len(block.x))]
            )
            margins = inputs @ coefficients
            outputs, losses, curvatures = _compute_loss_terms(
                task, margins, block.truth
            )
            sums += loss_sums(task, block, outputs)
            if block.is_train:
                objective += block.weight @ losses
                gradient += (block.weight * (outputs - block.truth)) @ inputs
                inputs *= np.sqrt(block.weight * curvatures)[:, None]
                hessian += inputs.T @ inputs
        return np.concatenate(
            [sums, [objective], gradient, hessian[np.triu_indices(size)]]
        )

    sums, solver_sums = np.split(blocks.total(aggregate_partition), [LOSS_SUMS])
    losses = Losses.from_sums(sums)
    (objective,), gradient, upper_triangle = np.split(
        solver_sums / sums[1], [1, 1 + size]
    )
    hessian = np.zeros((size, size))
    hessian[np.triu_indices(size)] = hessian.T[np.triu_indices(size)] = upper_triangle

    penalty = np.append(np.full(size - 1, l2), 0)
    gradient = gradient + 2 * penalty * coefficients
    # Adding the tolerance to the diagonal keeps the step finite with collinear features or a single class.
    step = -np.linalg.solve(hessian + np.diag(2 * penalty + _TOLERANCE), gradient)
    return _NewtonState(
        coefficients,
        losses,
        objective + penalty @ coefficients**2,
        step,
        -gradient @ step / 2,
    )


def _initial_state(blocks: Blocks, l2: float) -> _NewtonState:
    return _compute_newton_state(
        blocks, np.zeros(math.prod(blocks.task.input_shape) + 1), l2
    )


def _iter_newton_steps(blocks: Blocks, l2: float) -> Iterator[_NewtonState]:
    state = _initial_state(blocks, l2)
    while True:
        step = state.step
        while (
            trial := _compute_newton_state(blocks, state.coefficients + step, l2)
        ).objective > state.objective + _TOLERANCE:
            step = step / 4
        yield (state := trial)


def _to_network(task: Task, coefficients: np.ndarray) -> Network:
    kernel, bias = np.split(coefficients, [-1])
    return Network(
        task, {("output", "kernel"): kernel[:, None], ("output", "bias"): bias}
    )


def newton_epochs(
    blocks: Blocks, l2: float = L2_PENALTY
) -> Iterator[tuple[Network, Losses]]:
    """Yield the model and its losses after each Newton step, for use with ``run_epochs``."""
    return (
        (_to_network(blocks.task, state.coefficients), state.losses)
        for state in _iter_newton_steps(blocks, l2)
    )


def fit_logistic(blocks: Blocks, l2: float = L2_PENALTY) -> tuple[Network, Losses]:
    """Minimise the weighted mean training log loss plus ``l2`` times the squared weights, excluding the bias."""
    for state in islice(_iter_newton_steps(blocks, l2), _MAX_STEPS):
        if state.promised < _TOLERANCE:
            return _to_network(blocks.task, state.coefficients), state.losses
    raise ArithmeticError(
        f"The logistic regression did not converge in {_MAX_STEPS} steps."
    )


def fit_least_squares(blocks: Blocks) -> Network:
    """Minimise the squared training error. The objective is quadratic, so one Newton step reaches the minimum."""
    return _to_network(blocks.task, _initial_state(blocks, l2=0.0).step)
