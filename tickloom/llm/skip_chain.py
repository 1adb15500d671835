"""Skip-chain conditional random field (Sutton and McCallum, 2004), applied to one batch of texts at a time."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A fixed iteration count keeps a text's labels independent of the other texts in its batch.
_NUM_ITERATIONS = 8
_TRAINING_STEPS = 60
_LEARNING_RATE = 1.0
_PENALTY = 0.1


class Graph(NamedTuple):
    """A graph with a row of feature indices per node and typed edges directed from ``tail`` to ``head``."""

    features: np.ndarray
    tail: np.ndarray
    head: np.ndarray
    kind: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum the columns of ``values`` by group."""
    return np.stack([np.bincount(group_ids, row, num_groups) for row in values])


@dataclass(frozen=True)
class RandomField:
    """Log potentials, shaped (label, feature) for ``unary`` and (tail label, head label, edge kind) for ``pairwise``."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Estimate marginals, shaped (label, node) and (label, label, edge), by loopy belief propagation."""
        node_scores = sum(self.unary[:, feature] for feature in graph.features.T)
        linked_nodes, endpoints = np.unique(
            np.concatenate([graph.tail, graph.head]), return_inverse=True
        )
        potentials = np.exp(self.pairwise)[:, :, graph.kind]
        # Log-space messages to the tail nodes, followed by those to the head nodes.
        messages = np.zeros((len(node_scores), len(endpoints)))
        beliefs = node_scores[:, linked_nodes]
        for _ in range(_NUM_ITERATIONS):
            from_tail, from_head = np.hsplit(
                _softmax(beliefs[:, endpoints] - messages), 2
            )
            incoming = np.einsum("the,he->te", potentials, from_head), np.einsum(
                "the,te->he", potentials, from_tail
            )
            messages = np.log(np.hstack(incoming))
            beliefs = node_scores[:, linked_nodes] + _sum_by(
                endpoints, messages, len(linked_nodes)
            )
        node_scores[:, linked_nodes] = beliefs
        edge_beliefs = from_tail[:, None] * potentials * from_head[None]
        return _softmax(node_scores), edge_beliefs / edge_beliefs.sum(axis=(0, 1))

    def label(self, graph: Graph) -> np.ndarray:
        """Return the most likely label for each node. Ties go to the lowest label."""
        return self.marginals(graph)[0].argmax(axis=0)


def fit_random_field(
    graph: Graph,
    true_labels: np.ndarray,
    num_labels: int,
    num_features: int,
    num_kinds: int,
) -> RandomField:
    """Maximize the L2-regularized log-likelihood of ``true_labels`` with AdaGrad, using belief propagation marginals."""
    model = RandomField(
        np.zeros((num_labels, num_features)),
        np.zeros((num_labels, num_labels, num_kinds)),
    )
    node_targets = np.eye(num_labels)[:, true_labels]
    edge_targets = node_targets[:, None, graph.tail] * node_targets[None, :, graph.head]
    squared_grad_sums = [np.ones_like(model.unary), np.ones_like(model.pairwise)]
    for _ in range(_TRAINING_STEPS):
        node_probs, edge_probs = model.marginals(graph)
        unary_grad = sum(
            _sum_by(feature, node_targets - node_probs, num_features)
            for feature in graph.features.T
        )
        pairwise_grad = _sum_by(
            graph.kind,
            (edge_targets - edge_probs).reshape(
                num_labels * num_labels, len(graph.kind)
            ),
            num_kinds,
        )
        for weights, grad, squared_grad_sum in zip(
            (model.unary, model.pairwise),
            (unary_grad, pairwise_grad),
            squared_grad_sums,
        ):
            regularized_grad = grad.reshape(weights.shape) - _PENALTY * weights
            squared_grad_sum += regularized_grad**2
            weights += _LEARNING_RATE * regularized_grad / np.sqrt(squared_grad_sum)
    return model
