"""Learn a partition of the unit sphere from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A
small neural network is then trained to predict the partitions of a point's neighbours, which
generalises the partitioning to the whole space.
"""

import math
from dataclasses import dataclass

import numpy as np

from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

GRAPH_DEGREE = 10
# Maximum fraction by which a graph partition may exceed the average partition size.
MAX_IMBALANCE = 0.1

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 800
_BATCH_SIZE = 256
# Without weight decay the network overfits, and its decision boundaries split more true neighbours.
_WEIGHT_DECAY = 1.0
_SMOOTHING_PASSES = 30
_REFINEMENT_PASSES = 8


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer. The last row of each weight matrix is the bias."""

    hidden: np.ndarray
    output: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.hidden) - 1

    @property
    def partitions(self) -> int:
        return self.output.shape[1]

    def route(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rank the partitions for each unit vector by descending probability."""
        logits = self.activations(unit_vectors)[-1]
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)

    def activations(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the inputs to both layers and the logits."""
        bias = np.ones((len(unit_vectors), 1))
        inputs = np.hstack([unit_vectors * math.sqrt(self.dimensions), bias])
        features = np.hstack([np.maximum(inputs @ self.hidden, 0), bias])
        return inputs, features, features @ self.output


def fit_router(unit_vectors: np.ndarray, num_partitions: int) -> Router:
    """Fit a router on unit vectors, using fewer partitions if the sample is too small."""
    rng = np.random.default_rng(0)
    unit_vectors = np.unique(unit_vectors, axis=0)
    num_partitions = min(num_partitions, len(unit_vectors) // GRAPH_DEGREE)
    if num_partitions < 2:
        return Router(np.zeros((unit_vectors.shape[1] + 1, 1)), np.zeros((2, 1)))
    neighbours = build_knn_graph(unit_vectors)
    assignments = partition_graph(neighbours, num_partitions, rng)
    return _train_classifier(
        unit_vectors,
        np.column_stack([assignments, assignments[neighbours]]),
        num_partitions,
        rng,
    )


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each point's `GRAPH_DEGREE` nearest neighbours, excluding itself."""
    unit_vectors = unit_vectors.astype(np.float32)
    neighbour_batches = []
    for start in range(0, len(unit_vectors), _BATCH_SIZE):
        cosines = unit_vectors[start : start + _BATCH_SIZE] @ unit_vectors.T
        np.fill_diagonal(cosines[:, start:], -np.inf)
        neighbour_batches.append(
            np.argpartition(cosines, -GRAPH_DEGREE)[:, -GRAPH_DEGREE:].copy()
        )
    return np.vstack(neighbour_batches)


def partition_graph(
    neighbours: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions by spectral bisection, then refine greedily within a size cap."""
    num_nodes = len(neighbours)
    query_nodes = np.repeat(np.arange(num_nodes), neighbours.shape[1])
    sources = np.append(query_nodes, neighbours)
    targets = np.append(neighbours, query_nodes)
    assignments = np.zeros(num_nodes, int)
    pending = [(0, num_partitions)]
    while pending:
        first_partition, num_splits = pending.pop()
        if num_splits > 1:
            nodes = np.flatnonzero(assignments == first_partition)
            is_internal = (assignments[sources] == first_partition) & (
                assignments[targets] == first_partition
            )
            local_edges = np.searchsorted(
                nodes, [sources[is_internal], targets[is_internal]]
            )
            ordered_nodes = nodes[_spectral_order(len(nodes), *local_edges, rng)]
            num_left = num_splits // 2
            assignments[ordered_nodes[len(nodes) * num_left // num_splits :]] = (
                first_partition + num_left
            )
            pending += [
                (first_partition, num_left),
                (first_partition + num_left, num_splits - num_left),
            ]

    sizes = np.bincount(assignments, minlength=num_partitions)
    max_size = math.ceil((1 + MAX_IMBALANCE) * num_nodes / num_partitions)
    for _ in range(_REFINEMENT_PASSES):
        edge_counts = np.zeros((num_nodes, num_partitions), np.int32)
        np.add.at(edge_counts, (sources, assignments[targets]), 1)
        best_partitions = edge_counts.argmax(axis=1)
        gains = edge_counts.max(axis=1) - edge_counts[np.arange(num_nodes), assignments]
        for node in np.argsort(-gains, kind="stable")[: np.count_nonzero(gains)]:
            if sizes[best_partitions[node]] < max_size:
                sizes[[assignments[node], best_partitions[node]]] += -1, 1
                assignments[node] = best_partitions[node]
    return assignments


def _spectral_order(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Order nodes so that adjacent ones are close, by smoothing random values over the edges."""
    degrees = np.bincount(sources, minlength=num_nodes) + 1
    values = rng.standard_normal(num_nodes)
    for _ in range(_SMOOTHING_PASSES):
        values = (values + np.bincount(sources, values[targets], num_nodes)) / degrees
        values -= values.mean()
    return np.argsort(values, kind="stable")


def _train_classifier(
    unit_vectors: np.ndarray,
    labels: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> Router:
    """Train with AdamW, minimising cross-entropy against each point's label distribution."""
    shapes = (unit_vectors.shape[1] + 1, _HIDDEN_UNITS), (
        _HIDDEN_UNITS + 1,
        num_partitions,
    )
    layers = [rng.standard_normal(shape) / math.sqrt(shape[0]) for shape in shapes]
    first_moments, second_moments = (
        [np.zeros(shape) for shape in shapes] for _ in range(2)
    )
    router = Router(*layers)
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(unit_vectors), size=_BATCH_SIZE)
        inputs, features, logits = router.activations(unit_vectors[batch_indices])
        logit_grads = np.exp(logits - logits.max(axis=1, keepdims=True))
        logit_grads /= logit_grads.sum(axis=1, keepdims=True)
        np.subtract.at(
            logit_grads,
            (np.arange(_BATCH_SIZE)[:, None], labels[batch_indices]),
            1 / labels.shape[1],
        )
        hidden_grads = (logit_grads @ router.output.T * (features > 0))[:, :-1]
        gradients = inputs.T @ hidden_grads, features.T @ logit_grads
        learning_rate = (
            0.01
            * (1 - step / _TRAINING_STEPS)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, first_moment, second_moment in zip(
            layers, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            layer -= learning_rate * (
                first_moment / (np.sqrt(second_moment) + 1e-8) + _WEIGHT_DECAY * layer
            )
    return router
