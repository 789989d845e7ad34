"""Learned space partitions for nearest-neighbour search (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict, from a normalised vector, which partitions contain its
neighbours. This extends the partitioning to all vectors and ranks the partitions for a query.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np

from riskpanel.llm.adam import Adam, Weights, normal, softmax
from riskpanel.llm.arrays import positions_in_runs

GRAPH_NEIGHBOURS = 10
MAX_IMBALANCE = 0.1

_MATMUL_BATCH_ROWS = 256
_DIFFUSION_STEPS = 40
_REFINEMENT_ROUNDS = 20
_HIDDEN_SIZE = 128
_TRAINING_STEPS = 1_000
_LEARNING_RATE = 0.01


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit L2 norm."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the nearest-neighbour indices of each distinct unit vector, including its own."""
    k = min(GRAPH_NEIGHBOURS + 1, len(points))
    knn_graph = np.empty((len(points), k), np.intp)
    for start in range(0, len(points), _MATMUL_BATCH_ROWS):
        rows = slice(start, start + _MATMUL_BATCH_ROWS)
        knn_graph[rows] = np.argpartition(points[rows] @ points.T, -k)[:, -k:]
    return knn_graph


def partition_graph(
    knn_graph: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph into ``2 ** levels`` partitions by spectral bisection and local refinement."""
    num_nodes = len(knn_graph)
    node_ids = np.repeat(np.arange(num_nodes), knn_graph.shape[1])
    source = np.r_[node_ids, knn_graph.ravel()]
    target = np.r_[knn_graph.ravel(), node_ids]
    source, target = source[source != target], target[source != target]
    labels = np.zeros(num_nodes, np.intp)
    for _ in range(levels):
        is_internal = labels[source] == labels[target]
        labels = 2 * labels + _spectral_bisect(
            labels, source[is_internal], target[is_internal], rng
        )
    for _ in range(_REFINEMENT_ROUNDS):
        _refine_partitions(labels, 2**levels, source, target, rng)
    return labels


def _spectral_bisect(
    labels: np.ndarray, source: np.ndarray, target: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Bisect each partition by diffusing a random signal, which decays slowest across a sparse cut."""
    num_nodes = len(labels)
    sizes = np.bincount(labels)
    degree = np.bincount(source, minlength=num_nodes) + 1
    signal = rng.standard_normal(num_nodes)
    for _ in range(_DIFFUSION_STEPS):
        signal = (signal + np.bincount(source, signal[target], num_nodes)) / degree
        signal -= (np.bincount(labels, signal) / sizes)[labels]
    order = np.lexsort((signal, labels))
    in_upper_half = np.empty(num_nodes, bool)
    in_upper_half[order] = 2 * positions_in_runs(labels[order]) >= sizes[labels[order]]
    return in_upper_half


def _refine_partitions(
    labels: np.ndarray,
    num_parts: int,
    source: np.ndarray,
    target: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Greedily move nodes to the partition with most of their neighbours, within balance limits."""
    num_nodes = len(labels)
    sizes = np.bincount(labels, minlength=num_parts)
    edge_counts = np.bincount(
        source * num_parts + labels[target], minlength=num_nodes * num_parts
    ).reshape(num_nodes, -1)
    best_labels = edge_counts.argmax(axis=1)
    gain = edge_counts.max(axis=1) - edge_counts[np.arange(num_nodes), labels]
    # Consider only a random half of the nodes, so neighbours do not keep swapping partitions.
    candidates = np.flatnonzero((gain > 0) & (rng.random(num_nodes) < 0.5))
    max_inflow = math.ceil((1 + MAX_IMBALANCE) * num_nodes / num_parts) - sizes
    max_outflow = sizes - math.ceil((1 - MAX_IMBALANCE) * num_nodes / num_parts)
    for partition, limit in ((best_labels, max_inflow), (labels, max_outflow)):
        candidates = candidates[np.lexsort((-gain[candidates], partition[candidates]))]
        candidates = candidates[
            positions_in_runs(partition[candidates]) < limit[partition[candidates]]
        ]
    labels[candidates] = best_labels[candidates]


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that scores each partition for a vector."""

    weights: Weights

    @classmethod
    def learn(
        cls, sample: np.ndarray, max_parts: int, rng: np.random.Generator
    ) -> Router:
        """Partition the sample and train a router on the result.

        The partition count is a power of two, capped at ``max_parts`` and at one partition per
        ``GRAPH_NEIGHBOURS`` distinct points.
        """
        points = np.unique(l2_normalise(sample), axis=0)
        levels = (
            max(min(max_parts, len(points) // GRAPH_NEIGHBOURS), 1).bit_length() - 1
        )
        knn_graph = build_knn_graph(points)
        neighbour_labels = partition_graph(knn_graph, levels, rng)[knn_graph]
        one_hot = np.eye(2**levels, dtype=np.float32)
        weights = {
            "hidden": normal(rng, 1.0, points.shape[1], _HIDDEN_SIZE),
            "hidden_bias": np.zeros(_HIDDEN_SIZE, np.float32),
            "output": np.zeros((_HIDDEN_SIZE, 2**levels), np.float32),
            "output_bias": np.zeros(2**levels, np.float32),
        }
        router = cls(weights)
        optimiser = Adam(weights, decay=0.3)
        for learning_rate in np.linspace(
            _LEARNING_RATE, 0, _TRAINING_STEPS, False
        ).tolist():
            batch = rng.integers(len(points), size=_MATMUL_BATCH_ROWS)
            hidden, logits = router._layers(points[batch])
            d_logits = softmax(logits, 1) - one_hot[neighbour_labels[batch]].mean(
                axis=1
            )
            d_hidden = d_logits @ weights["output"].T * (hidden > 0)
            gradients = {
                "hidden": points[batch].T @ d_hidden,
                "hidden_bias": d_hidden.sum(axis=0),
                "output": hidden.T @ d_logits,
                "output_bias": d_logits.sum(axis=0),
            }
            optimiser.step(gradients, learning_rate)
        return router

    @classmethod
    def from_bytes(cls, data: bytes) -> Router:
        """Deserialise a router from the output of ``to_bytes``."""
        return cls(dict(np.load(io.BytesIO(data))))

    def to_bytes(self) -> bytes:
        """Serialise the weights for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **self.weights)
        return buffer.getvalue()

    @property
    def parts(self) -> int:
        """The number of partitions."""
        return len(self.weights["output_bias"])

    @property
    def dimensions(self) -> int:
        """The dimension of the input vectors."""
        return len(self.weights["hidden"])

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, ordered by descending probability."""
        return np.argsort(
            -self._layers(l2_normalise(vectors))[1], kind="stable"
        ).astype(np.int32)

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return, for each vector, the log probability of a neighbour falling in each partition."""
        logits = self._layers(l2_normalise(vectors))[1].astype(np.float64)
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _layers(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            points @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]
