"""Learn a partitioning of a vector space from a sample, following Dong, Indyk, Razenshteyn and Wagner (2020).

The sample's k-NN graph is split into balanced partitions, and a classifier generalises them to the whole space.
The sample size limits the number of partitions, so each resulting region can be subdivided using its own sample.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from glyphmill.llm.numerics import softmax

GRAPH_DEGREE = 10
GRAPH_BLOCK = 256
SPECTRAL_STEPS = 60
TRAINING_STEPS = 400
TRAINING_BATCH = 512
TRAINING_RATE = 2.0
MOMENTUM = 0.9


class Classifier(NamedTuple):
    """A linear softmax classifier that maps vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, dimensions: int, n_partitions: int) -> Classifier:
        return cls(np.zeros((dimensions, n_partitions)), np.zeros(n_partitions))

    def logits(
        self, vectors: np.ndarray, partitions: slice = slice(None)
    ) -> np.ndarray:
        return vectors @ self.weights[:, partitions] + self.bias[partitions]


class Router(NamedTuple):
    """A two-level router: ``regions`` selects a region, and ``partitions`` concatenates the per-region classifiers."""

    regions: Classifier
    partitions: Classifier

    @classmethod
    def flat(cls, regions: Classifier) -> Router:
        """Build a router with one partition per region."""
        return cls(regions, Classifier.untrained(*regions.weights.shape))

    @property
    def dimensions(self) -> int:
        return len(self.regions.weights)

    @property
    def n_partitions(self) -> int:
        return len(self.partitions.bias)

    @property
    def branches(self) -> int:
        return self.n_partitions // len(self.regions.bias)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition within its most probable region."""
        region_starts = self.regions.logits(vectors).argmax(axis=1) * self.branches
        labels = region_starts.copy()
        for start in np.unique(region_starts):
            rows = np.flatnonzero(region_starts == start)
            labels[rows] += self.partitions.logits(
                vectors[rows], slice(start, start + self.branches)
            ).argmax(axis=1)
        return labels

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending joint probability across both levels."""
        conditional = self.partitions.logits(vectors).reshape(
            len(vectors), len(self.regions.bias), self.branches
        )
        conditional -= np.logaddexp.reduce(conditional, axis=2, keepdims=True)
        joint = self.regions.logits(vectors)[:, :, None] + conditional
        return np.argsort(
            -joint.reshape(len(vectors), self.n_partitions), axis=1, kind="stable"
        )


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours, including the vector itself or a duplicate of it."""
    degree = min(GRAPH_DEGREE + 1, len(vectors))
    squared_norms = (vectors**2).sum(axis=1)
    graph = np.empty((len(vectors), degree), np.int64)
    for start in range(0, len(vectors), GRAPH_BLOCK):
        distances = squared_norms - 2 * vectors[start : start + GRAPH_BLOCK] @ vectors.T
        graph[start : start + GRAPH_BLOCK] = np.argpartition(
            distances, degree - 1, axis=1
        )[:, :degree]
    return graph


def partition_graph(
    graph: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph into ``2 ** levels`` partitions by recursive spectral bisection. Sizes differ by at most one.

    Power iteration smooths random values over each partition's edges to approximate its Fiedler vector. Splitting
    that vector at the median cuts few edges.
    """
    n_nodes = len(graph)
    sources = np.repeat(np.arange(n_nodes), graph.shape[1])
    sources, targets = np.append(sources, graph), np.append(graph, sources)
    labels = np.zeros(n_nodes, np.int64)
    for _ in range(levels):
        is_internal_edge = labels[sources] == labels[targets]
        sources = sources[is_internal_edge]
        targets = targets[is_internal_edge]
        degrees = np.bincount(sources, minlength=n_nodes)
        sizes = np.bincount(labels)
        values = rng.standard_normal(n_nodes)
        for _ in range(SPECTRAL_STEPS):
            values = (values + np.bincount(sources, values[targets], n_nodes)) / (
                1 + degrees
            )
            values -= np.bincount(labels, values)[labels] / sizes[labels]
            values /= np.sqrt(np.bincount(labels, values**2)[labels]) + 1e-300
        ranks = np.empty(n_nodes, np.int64)
        ranks[np.lexsort([values, labels])] = np.arange(n_nodes)
        labels = 2 * labels + (ranks >= (np.cumsum(sizes) - sizes // 2)[labels])
    return labels


def fit_classifier(sample: np.ndarray, levels: int, seed: int) -> Classifier:
    """Train a partition classifier on soft labels.

    Each vector's target is the distribution of its neighbours' partitions, since a search must probe those partitions.
    """
    n_partitions = 1 << levels
    rng = np.random.default_rng(seed)
    if not levels:
        return Classifier.untrained(sample.shape[1], 1)
    centre = np.median(sample, axis=0)
    radii = np.linalg.norm(sample - centre, axis=1)
    scale = np.median(radii[radii > 0]) if radii.any() else 1.0
    graph = build_knn_graph(sample - centre)
    neighbour_labels = partition_graph(graph, levels, rng)[graph]
    # Clip the norms of outliers so that they do not dominate the gradient.
    clipped = (sample - centre) / np.maximum(scale, radii / 4)[:, None]
    inputs = np.column_stack([clipped, np.ones(len(sample))]).astype(np.float32)

    weights = np.zeros((inputs.shape[1], n_partitions), np.float32)
    velocity = np.zeros_like(weights)
    for batch in rng.integers(len(sample), size=(TRAINING_STEPS, TRAINING_BATCH)):
        errors = softmax(inputs[batch] @ weights)
        np.subtract.at(
            errors,
            (np.arange(len(batch))[:, None], neighbour_labels[batch]),
            1 / graph.shape[1],
        )
        velocity = MOMENTUM * velocity + inputs[batch].T @ errors / len(batch)
        weights -= TRAINING_RATE * velocity
    unscaled_weights = weights[:-1].astype(np.float64) / scale
    return Classifier(unscaled_weights, weights[-1] - centre @ unscaled_weights)
