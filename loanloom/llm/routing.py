"""Learned space partitions for nearest-neighbour search (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict which partitions hold a point's neighbours, which extends the
partitioning to unseen vectors.
"""

from dataclasses import dataclass

import numpy as np

_HIDDEN_UNITS = 128
_EPOCHS = 30
_BATCH_ROWS = 256
_LEARNING_RATE = 0.3
_MOMENTUM = 0.9
_SMOOTHING_STEPS, _SWAPPING_STEPS = 30, 20


@dataclass(frozen=True)
class Router:
    """A multilayer perceptron with one hidden layer that scores every partition for a vector."""

    centre: np.ndarray
    scale: float
    layers: tuple[np.ndarray, ...]

    @property
    def partitions(self) -> int:
        return len(self.layers[-1])

    @classmethod
    def fit(
        cls, points: np.ndarray, neighbours: np.ndarray, num_partitions: int, seed: int
    ) -> "Router":
        """Train a router. ``neighbours`` has one row per point with the indices of its nearest neighbours."""
        rng = np.random.default_rng(seed)
        partition_ids = partition_graph(neighbours, num_partitions, rng)
        neighbourhood_partitions = np.column_stack(
            [partition_ids, partition_ids[neighbours]]
        )
        targets = np.zeros((len(points), num_partitions))
        np.add.at(
            targets,
            (np.arange(len(points))[:, None], neighbourhood_partitions),
            1 / neighbourhood_partitions.shape[1],
        )

        centre = np.median(points, axis=0)
        dimensions = points.shape[1]
        deviations = np.abs(points - centre).mean(axis=1)
        layers = (
            rng.normal(0, dimensions**-0.5, (dimensions, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros((_HIDDEN_UNITS, num_partitions)),
            np.zeros(num_partitions),
        )
        router = cls(
            centre,
            float(np.median(deviations[deviations > 0])) if deviations.any() else 1.0,
            layers,
        )
        velocities = [np.zeros_like(layer) for layer in layers]
        for _ in range(_EPOCHS):
            for batch in np.array_split(
                rng.permutation(len(points)), -(-len(points) // _BATCH_ROWS)
            ):
                gradients = router._gradients(points[batch], targets[batch])
                clip_divisor = max(
                    1.0,
                    np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)),
                )
                for layer, velocity, gradient in zip(layers, velocities, gradients):
                    velocity[:] = (
                        _MOMENTUM * velocity - _LEARNING_RATE * gradient / clip_divisor
                    )
                    layer += velocity
        return router

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, sorted by descending probability."""
        return np.argsort(-self._forward(vectors)[-1], axis=1, kind="stable")

    def _forward(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        inputs = (vectors - self.centre) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _gradients(self, vectors: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy between ``targets`` and the predicted probabilities."""
        inputs, hidden, logits = self._forward(vectors)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        output_error = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / len(vectors)
        hidden_error = output_error @ self.layers[2].T * (hidden > 0)
        return [
            inputs.T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ output_error,
            output_error.sum(axis=0),
        ]


def partition_graph(
    neighbours: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each point to a partition by recursive bisection. Partition sizes differ by at most one."""
    num_points = len(neighbours)
    edges = np.stack(
        [np.repeat(np.arange(num_points), neighbours.shape[1]), neighbours.ravel()]
    )
    partition_ids = np.zeros(num_points, np.int64)
    stack = [
        (np.arange(num_points), np.hstack([edges, edges[::-1]]), 0, num_partitions)
    ]
    while stack:
        points, edges, start, end = stack.pop()
        if end - start == 1:
            partition_ids[points] = start
            continue
        middle = (start + end) // 2
        is_left = _bisect_graph(
            edges,
            len(points),
            num_points * middle // num_partitions
            - num_points * start // num_partitions,
            rng,
        )
        for mask, bounds in ((is_left, (start, middle)), (~is_left, (middle, end))):
            stack.append(
                (
                    points[mask],
                    (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]],
                    *bounds,
                )
            )
    return partition_ids


def _bisect_graph(
    edges: np.ndarray, num_points: int, left_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Smooth random values along the edges, split them at a quantile, and refine the cut with greedy swaps."""
    sources, targets = edges
    degrees = np.bincount(sources, minlength=num_points)
    values = rng.standard_normal(num_points)
    for _ in range(_SMOOTHING_STEPS):
        values = (values + np.bincount(sources, values[targets], num_points)) / (
            degrees + 1
        )
        values -= values.mean()
    is_left = np.zeros(num_points, bool)
    is_left[np.argsort(values, kind="stable")[:left_size]] = True

    for _ in range(_SWAPPING_STEPS):
        gains = (
            2 * np.bincount(sources, is_left[sources] != is_left[targets], num_points)
            - degrees
        )
        # Moving neighbours together cancels their gains, so only a random subset may move in each step.
        candidates = np.flatnonzero(rng.random(num_points) < 0.5)
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        for left, right in zip(
            candidates[is_left[candidates]], candidates[~is_left[candidates]]
        ):
            if gains[left] + gains[right] <= 0:
                break
            is_left[left], is_left[right] = False, True
    return is_left
