"""Learn a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's nearest-neighbour graph is split into balanced partitions with few edges between them. A small neural
network is then trained to predict a point's partition, which extends the partitioning to the whole space. One sample
supports at most a few hundred partitions; beyond that, each one is subdivided by its own router.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from packetloom.llm.batches import sizes_to_offsets
from packetloom.llm.ftrl import log_softmax

_POINTS_PER_BATCH = 512
# Standardised coordinates are clipped to this, so that outliers cannot overflow single precision.
_MAX_MAGNITUDE = 1e4


def neighbour_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours, excluding the point itself."""
    half_sq_norms = (points**2).sum(axis=1) / 2
    neighbours = []
    for start in range(0, len(points), _POINTS_PER_BATCH):
        distance_scores = (
            half_sq_norms - points[start : start + _POINTS_PER_BATCH] @ points.T
        )
        np.fill_diagonal(distance_scores[:, start:], np.inf)
        neighbours.append(
            np.argpartition(distance_scores, degree - 1, axis=1)[:, :degree].copy()
        )
    return np.concatenate(neighbours)


def _bisect(points: np.ndarray, num_parts: int) -> np.ndarray:
    """Assign points to equal-sized partitions by recursive bisection on the first principal component."""
    labels = np.zeros(len(points), np.int64)
    if num_parts > 1:
        centred = points - points.mean(axis=0)
        direction = centred[np.argmax((centred**2).sum(axis=1))]
        for _ in range(10):
            direction = centred.T @ (centred @ direction)
            direction /= np.abs(direction).max() or 1
        order = np.argsort(centred @ direction, kind="stable")
        low, high = np.split(order, [len(order) * (num_parts // 2) // num_parts])
        labels[low] = _bisect(points[low], num_parts // 2)
        labels[high] = num_parts // 2 + _bisect(
            points[high], num_parts - num_parts // 2
        )
    return labels


def _within_quota(groups: np.ndarray, quotas: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first ``quotas[group]`` items of each group."""
    order = np.argsort(groups, kind="stable")
    rank_in_group = np.empty(len(groups), np.int64)
    rank_in_group[order] = (
        np.arange(len(groups)) - sizes_to_offsets(np.bincount(groups))[groups[order]]
    )
    return rank_in_group < quotas[groups]


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, num_parts: int, slack: float = 0.15
) -> np.ndarray:
    """Assign each point to a partition by label propagation, keeping all sizes within ``slack`` of the mean."""
    labels = _bisect(points, num_parts)
    num_points = len(points)
    rng = np.random.default_rng(0)
    endpoints = np.repeat(np.arange(num_points), graph.shape[1]), graph.ravel()
    nodes = np.concatenate(endpoints)
    neighbours = np.concatenate(endpoints[::-1])
    min_size = np.floor((1 - slack) * num_points / num_parts)
    max_size = np.ceil((1 + slack) * num_points / num_parts)
    for _ in range(30):
        votes = np.bincount(
            nodes * num_parts + labels[neighbours], minlength=num_points * num_parts
        ).reshape(num_points, num_parts)
        best_labels = votes.argmax(axis=1)
        sizes = np.bincount(labels, minlength=num_parts)
        gain = votes.max(axis=1) - votes[np.arange(num_points), labels]
        # Only a random half may move per iteration; otherwise neighbours would swap partitions indefinitely.
        candidates = np.flatnonzero((gain > 0) & (rng.random(num_points) < 0.5))
        candidates = candidates[np.argsort(-gain[candidates], kind="stable")]
        candidates = candidates[
            _within_quota(best_labels[candidates], max_size - sizes)
        ]
        candidates = candidates[_within_quota(labels[candidates], sizes - min_size)]
        labels[candidates] = best_labels[candidates]
    return labels


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that ranks partitions by how likely they are to contain a point's neighbours."""

    centre: np.ndarray
    scale: float
    layers: list[np.ndarray]

    @classmethod
    def learn(
        cls,
        sample: np.ndarray,
        num_parts: int,
        degree: int = 10,
        hidden_size: int = 128,
        steps: int = 800,
    ) -> Router:
        centre = np.median(sample, axis=0)
        rng = np.random.default_rng(0)
        scale = float(np.median(np.abs(sample - centre).mean(axis=1))) or 1.0
        shapes = [
            (sample.shape[1], hidden_size),
            (hidden_size,),
            (hidden_size, num_parts),
            (num_parts,),
        ]
        router = cls(
            centre,
            scale,
            [
                rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
                for shape in shapes
            ],
        )
        if num_parts > 1:
            points = router._standardise(sample)
            graph = neighbour_graph(points, min(degree, len(points) - 1))
            labels = balanced_partition(points, graph, num_parts)
            router._fit(points, np.column_stack([labels, labels[graph]]), steps, rng)
        return router

    @property
    def parts(self) -> int:
        return len(self.layers[-1])

    @property
    def width(self) -> int:
        return len(self.centre)

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return log-probabilities: the log of the expected fraction of each vector's neighbours in each partition."""
        return log_softmax(self._forward(self._standardise(vectors))[1])

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to its most probable partition."""
        return self.log_chances(vectors).argmax(axis=1)

    def _standardise(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip(
            (vectors - self.centre) / self.scale, -_MAX_MAGNITUDE, _MAX_MAGNITUDE
        ).astype(np.float32)

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        activations = np.maximum(points @ hidden_weights + hidden_bias, 0)
        return activations, activations @ output_weights + output_bias

    def _fit(
        self,
        points: np.ndarray,
        target_labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train by SGD with momentum. A point's target is the partition distribution over it and its neighbours."""
        velocities = [np.zeros_like(layer) for layer in self.layers]
        for step in range(steps):
            batch = rng.integers(len(points), size=_POINTS_PER_BATCH)
            activations, logits = self._forward(points[batch])
            error = np.exp(log_softmax(logits))
            np.subtract.at(
                error,
                (np.arange(len(batch))[:, None], target_labels[batch]),
                1 / target_labels.shape[1],
            )
            hidden_error = error @ self.layers[2].T * (activations > 0)
            gradients = (
                points[batch].T @ hidden_error,
                hidden_error.sum(axis=0),
                activations.T @ error,
                error.sum(axis=0),
            )
            for layer, velocity, gradient in zip(self.layers, velocities, gradients):
                velocity *= 0.9
                velocity += gradient / max(np.linalg.norm(gradient), len(batch))
                layer -= 0.2 * (1 - step / steps) * velocity


@dataclass(frozen=True)
class RouterTree:
    """A top-level router over regions, each with a child router. Partitions are numbered consecutively by region."""

    top: Router
    below: list[Router]

    @property
    def parts(self) -> int:
        return sum(router.parts for router in self.below)

    @property
    def width(self) -> int:
        return self.top.width

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``log P(region) + log P(partition | region)`` for each vector and partition."""
        regions = zip(self.top.log_chances(vectors).T, self.below)
        return np.hstack(
            [
                log_prob[:, None] + router.log_chances(vectors)
                for log_prob, router in regions
            ]
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition of its most probable region.

        This evaluates only two routers per vector, regardless of the number of regions.
        """
        regions = self.top.homes(vectors)
        partition_ids = np.zeros(len(vectors), np.int64)
        region_offsets = sizes_to_offsets([router.parts for router in self.below])
        for region in np.unique(regions):
            in_region = regions == region
            partition_ids[in_region] = region_offsets[region] + self.below[
                region
            ].homes(vectors[in_region])
        return partition_ids
