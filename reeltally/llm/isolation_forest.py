"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal points."""

from typing import NamedTuple

import numpy as np

_POINT_BATCH_SIZE = 512


class IsolationForest(NamedTuple):
    """Complete binary trees, one per row. Node 1 is the root, and the children of node ``n`` are ``2n`` and ``2n + 1``.

    A path ends at a leaf, or earlier if the point is outside a node's ``[low, high]``: the range of its training
    values, extended by that range's width on each side. This also isolates points far outside the training data.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rest: np.ndarray
    """Adjustment added to the depth of a path ending at this node: at a leaf, the expected path length for its size."""
    sample_size: int

    @classmethod
    def fit(
        cls, points: np.ndarray, num_trees: int, sample_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent subsample of ``sample_size`` points. ``points`` must not be empty."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        shape = (num_trees, 2 << (sample_size - 1).bit_length())
        # Initialize every node as a leaf, whose empty bounds end any path that reaches it.
        bounds = np.full(shape, np.inf), np.full(shape, -np.inf)
        forest = cls(
            np.zeros(shape, np.int64),
            np.zeros(shape),
            *bounds,
            np.zeros(shape),
            sample_size
        )
        for tree in range(num_trees):
            forest._grow(tree, 1, rng.choice(points, sample_size, replace=False), rng)
        return forest

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        splittable_features = (
            np.flatnonzero(np.ptp(points, axis=0)) if len(points) > 1 else []
        )
        if not len(splittable_features) or 2 * node >= self.split.shape[1]:
            self.rest[tree, node] = _average_path_length(len(points))
            return
        feature = rng.choice(splittable_features)
        values = points[:, feature]
        min_val, max_val = values.min(), values.max()
        threshold = rng.uniform(min_val, max_val)
        self.feature[tree, node], self.split[tree, node] = feature, threshold
        self.low[tree, node], self.high[tree, node] = min_val - (
            max_val - min_val
        ), max_val + (max_val - min_val)
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in (0, 1]: about 0.5 or less for inliers, and near 1 for quickly isolated outliers."""
        lengths = [
            self._path_lengths(batch)
            for batch in np.array_split(points, len(points) // _POINT_BATCH_SIZE + 1)
        ]
        return 2 ** (
            -np.concatenate(lengths) / max(_average_path_length(self.sample_size), 1)
        )

    def _path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's mean path length. Traversal is vectorized over all points and trees."""
        num_trees, num_nodes = self.split.shape
        feature, threshold, low, high, adjustment = (
            table.ravel() for table in self[:5]
        )
        point_idx = np.repeat(np.arange(len(points)), num_trees)
        tree_offset = np.tile(np.arange(num_trees) * num_nodes, len(points))
        node = np.ones(len(point_idx), np.int64)
        lengths = np.zeros(len(points))
        depth = 0
        while len(point_idx):
            flat_idx = tree_offset + node
            value = points[point_idx, feature[flat_idx]]
            active = (low[flat_idx] <= value) & (value <= high[flat_idx])
            lengths += np.bincount(
                point_idx[~active], depth + adjustment[flat_idx[~active]], len(points)
            )
            point_idx = point_idx[active]
            tree_offset = tree_offset[active]
            node = (2 * node + (value > threshold[flat_idx]))[active]
            depth += 1
        return lengths / num_trees


def _average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    return sum(2 / count for count in range(2, num_points + 1))
