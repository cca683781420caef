"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np

from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)


def average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` samples."""
    if n_samples <= 2:
        return max(n_samples - 1, 0)
    return (
        2 * (math.log(n_samples - 1) + np.euler_gamma) - 2 * (n_samples - 1) / n_samples
    )


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row. The root is 1, and node ``i`` has children ``2i`` and ``2i + 1``.

    ``cuts`` holds the split thresholds. A node with no split has an infinite threshold, which sends all samples left.
    ``paths`` holds the path length of each last-level node, normalized by the average path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        weights: np.ndarray,
        n_trees: int,
        max_samples: int,
        seed: int,
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample, choosing features in proportion to their positive weights."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(samples))
        height = max(sample_size - 1, 1).bit_length()
        features = np.zeros((n_trees, 1 << height), np.int64)
        thresholds = np.full((n_trees, 1 << height), np.inf)
        path_lengths = np.zeros((n_trees, 1 << height))
        for tree in range(n_trees):
            stack = [(1, 0, samples[rng.permutation(len(samples))[:sample_size]])]
            while stack:
                node, depth, node_samples = stack.pop()
                mins = node_samples.min(axis=0, initial=np.inf)
                maxs = node_samples.max(axis=0, initial=-np.inf)
                splittable = np.flatnonzero(mins < maxs)
                if depth == height or not len(splittable):
                    path_lengths[tree, (node << height - depth) - (1 << height)] = (
                        depth + average_path_length(len(node_samples))
                    )
                    continue
                feature = features[tree, node] = rng.choice(
                    splittable, p=weights[splittable] / weights[splittable].sum()
                )
                thresholds[tree, node] = rng.uniform(mins[feature], maxs[feature])
                right_mask = node_samples[:, feature] > thresholds[tree, node]
                stack += (2 * node, depth + 1, node_samples[~right_mask]), (
                    2 * node + 1,
                    depth + 1,
                    node_samples[right_mask],
                )
        return cls(
            features,
            thresholds,
            path_lengths / max(average_path_length(sample_size), 1),
        )

    @classmethod
    def from_lists(cls, features: list, cuts: list, paths: list) -> "IsolationForest":
        """Rebuild a forest from the output of ``to_lists``."""
        thresholds = np.array(cuts, float)
        return cls(
            np.array(features),
            np.where(np.isnan(thresholds), np.inf, thresholds),
            np.array(paths),
        )

    def to_lists(self) -> dict[str, list]:
        """Convert the forest to JSON-serializable lists. Nodes with no split get a threshold of None."""
        thresholds = np.where(np.isinf(self.cuts), None, self.cuts)
        return {
            "features": self.features.tolist(),
            "cuts": thresholds.tolist(),
            "paths": self.paths.tolist(),
        }

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores in (0, 1]: about 0.5 or less for inliers, and near 1 for outliers."""
        n_trees, n_leaves = self.paths.shape
        rows, trees = np.ogrid[: len(samples), :n_trees]
        nodes = np.ones((len(samples), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                samples[rows, self.features[trees, nodes]] > self.cuts[trees, nodes]
            )
        return 0.5 ** self.paths[trees, nodes - n_leaves].mean(axis=1)
