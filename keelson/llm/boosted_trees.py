"""Gradient-boosted trees on histograms, held as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: inner nodes row by row, then leaves.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``; a row goes right when its
    feature lies above the node's threshold.  A node that isn't split has an
    infinite threshold, so its rows go left.
    """

    start: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x 2**depth

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``values``."""
        total = np.full(len(values), self.start)
        rows, inner = np.arange(len(values)), self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(values), dtype=np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, smooth: float = 5.0) -> BoostedTrees:
    """Fit on rows held in memory; ties between splits go to the first feature and lowest cut.

    With no rows, or one label only, the model returns that label's smoothed share.
    """
    labels = np.asarray(labels, dtype=np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    model = BoostedTrees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if len(labels) == 0 or labels.min() == labels.max():
        return model
    many = values.shape[1]
    cuts = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(many)]
    binned = np.column_stack([np.searchsorted(c, values[:, f], side="left") for f, c in enumerate(cuts)])
    flat = binned + np.arange(many) * bins
    total = np.full(len(labels), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            keys = ((node - first)[:, None] * (many * bins) + flat).ravel()
            shape = (width, many, bins)
            g = np.bincount(keys, np.repeat(slope, many), width * many * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(keys, np.repeat(weight, many), width * many * bins).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            best = gain.reshape(width, -1).argmax(axis=1)
            for n, cell in enumerate(best):
                feature, cut = divmod(int(cell), bins)
                if gain[n, feature, cut] > 1e-6 and cut < len(cuts[feature]):
                    model.features[t, first + n] = feature
                    model.thresholds[t, first + n] = cuts[feature][cut]
            feature, threshold = model.features[t][node], model.thresholds[t][node]
            node = 2 * node + 1 + (values[np.arange(len(node)), feature] > threshold)
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        model.leaves[t] = rate * g / (h + smooth)
        total += model.leaves[t][leaf]
    return model
