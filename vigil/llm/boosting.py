"""Histogram gradient-boosted trees in numpy, stored as flat arrays.

Features are cut into at most 64 bins at their quantiles. Trees are complete
binary trees of fixed depth: node ``i`` has children ``2i + 1`` and ``2i + 2``,
so a whole batch walks one level per vectorised step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``cut`` per inner node, ``leaf`` values, one row per tree."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def train(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.15,
          ridge: float = 1.0, least: float = 2.0) -> Trees:
    """Fit trees to 0/1 labels ``y`` by the logistic loss.

    Without rows of both classes the result is the constant smoothed share.
    """
    inner = 2**depth - 1
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
    n_features = x.shape[1]
    slot = binned + BINS * np.arange(n_features)
    margin = np.full(len(y), start)
    features, thresholds, leaves = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        feature, cut = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = ((node - first)[:, None] * (n_features * BINS) + slot).ravel()
            size = width * n_features * BINS
            shape = (width, n_features, BINS)
            g = np.bincount(place, np.repeat(slope, n_features), size).reshape(shape).cumsum(axis=2)
            h = np.bincount(place, np.repeat(curve, n_features), size).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(h < least) | (all_h - h < least)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k, b in enumerate(best):
                f, at = divmod(int(b), BINS)
                if gain[k, f, at] > 1e-6 and at < len(cuts[f]):
                    feature[first + k], cut[first + k] = f, cuts[f][at]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > cut[node])
        leaf = rate * np.bincount(node - inner, slope, inner + 1) / (np.bincount(node - inner, curve, inner + 1) + ridge)
        margin += leaf[node - inner]
        features.append(feature)
        thresholds.append(cut)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), start)
