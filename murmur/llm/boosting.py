"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete trees, node k above nodes 2k+1 and 2k+2; rows go right where the feature exceeds the limit."""

    feature: np.ndarray  # (trees, inner nodes)
    limit: np.ndarray
    value: np.ndarray  # (trees, leaves)
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the second class."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - len(feature)] if len(node) else 0
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, *, trees: int = 50, depth: int = 4, rate: float = 0.2, bins: int = 32, least: float = 2.0) -> Trees:
    """Newton boosting on the logistic loss over binned features."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, inner = np.full(len(y), start), 2 ** depth - 1
    features, limits, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    columns = np.arange(x.shape[1])
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = (((node - first)[:, None] * x.shape[1] + columns) * bins + binned).ravel()
            size = count * x.shape[1] * bins
            g, h = (np.bincount(cell, np.repeat(v, x.shape[1]), size).reshape(count, -1, bins).cumsum(axis=2) for v in (slope, curve))
            right_g, right_h = g[..., -1:] - g, h[..., -1:] - h
            gain = g ** 2 / (h + 1) + right_g ** 2 / (right_h + 1) - g[..., -1:] ** 2 / (h[..., -1:] + 1)
            gain[(h < least) | (right_h < least)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k, spot in enumerate(best):
                column, cut = divmod(int(spot), bins)
                if gain[k, column, cut] > 1e-6 and cut < len(edges[column]):
                    features[tree, first + k], limits[tree, first + k] = column, edges[column][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), features[tree, node]] > limits[tree, node])
        leaf = node - inner
        values[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        score += values[tree][leaf]
    return Trees(features, limits, values, start)
