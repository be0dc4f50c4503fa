"""Small gradient-boosted trees for a few dozen numeric features (numpy only)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth: feature and threshold of each inner node, value of each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows, inner = np.arange(len(x)), self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node.min(initial=inner) < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, smoothing: float = 1.0) -> Trees:
    """Fit to labels 0 and 1 by Newton steps on the logistic loss."""
    mean = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    start = float(np.log(mean / (1 - mean)))
    inner = 2**depth - 1
    features, thresholds, leaves = [], [], []
    margin = np.full(len(y), start)
    cuts = [np.unique(np.quantile(column, np.linspace(0.02, 0.98, 33), method="lower")) for column in x.T]
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for n in range(inner):
            rows = np.flatnonzero(node == n)
            g, h = gradient[rows], weight[rows]
            best = 1e-6 + (g.sum() ** 2) / (h.sum() + smoothing)
            for f, values in enumerate(cuts):
                for cut in values:
                    right = x[rows, f] > cut
                    a, b = g[right].sum(), h[right].sum()
                    gain = a**2 / (b + smoothing) + (g.sum() - a) ** 2 / (h.sum() - b + smoothing)
                    if gain > best:
                        best, feature[n], threshold[n] = gain, f, cut
            node[rows] = 2 * n + 1 + (x[rows, feature[n]] > threshold[n])
        leaf = np.bincount(node - inner, gradient, inner + 1) / (np.bincount(node - inner, weight, inner + 1) + smoothing) * rate
        margin += leaf[node - inner]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), start)


def threshold_for(probability: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the held-out candidates are positive."""
    order = np.argsort(-probability, kind="stable")
    share = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    good = np.flatnonzero(share >= precision)
    return float(probability[order[good[-1]]]) if len(good) else 1.1
