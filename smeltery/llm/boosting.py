"""Gradient-boosted trees on histograms, kept as flat arrays.

Every tree is a full binary tree of the same depth, so that a tree is two
arrays over its inner nodes and one over its leaves, and all rows take a step
down with one indexing operation. The same arrays can become a Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Trees:
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        total, at = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - len(feature)] if len(rows) else 0
        return total

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -30, 30)))

    def column(self, features: list[Column]) -> Column:
        """The log-odds as a Spark expression over one column per feature."""
        def below(tree: int, node: int) -> Column:
            inner = self.feature.shape[1]
            if node >= inner:
                return F.lit(float(self.leaf[tree, node - inner]))
            if np.isinf(self.threshold[tree, node]):
                return below(tree, 2 * node + 1)
            return F.when(features[self.feature[tree, node]] > float(self.threshold[tree, node]), below(tree, 2 * node + 2)).otherwise(below(tree, 2 * node + 1))

        total = F.lit(self.base)
        for tree in range(len(self.leaf)):
            total = total + below(tree, 0)
        return total


def fit(rows: np.ndarray, label: np.ndarray, trees: int = 60, depth: int = 3, bins: int = 64, rate: float = 0.2, smoothing: float = 1.0,
        weight: np.ndarray | None = None) -> Trees:
    """Fit trees to 0/1 labels with logistic loss. A row of ``weight`` n counts as n rows. Without both labels the score is near the one that occurs."""
    weight = np.ones(len(label)) if weight is None else weight
    share = ((label * weight).sum() + 0.5) / (weight.sum() + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    feature, threshold, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    if len(np.unique(label)) < 2:
        return Trees(base, feature[:0], threshold[:0], leaf[:0])
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x, "left") for c, x in zip(cuts, rows.T, strict=True)], 1)
    margin = np.full(len(label), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = weight * (label - p), weight * p * (1 - p)
        node = np.zeros(len(label), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins + 1)
            for f, edges in enumerate(cuts):
                key = (node - first) * (bins + 1) + binned[:, f]
                g, h = (np.cumsum(np.bincount(key, x, width * (bins + 1)).reshape(width, -1), 1) for x in (slope, bend))
                G, H = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + smoothing) + (G - g) ** 2 / (H - h + smoothing) - G ** 2 / (H + smoothing))[:, :len(edges)]
                for n in range(width) if len(edges) else ():
                    k = int(gain[n].argmax())
                    if gain[n, k] > best[n]:
                        best[n], cut[n] = gain[n, k], k
                        feature[t, first + n], threshold[t, first + n] = f, edges[k]
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[t, node]] > cut[node - first])
        g, h = (np.bincount(node - inner, x, leaves) for x in (slope, bend))
        leaf[t] = rate * g / (h + smoothing)
        margin += leaf[t, node - inner]
    return Trees(base, feature, threshold, leaf)
