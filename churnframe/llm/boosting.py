"""Histogram gradient-boosted trees for a yes-or-no label, in numpy.

Features are cut into at most 64 bins at quantiles; each level of a tree is found from
per-bin sums of gradients.  All trees have the same depth and are kept as flat arrays, so
a whole batch of rows walks down all trees with a few array lookups per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature``, ``cut`` (tree, inner node) and ``leaf`` (tree, leaf); children of node k are 2k+1 and 2k+2."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        node = np.zeros((len(rows), len(self.leaf)), np.int64)
        tree, inner = np.arange(len(self.leaf)), self.feature.shape[1]
        line = np.arange(len(rows))[:, None]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (rows[line, self.feature[tree, node]] > self.cut[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, node - inner].sum(axis=1)))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, shrink: float = 2.0) -> Trees:
    """Fit the trees to rows of finite features with labels 0 and 1.

    Without rows, or with one label only, the score is the same for every row.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(set(labels.tolist())) < 2:
        return Trees(np.zeros((1, inner), np.int64), np.zeros((1, inner)), np.zeros((1, inner + 1)), start)
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)])
    feature, cut, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    total = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes = 2**level
            best = np.full(nodes, 1e-6)
            at = node - (nodes - 1)
            split = np.full((nodes, 2), -1)
            for f in range(width):
                if not len(cuts[f]):
                    continue
                place = at * bins + binned[f]
                g = np.bincount(place, slope, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                h = np.bincount(place, bend, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                gain = g**2 / (h + shrink) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + shrink) - g[:, -1:] ** 2 / (h[:, -1:] + shrink)
                gain = gain[:, : len(cuts[f])]
                top = gain.argmax(axis=1)
                value = gain[np.arange(nodes), top]
                better = value > best
                best[better], split[better, 0], split[better, 1] = value[better], f, top[better]
            right = np.zeros(n, bool)
            for k, (f, b) in enumerate(split):
                if f >= 0:
                    feature[t, nodes - 1 + k], cut[t, nodes - 1 + k] = f, cuts[f][b]
                    right |= (at == k) & (binned[f] > b)
            node = 2 * node + 1 + right
        ends = node - inner
        leaf[t] = rate * np.bincount(ends, slope, inner + 1) / (np.bincount(ends, bend, inner + 1) + shrink)
        total += leaf[t][ends]
    return Trees(feature, cut, leaf, start)
