"""Histogram gradient-boosted trees for two classes, as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth: node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # tree x inner node
    cut: np.ndarray  # tree x inner node; larger values go right
    leaf: np.ndarray  # tree x leaf
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, all rows descending a tree together."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, shrink: float = 1.0) -> Trees:
    """Boost `trees` trees on the log loss; splits come from sums in `BINS` quantile bins.

    Without rows, every score is one half.
    """
    n, width = rows.shape
    inner = 2**depth - 1
    feature, cut, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not n:
        return Trees(feature, cut, leaf, 0.0)
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, x, "left") for c, x in zip(cuts, rows.T)], axis=1)
    cell = binned + BINS * np.arange(width)
    total = np.full(n, base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (BINS * width) + cell).reshape(-1)
            sums = [np.bincount(at, np.repeat(x, width), count * BINS * width).reshape(count, width, BINS).cumsum(2) for x in (slope, curve)]
            g, h = (x[:, :, :-1] for x in sums)
            all_g, all_h = (x[:, :, -1:] for x in sums)
            gain = g**2 / (h + shrink) + (all_g - g) ** 2 / (all_h - h + shrink) - all_g**2 / (all_h + shrink)
            gain = gain.reshape(count, -1)
            best = gain.argmax(1)
            split = gain[np.arange(count), best] > 1e-9
            own, place = np.divmod(best, BINS - 1)
            nodes = first + np.flatnonzero(split)
            feature[t, nodes], cut[t, nodes] = own[split], cuts[own[split], place[split]]
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > cut[t, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, curve))
        leaf[t] = rate * g / (h + shrink)
        total += leaf[t][node - inner]
    return Trees(feature, cut, leaf, base)
