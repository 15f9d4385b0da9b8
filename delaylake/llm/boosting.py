"""Histogram gradient-boosted trees for a yes/no label, kept as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """All trees in one set of arrays; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        each = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            goes_left = rows[each, self.feature[at]] <= self.threshold[at]
            at = np.where(goes_left, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.start + self.value[at].sum(axis=1))))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, min_weight: float = 2.0) -> Forest:
    """Fit trees to the logistic loss; splits are searched over histograms of ``bins`` quantile bins."""
    n, width = rows.shape
    inner = np.linspace(0, 1, bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(rows[:, f], inner)) if n else np.zeros(0) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(width)])  # bin b: value <= cuts[b]
    share = np.clip(labels.mean() if n else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(n, start)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        roots.append(len(nodes))
        nodes.append([0, 0.0, len(nodes), len(nodes), 0.0])
        open_nodes = [(roots[-1], np.arange(n), 0)]
        while open_nodes:
            node, own, level = open_nodes.pop()
            g, h = slope[own].sum(), curve[own].sum()
            best = (1e-6, 0, 0)
            if level < depth and h >= 2 * min_weight:
                for f in range(width):
                    size = len(cuts[f]) + 1
                    gl = np.cumsum(np.bincount(binned[f, own], slope[own], size))[:-1]
                    hl = np.cumsum(np.bincount(binned[f, own], curve[own], size))[:-1]
                    gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
                    gain[(hl < min_weight) | (h - hl < min_weight)] = 0
                    if len(gain) and gain.max() > best[0]:
                        best = (gain.max(), f, int(gain.argmax()))
            if best[0] > 1e-6:
                _, f, b = best
                lower = binned[f, own] <= b
                nodes[node][:4] = [f, cuts[f][b], len(nodes), len(nodes) + 1]
                for side in (own[lower], own[~lower]):
                    open_nodes.append((len(nodes), side, level + 1))
                    nodes.append([0, 0.0, len(nodes), len(nodes), 0.0])
            else:
                nodes[node][4] = rate * g / (h + 1)
                total[own] += nodes[node][4]
    table = np.array(nodes).reshape(-1, 5)
    feature, left, right = (table[:, c].astype(np.int32) for c in (0, 2, 3))
    return Forest(np.array(roots, np.int32), feature, table[:, 1], left, right, table[:, 4], depth, start)
