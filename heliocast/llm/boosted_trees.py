"""Histogram gradient boosting for a yes-or-no label.

Values are sorted into bins once.  Every tree is complete: node ``i`` has the
children ``2i + 1`` and ``2i + 2``, so a model is a few flat arrays, and one
numpy step takes all rows a level down in all trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Settings:
    trees: int = 80
    depth: int = 4
    rate: float = 0.15
    bins: int = 64
    least_rows: int = 10
    penalty: float = 1.0


@dataclass(frozen=True)
class Trees:
    """Per tree and inner node the feature and threshold, per tree and leaf the value."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the label for every row of feature values."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), np.int64)
        each = np.arange(len(rows))[:, None]
        inner = self.features.shape[1]
        while len(trees) and len(rows) and node[0, 0] < inner:
            node = 2 * node + 1 + (rows[each, self.features[trees, node]] > self.thresholds[trees, node])
        total = self.base + (self.values[trees, node - inner].sum(axis=1) if len(trees) else 0.0)
        return 1 / (1 + np.exp(-total)) * np.ones(len(rows))


def _splits(binned: np.ndarray, node: np.ndarray, nodes: int, slopes: np.ndarray, curves: np.ndarray,
            settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Best feature and bin of each node; the last bin, which sends all rows left, where no split helps."""
    bins = settings.bins
    best = np.full(nodes, 1e-9)
    feature, cut = np.zeros(nodes, np.int64), np.full(nodes, bins - 1)
    for f, column in enumerate(binned):
        place = node * bins + column
        g, h, n = (np.cumsum(np.bincount(place, w, nodes * bins).reshape(nodes, bins), axis=1) for w in (slopes, curves, None))
        total_g, total_h, total_n = g[:, -1:], h[:, -1:], n[:, -1:]
        gain = (g ** 2 / (h + settings.penalty) + (total_g - g) ** 2 / (total_h - h + settings.penalty)
                - total_g ** 2 / (total_h + settings.penalty))
        gain[(n < settings.least_rows) | (total_n - n < settings.least_rows)] = 0
        top = gain.argmax(axis=1)
        found = gain[np.arange(nodes), top]
        better = found > best
        best[better], feature[better], cut[better] = found[better], f, top[better]
    return feature, cut


def fit(rows: np.ndarray, labels: np.ndarray, settings: Settings = Settings()) -> Trees:
    """Trees for a table of feature values and labels of 0 and 1.

    With one label alone, or without rows, the score is the same for all.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = (1 << settings.depth) - 1, 1 << settings.depth
    if not 0 < labels.sum() < len(labels):
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    edges = np.quantile(rows, np.linspace(0, 1, settings.bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.array([np.searchsorted(e, column) for e, column in zip(edges, rows.T)])
    # A row lies at or below the edge of its bin; nothing lies above the last one.
    limits = np.column_stack([edges, np.full(len(edges), np.inf)])

    total, each = np.full(len(rows), base), np.arange(len(rows))
    features, thresholds, values = [], [], []
    for _ in range(settings.trees):
        chance = 1 / (1 + np.exp(-total))
        slopes, curves = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        chosen, cuts = [], []
        for level in range(settings.depth):
            feature, cut = _splits(binned, node, 1 << level, slopes, curves, settings)
            node = 2 * node + (binned[feature[node], each] > cut[node])
            chosen.append(feature)
            cuts.append(limits[feature, cut])
        value = settings.rate * np.bincount(node, slopes, leaves) / (np.bincount(node, curves, leaves) + settings.penalty)
        total += value[node]
        features.append(np.concatenate(chosen))
        thresholds.append(np.concatenate(cuts))
        values.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(values), base)
