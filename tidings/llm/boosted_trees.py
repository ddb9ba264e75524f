"""Small gradient-boosted trees and isotonic calibration in numpy.

Meant for a bounded training sample that fits one machine and a dozen dense
features; the fitted model is small and travels to executors inside a UDF.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth stored as arrays: ``feature`` and ``cut`` per inner
    node, ``value`` per leaf; a row goes right where its feature exceeds the cut."""

    depth: int = 3
    feature: list[np.ndarray] = field(default_factory=list)
    cut: list[np.ndarray] = field(default_factory=list)
    value: list[np.ndarray] = field(default_factory=list)
    prior: float = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += value[node - (2**self.depth - 1)]
        return out


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32
) -> BoostedTrees:
    """Fit logistic boosting with histogram splits; ``y`` holds 0 and 1."""
    rate_of_ones = (y.sum() + 0.5) / (len(y) + 1)
    model = BoostedTrees(depth=depth, prior=float(np.log(rate_of_ones / (1 - rate_of_ones))))
    # Features that are mostly zero get their cuts from the other values.
    cuts = []
    for column in x.T:
        values = column[column != 0] if np.any(column != 0) else column
        cuts.append(np.unique(np.concatenate([[0.0], np.quantile(values, np.linspace(0, 1, bins - 1)[:-1])]))[: bins - 1])
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    slots = np.arange(x.shape[1]) * bins
    margin = np.full(len(y), model.prior)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        feature = np.zeros(2**depth - 1, dtype=np.int64)
        cut = np.full(2**depth - 1, np.inf)
        for at in range(2**depth - 1):
            rows = np.flatnonzero(node == at)
            best = _best_split(binned[rows] + slots, gradient[rows], curvature[rows], x.shape[1], bins, cuts)
            if best is not None:
                feature[at], cut[at] = best
            node[rows] = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
        leaf = node - (2**depth - 1)
        top, bottom = (np.bincount(leaf, w, minlength=2**depth) for w in (gradient, curvature))
        value = rate * top / (bottom + 1.0)
        margin += value[leaf]
        model.feature.append(feature)
        model.cut.append(cut)
        model.value.append(value)
    return model


def _best_split(slot, gradient, curvature, features, bins, cuts):
    """(feature, cut) with the largest gain in one node, or None."""
    if len(slot) < 2:
        return None
    flat = slot.ravel()
    g, h = (
        np.bincount(flat, np.repeat(w, features), minlength=features * bins).reshape(features, bins).cumsum(axis=1)
        for w in (gradient, curvature)
    )
    total_g, total_h = gradient.sum(), curvature.sum()
    gain = g**2 / (h + 1.0) + (total_g - g) ** 2 / (total_h - h + 1.0) - total_g**2 / (total_h + 1.0)
    for k, c in enumerate(cuts):
        gain[k, len(c) :] = 0
    k, b = np.unravel_index(np.argmax(gain), gain.shape)
    return (k, cuts[k][b]) if gain[k, b] > 1e-6 else None


@dataclass
class Isotonic:
    """A non-decreasing map from margins to probabilities."""

    at: np.ndarray
    probability: np.ndarray

    def __call__(self, margin: np.ndarray) -> np.ndarray:
        return np.interp(margin, self.at, self.probability)


def fit_isotonic(margin: np.ndarray, y: np.ndarray) -> Isotonic:
    """Pool adjacent violators; between two pools the map is a straight line."""
    order = np.argsort(margin, kind="stable")
    pools: list[list[float]] = []  # sum of labels, rows, sum of margins
    for m, label in zip(margin[order], y[order]):
        pools.append([float(label), 1.0, float(m)])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return Isotonic(sums[:, 2] / sums[:, 1], sums[:, 0] / sums[:, 1])
