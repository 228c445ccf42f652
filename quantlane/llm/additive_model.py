"""A generalised additive model with pairwise interactions for 0/1 labels.

Features are cut into bins. Boosting goes round the features in turn, each time fitting a shallow
tree on one feature alone, so all trees of a feature add up to one lookup table. Pairs of features
then get tables in the same way. A score is the sum of a few table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
PAIRS = 6
TURNS = 150
RATE = 0.15
#: Added to curvatures; keeps leaves with few rows near zero.
SHRINKAGE = 2.0


def _best_cut(gradient: np.ndarray, curvature: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut of a histogram, and the number of bins left of it."""
    g, h = np.cumsum(gradient), np.cumsum(curvature)
    gain = (g[:-1] ** 2 / (h[:-1] + SHRINKAGE) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + SHRINKAGE)
            - g[-1] ** 2 / (h[-1] + SHRINKAGE))
    if not len(gain):
        return 0.0, 0
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(gradient: np.ndarray, curvature: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of a tree over one feature."""
    gain, cut = _best_cut(gradient, curvature) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradient), -gradient.sum() / (curvature.sum() + SHRINKAGE))
    return np.concatenate((_tree(gradient[:cut], curvature[:cut], depth - 1),
                           _tree(gradient[cut:], curvature[cut:], depth - 1)))


def _pair_tree(gradient: np.ndarray, curvature: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts one feature of a pair, then the other."""
    best, values = -1.0, np.zeros_like(gradient)
    for swap in (False, True):
        g, h = (gradient.T, curvature.T) if swap else (gradient, curvature)
        for cut in range(1, len(g)):
            gain, leaves = 0.0, np.empty_like(g)
            for rows in (slice(0, cut), slice(cut, None)):
                own_g, own_h = g[rows].sum(axis=0), h[rows].sum(axis=0)
                leaves[rows] = _tree(own_g, own_h, depth=1)
                gain += _best_cut(own_g, own_h)[0]
            if gain > best:
                best, values = gain, leaves.T if swap else leaves
    return best, values


@dataclass
class AdditiveModel:
    """Cut points and tables; `predict` gives the probability of label 1."""

    base: float
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def predict(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for column, cuts, table in zip(features.T, self.cuts, self.tables, strict=False):
            total += table[np.searchsorted(cuts, column, side="right")]
        for (a, b), table in self.pair_tables.items():
            total += table[np.searchsorted(self.pair_cuts[a], features[:, a], side="right"),
                           np.searchsorted(self.pair_cuts[b], features[:, b], side="right")]
        return 1 / (1 + np.exp(-total))


def _cut_points(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins, method="higher"))


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model; without rows of both labels it predicts their smoothed share everywhere."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    model.cuts = [_cut_points(c, BINS) for c in features.T]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    bins = [np.searchsorted(c, x, side="right") for c, x in zip(model.cuts, features.T, strict=True)]
    total = np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return p - labels, p * (1 - p)

    for _ in range(TURNS):
        for at, table in zip(bins, model.tables, strict=True):
            g, h = slopes()
            step = RATE * _tree(np.bincount(at, g, len(table)), np.bincount(at, h, len(table)))
            table += step
            total += step[at]

    model.pair_cuts = [_cut_points(c, PAIR_BINS) for c in features.T]
    coarse = [np.searchsorted(c, x, side="right")
              for c, x in zip(model.pair_cuts, features.T, strict=True)]
    width = [len(c) + 1 for c in model.pair_cuts]

    def pair_tree(a: int, b: int) -> tuple[float, np.ndarray]:
        g, h = slopes()
        at, size = coarse[a] * width[b] + coarse[b], width[a] * width[b]
        return _pair_tree(np.bincount(at, g, size).reshape(width[a], -1),
                          np.bincount(at, h, size).reshape(width[a], -1))

    gains = {pair: pair_tree(*pair)[0] for pair in combinations(range(features.shape[1]), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pair_tables[pair] = np.zeros((width[pair[0]], width[pair[1]]))
    for _ in range(TURNS // 5):
        for (a, b), table in model.pair_tables.items():
            step = RATE * pair_tree(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model
