"""Small decision trees over binned features, grown in numpy on bounded training samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Split:
    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


def cut_points(x: np.ndarray, most: int = 24) -> list[np.ndarray]:
    """Candidate thresholds of each feature: midpoints between its quantiles."""
    found = [np.unique(np.quantile(c, np.linspace(0, 1, most + 1))) for c in x.T]
    return [(q[1:] + q[:-1]) / 2 for q in found]


def grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray], depth: int, least: int = 5, features: np.ndarray | None = None) -> Split | float:
    """A tree whose leaves are Newton steps: minus the summed slope over the summed curvature."""
    leaf = float(-slope.sum() / (curve.sum() + 1.0))
    if depth == 0 or len(x) < 2 * least:
        return leaf
    best, chosen, whole = 1e-6, None, slope.sum() ** 2 / (curve.sum() + 1.0)
    for f in range(x.shape[1]) if features is None else features:
        if not len(cuts[f]):
            continue
        at = np.searchsorted(cuts[f], x[:, f], side="left")
        g, h, n = (np.cumsum(np.bincount(at, w, len(cuts[f]) + 1))[:-1] for w in (slope, curve, np.ones(len(x))))
        gain = g**2 / (h + 1.0) + (slope.sum() - g) ** 2 / (curve.sum() - h + 1.0) - whole
        gain[(n < least) | (len(x) - n < least)] = 0
        if gain.max() > best:
            best, chosen = gain.max(), (int(f), float(cuts[f][gain.argmax()]))
    if chosen is None:
        return leaf
    low = x[:, chosen[0]] <= chosen[1]
    return Split(*chosen, *(grow(x[m], slope[m], curve[m], cuts, depth - 1, least, features) for m in (low, ~low)))


def predict(tree: Split | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(x), tree)
    low = x[:, tree.feature] <= tree.threshold
    out = np.empty(len(x))
    out[low], out[~low] = predict(tree.low, x[low]), predict(tree.high, x[~low])
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 4, rate: float = 0.3) -> list[Split | float]:
    """Gradient-boosted trees for the log-odds of ``y``; the first entry is the constant."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    trees: list[Split | float] = [float(np.log(share / (1 - share)))]
    score, cuts = np.full(len(y), trees[0]), cut_points(x) if len(x) else []
    for _ in range(rounds if len(y) else 0):
        p = sigmoid(score)
        tree = grow(x, (p - y) * rate, p * (1 - p), cuts, depth)
        trees.append(tree)
        score += predict(tree, x)
    return trees
