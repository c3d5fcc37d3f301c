"""Gradient-boosted decision trees for small tables of candidate features.

Logistic loss, second-order leaf values, splits on quantile bins.  Training
takes a bounded table on the driver; the fitted trees are a few KB and are
sent to the tasks that score candidates.
"""

from __future__ import annotations

import numpy as np

BINS = 32


def _bin(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, x[:, k], side="left") for k, e in enumerate(edges)])


def _grow(codes: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, rate: float):
    """A tree as nested tuples (feature, bin, left, right); leaves are numbers."""
    value = float(rate * slope.sum() / (curve.sum() + 1.0))
    if depth == 0 or len(codes) < 20:
        return value
    best = (1e-3, None, None)
    whole = slope.sum() ** 2 / (curve.sum() + 1.0)
    for k in range(codes.shape[1]):
        g = np.cumsum(np.bincount(codes[:, k], slope, BINS))
        h = np.cumsum(np.bincount(codes[:, k], curve, BINS))
        gain = g**2 / (h + 1.0) + (g[-1] - g) ** 2 / (h[-1] - h + 1.0) - whole
        at = int(gain[:-1].argmax())
        if gain[at] > best[0]:
            best = (float(gain[at]), k, at)
    if best[1] is None:
        return value
    _, k, at = best
    left = codes[:, k] <= at
    return (k, at, _grow(codes[left], slope[left], curve[left], depth - 1, rate),
            _grow(codes[~left], slope[~left], curve[~left], depth - 1, rate))


def _value(tree, codes: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(codes), tree)
    k, at, low, high = tree
    left = codes[:, k] <= at
    out = np.empty(len(codes))
    out[left], out[~left] = _value(low, codes[left]), _value(high, codes[~left])
    return out


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> dict:
    """Fit boosted trees to labels 0 and 1."""
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS)[1:-1])) for k in range(x.shape[1])]
    codes = _bin(x, edges)
    base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    score, grown = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        grown.append(_grow(codes, y - p, p * (1 - p), depth, rate))
        score += _value(grown[-1], codes)
    return {"edges": edges, "base": base, "trees": grown}


def predict_trees(model: dict, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 per row."""
    codes = _bin(x, model["edges"])
    return 1 / (1 + np.exp(-(model["base"] + sum(_value(t, codes) for t in model["trees"]))))
