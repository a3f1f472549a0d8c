"""Histogram gradient-boosted trees: fitted on binned features, stored as
flat node arrays, and walked for many rows at once.

Every tree is a full binary tree of fixed depth.  Node ``i`` has children
``2i + 1`` (value <= threshold) and ``2i + 2``; a node that was not split has
an infinite threshold, so its rows all go left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    leaf: np.ndarray  # trees x leaves
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of a features matrix."""
        inner, rows = self.feature.shape[1], np.arange(len(x))
        total = np.full(len(x), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_splits(grad, hess, low, high, monotone, smooth):
    """For each node the best (gain, feature, bin), and the values of its two
    sides.  grad, hess: nodes x features x bins."""
    gl, hl = np.cumsum(grad, 2)[:, :, :-1], np.cumsum(hess, 2)[:, :, :-1]
    g, h = grad.sum(2)[:, :, None], hess.sum(2)[:, :, None]
    gr, hr = g - gl, h - hl
    lo, hi = low[:, None, None], high[:, None, None]
    left, right = np.clip(-gl / (hl + smooth), lo, hi), np.clip(-gr / (hr + smooth), lo, hi)
    gain = -(gl * left + (hl + smooth) * left**2 / 2) - (gr * right + (hr + smooth) * right**2 / 2)
    whole = np.clip(-g / (h + smooth), lo, hi)
    gain += g * whole + (h + smooth) * whole**2 / 2
    wrong = (right - left) * monotone[None, :, None] < 0
    gain[(hl < 1) | (hr < 1) | wrong] = 0
    flat = gain.reshape(len(gain), -1).argmax(1)
    feature, cut = np.divmod(flat, gain.shape[2])
    node = np.arange(len(gain))
    return gain[node, feature, cut], feature, cut, left[node, feature, cut], right[node, feature, cut]


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray | None = None, trees: int = 60, depth: int = 4,
        bins: int = 48, rate: float = 0.15, smooth: float = 1.0) -> Forest:
    """Fit boosted trees for labels 0 and 1 by logistic loss.

    ``monotone`` holds 1, -1 or 0 for each feature: the score may then only
    rise, only fall, or do either as that feature grows.  Each split of such
    a feature keeps the order, and its two sides may not pass its middle
    further down.  Without rows, or with one label only, the forest gives
    the smoothed share of label 1 for every row.
    """
    n, width = x.shape
    monotone = np.zeros(width) if monotone is None else np.asarray(monotone, float)
    share = (y.sum() + 0.5) / (n + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return Forest(feature, threshold, leaf, base)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # features x (bins - 1)
    binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1)
    total, columns = np.full(n, base), np.arange(width) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = p - y, p * (1 - p)
        node, low, high = np.zeros(n, np.int64), np.full(1, -np.inf), np.full(1, np.inf)
        value = np.clip([-grad.sum() / (hess.sum() + smooth)], -4, 4)
        for level in range(depth):
            k = 2**level
            cell = (node[:, None] * (width * bins) + columns + binned).ravel()
            shape = (k, width, bins)
            g = np.bincount(cell, np.repeat(grad, width), k * width * bins).reshape(shape)
            h = np.bincount(cell, np.repeat(hess, width), k * width * bins).reshape(shape)
            gain, f, cut, left, right = _best_splits(g, h, low, high, monotone, smooth)
            split = gain > 1e-9
            at = slice(k - 1, 2 * k - 1)
            feature[t, at] = np.where(split, f, 0)
            threshold[t, at] = np.where(split, edges[f, np.minimum(cut, bins - 2)], np.inf)
            middle, order = (left + right) / 2, np.where(split, monotone[f], 0)
            value = np.stack((np.where(split, left, value), np.where(split, right, value)), 1).ravel()
            low = np.stack((np.where(order < 0, np.maximum(low, middle), low), np.where(order > 0, np.maximum(low, middle), low)), 1).ravel()
            high = np.stack((np.where(order > 0, np.minimum(high, middle), high), np.where(order < 0, np.minimum(high, middle), high)), 1).ravel()
            node = 2 * node + (split[node] & (binned[np.arange(n), feature[t, at][node]] > cut[node]))
        leaf[t] = rate * np.clip(value, -4, 4)
        total += leaf[t][node]
    return Forest(feature, threshold, leaf, base)
