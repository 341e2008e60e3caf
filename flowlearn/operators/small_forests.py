"""Random forests for many small training sets, each fitted inside the task that holds its rows.

A forest here is what ``learners.fit_forest`` fits for a large set: bootstrapped entropy trees with a random
subset of the features at every node and a bounded number of bins.  It is kept as flat arrays, one entry a node:
``feature`` (-1 at a leaf), ``threshold``, ``left`` (the right child comes next) and the ``k`` class ``shares``.
"""

from __future__ import annotations

import math

import numpy as np

FOREST_SCHEMA = "roots array<int>, feature array<int>, threshold array<double>, left array<int>, shares array<double>"


def _entropy(counts: np.ndarray) -> np.ndarray:
    """Entropy times the number of rows, over the last axis."""
    total = counts.sum(axis=-1, keepdims=True)
    return -(counts * np.log2(np.where(counts > 0, counts, 1.0) / np.maximum(total, 1e-300))).sum(axis=-1)


def _best_split(x: np.ndarray, classes: np.ndarray, bins: int) -> tuple[int, float] | None:
    """Column and threshold with the greatest gain; None if no split gains anything."""
    values = np.sort(x, axis=0)
    if len(values) >= bins:
        values = values[np.linspace(0, len(values) - 1, bins + 1).astype(int)[1:-1]]
    low = np.einsum("bnf,nk->bfk", (x[None] <= values[:, None]).astype(float), classes)
    whole = classes.sum(axis=0)
    gain = _entropy(whole) - _entropy(low) - _entropy(whole - low)
    b, f = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[b, f] <= 1e-9:
        return None
    above = x[x[:, f] > values[b, f], f].min()
    middle = values[b, f] + (above - values[b, f]) / 2
    return int(f), float(middle if middle < above else values[b, f])


def grow(x: np.ndarray, y: np.ndarray, k: int, seed: int, trees: int = 2, depth: int = 20, bins: int = 34) -> dict[str, list]:
    """A forest over classes 0 to k - 1 for the rows ``x`` with labels ``y``."""
    rng = np.random.default_rng(seed)
    some = math.ceil(math.sqrt(x.shape[1]))
    roots, feature, threshold, left, shares = [], [], [], [], []

    def node() -> int:
        for column, empty in ((feature, -1), (threshold, 0.0), (left, -1), (shares, None)):
            column.append(empty)
        return len(feature) - 1

    for _ in range(trees):
        drawn = rng.integers(len(y), size=len(y))
        roots.append(node())
        todo = [(roots[-1], drawn, 0)]
        while todo:
            at, rows, level = todo.pop()
            classes = np.eye(k)[y[rows]]
            shares[at] = classes.mean(axis=0)
            if level == depth or shares[at].max() == 1.0:
                continue
            subset = rng.choice(x.shape[1], some, replace=False)
            split = _best_split(x[np.ix_(rows, subset)], classes, bins)
            if split is None:
                continue
            feature[at], threshold[at] = int(subset[split[0]]), split[1]
            low = x[rows, feature[at]] <= threshold[at]
            left[at] = node()
            todo += [(left[at], rows[low], level + 1), (node(), rows[~low], level + 1)]
    return {"roots": roots, "feature": feature, "threshold": threshold, "left": left, "shares": np.concatenate(shares).tolist()}


def predict(forest: dict[str, np.ndarray], x: np.ndarray, k: int) -> np.ndarray:
    """The class with the greatest share over all trees, the lowest on ties, for each row of ``x``."""
    shares = forest["shares"].reshape(-1, k)
    total = np.zeros((len(x), k))
    for root in forest["roots"]:
        at = np.full(len(x), root)
        while (inner := np.flatnonzero(forest["feature"][at] >= 0)).size:
            here = at[inner]
            at[inner] = forest["left"][here] + (x[inner, forest["feature"][here]] > forest["threshold"][here])
        total += shares[at]
    return total.argmax(axis=1)


def add_votes(totals: np.ndarray, x: np.ndarray, since: np.ndarray, members: list[tuple[int, float, dict]], rest: float) -> None:
    """Adds the members' weights to the class totals of the rows that they vote on.

    ``members`` are (first row, weight, forest), newest first: a member votes on the rows from its first one on.
    ``since`` holds the rows still open, ``rest`` the weight of all votes that are cast elsewhere.  A row is closed,
    and older members pass it by, once all the weight to come is less than the lead of its first class.
    """
    k = totals.shape[1]
    to_come = rest + np.append(np.cumsum([w for _, w, _ in members][::-1])[::-1], 0.0)
    for i, (first, weight, forest) in enumerate(members):
        rows = np.flatnonzero(since[first:]) + first
        if weight and rows.size:
            totals[rows, predict(forest, x[rows], k)] += weight
        if i % 32 == 31:
            ranked = np.partition(totals, k - 2, axis=1)
            # A little room for the rounding of the sums.
            since[first:] &= (ranked[first:, -1] - ranked[first:, -2]) <= to_come[i + 1] + 1e-9 * ranked[first:, -1]
            if first == 0 and not since.any():
                return
