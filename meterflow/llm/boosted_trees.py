"""Gradient-boosted trees over yes-or-no features, scored by column expressions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.llm.labelled import sigmoid

#: A leaf's value, or a feature's number with the trees for no and yes.
Tree = float | tuple[int, "Tree", "Tree"]


def fit_trees(features: np.ndarray, labels: np.ndarray, trees: int = 12, depth: int = 3, rate: float = 0.5) -> list[Tree]:
    """Trees whose values sum up to the log odds of label 1."""
    margin = np.zeros(len(labels))
    found = []
    for _ in range(trees):
        p = sigmoid(margin)
        tree = _grow(features, labels - p, p * (1 - p), depth, rate)
        margin += predict([tree], features)
        found.append(tree)
    return found


def _grow(features: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int, rate: float) -> Tree:
    def worth(slopes: np.ndarray, bends: np.ndarray) -> np.ndarray:
        return slopes**2 / (bends + 1)

    yes_slope, yes_bend = slope @ features, bend @ features
    whole = worth(slope.sum(), bend.sum())
    gain = worth(yes_slope, yes_bend) + worth(slope.sum() - yes_slope, bend.sum() - yes_bend) - whole
    best = int(np.argmax(gain))
    if depth == 0 or gain[best] < 1e-6:
        return float(rate * slope.sum() / (bend.sum() + 1))
    yes = features[:, best] == 1
    return (best, *(_grow(features[side], slope[side], bend[side], depth - 1, rate) for side in (~yes, yes)))


def predict(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """The log odds of label 1 for each row."""

    def value(tree: Tree, rows: np.ndarray) -> np.ndarray:
        if isinstance(tree, float):
            return np.full(len(rows), tree)
        return np.where(rows[:, tree[0]] == 1, value(tree[2], rows), value(tree[1], rows))

    return np.sum([value(tree, features) for tree in trees], axis=0)


def log_odds(trees: Sequence[Tree], features: Sequence[Column]) -> Column:
    """The same as an expression over boolean columns."""

    def value(tree: Tree) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        return F.when(features[tree[0]], value(tree[2])).otherwise(value(tree[1]))

    total = F.lit(0.0)
    for tree in trees:
        total = total + value(tree)
    return total
