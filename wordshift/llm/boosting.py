"""Small gradient-boosted trees for two classes, applied to whole feature matrices at once.

Every level of a tree asks one question of all rows, so a tree of depth d is d
questions and 2**d leaf values.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    columns: list[int]
    cuts: list[float]
    leaves: np.ndarray


class Boosted(NamedTuple):
    base: float
    trees: list[Tree]


def _leaf(tree: Tree, features: np.ndarray) -> np.ndarray:
    at = np.zeros(len(features), np.int64)
    for column, cut in zip(tree.columns, tree.cuts):
        at = at * 2 + (features[:, column] > cut)
    return at


def fit(features: np.ndarray, truth: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.2) -> Boosted:
    """Fit to 0/1 ``truth`` by Newton steps of the logistic loss."""
    share = np.clip(truth.mean() if len(truth) else 0.0, 1e-4, 1 - 1e-4)
    base, trees = float(np.log(share / (1 - share))), []
    place = np.full(len(truth), base)
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, 17)[:-1])) if len(x) else x for x in features.T]
    for _ in range(rounds if 0 < truth.sum() < len(truth) else 0):
        p = 1 / (1 + np.exp(-place))
        slope, bend = truth - p, p * (1 - p)
        leaf, asked, n = np.zeros(len(truth), np.int64), [], 1
        for _ in range(depth):
            best = (-np.inf, 0, 0.0)
            for column, values in enumerate(cuts):
                for cut in values:
                    side = leaf * 2 + (features[:, column] > cut)
                    gain = (np.bincount(side, slope, 2 * n) ** 2 / (np.bincount(side, bend, 2 * n) + 1)).sum()
                    if gain > best[0]:
                        best = (gain, column, cut)
            asked.append(best[1:])
            leaf, n = leaf * 2 + (features[:, best[1]] > best[2]), 2 * n
        leaves = rate * np.bincount(leaf, slope, n) / (np.bincount(leaf, bend, n) + 1)
        trees.append(Tree([c for c, _ in asked], [float(x) for _, x in asked], leaves))
        place += leaves[leaf]
    return Boosted(base, trees)


def probability(model: Boosted, features: np.ndarray) -> np.ndarray:
    place = np.full(len(features), model.base)
    for tree in model.trees:
        place += tree.leaves[_leaf(tree, features)]
    return 1 / (1 + np.exp(-place))
