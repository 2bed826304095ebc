"""Gradient-boosted trees over counted feature cells.

When features take few values, all that a training set says is how often each
combination of values occurred with either label.  Spark counts the
combinations over all rows; the trees are then fitted to that small table, and
score rows as a SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tree:
    """A split, a second split on either side, and a value for each of the four leaves."""

    split: tuple[int, float]
    below: tuple[int, float]
    above: tuple[int, float]
    values: tuple[float, float, float, float]


def _best_split(cells: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    best, found = -1.0, (0, np.inf)
    for f in range(cells.shape[1]):
        for cut in np.unique(cells[:, f])[:-1] + 0.5:
            low = cells[:, f] < cut
            gain = sum(gradient[s].sum() ** 2 / (weight[s].sum() + 1) for s in (low, ~low))
            if gain > best:
                best, found = gain, (f, float(cut))
    return found


def fit_trees(cells: np.ndarray, positive: np.ndarray, negative: np.ndarray, rounds: int = 20, rate: float = 0.5) -> list[Tree]:
    """Trees whose summed values are the log-odds of the positive label."""
    total, score, trees = positive + negative, np.zeros(len(cells)), []
    for _ in range(rounds if len(cells) else 0):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = positive - total * chance, total * chance * (1 - chance)
        split = _best_split(cells, gradient, weight)
        low = cells[:, split[0]] < split[1]
        sides = [_best_split(cells[s], gradient[s], weight[s]) if s.any() else (0, np.inf) for s in (low, ~low)]
        values = []
        for side, (f, cut) in zip((low, ~low), sides):
            for leaf in (side & (cells[:, f] < cut), side & (cells[:, f] >= cut)):
                value = float(np.clip(rate * gradient[leaf].sum() / (weight[leaf].sum() + 1), -4, 4))
                values.append(value)
                score[leaf] += value
        trees.append(Tree(split, sides[0], sides[1], tuple(values)))
    return trees


def _sum(trees: Sequence[Tree], below: Callable, choose: Callable, start):
    for t in trees:
        left = choose(below(*t.below), t.values[0], t.values[1])
        right = choose(below(*t.above), t.values[2], t.values[3])
        start = start + choose(below(*t.split), left, right)
    return start


def score_cells(trees: Sequence[Tree], cells: np.ndarray) -> np.ndarray:
    return _sum(trees, lambda f, cut: cells[:, f] < cut, np.where, np.zeros(len(cells)))


def score_column(trees: Sequence[Tree], features: Sequence[Column]) -> Column:
    def choose(condition: Column, a, b) -> Column:
        return F.when(condition, a).otherwise(b)

    return _sum(trees, lambda f, cut: features[f] < F.lit(float(cut)), choose, F.lit(0.0))


def threshold_for_recall(score: np.ndarray, positive: np.ndarray, recall: float) -> float:
    """The highest score from which on at least ``recall`` of the positive rows lie."""
    order = np.argsort(-score, kind="stable")
    hit = np.cumsum(positive[order])
    if not len(hit) or not hit[-1]:
        return float("inf")
    return float(score[order][np.argmax(hit >= recall * hit[-1])])
