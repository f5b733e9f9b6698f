"""Brute-force reference implementations used to verify the distributed tree learners."""

from __future__ import annotations

from fractions import Fraction

import numpy as np


def greedy_tree(
    x, y, min_leaf=1, max_depth=0, min_split=2, path=""
) -> dict[str, tuple]:
    """Fit a tree by exhaustive search. Return `(n_rows, n_churn, feature, threshold)` by path."""

    def impurity(labels) -> Fraction:
        return Fraction(int(labels.sum()) * int((1 - labels).sum()), len(labels))

    candidates = []
    if (
        0 < y.sum() < len(y)
        and len(y) >= min_split
        and (not max_depth or len(path) < max_depth)
    ):
        for feature, column in enumerate(x.T):
            values = np.unique(column)
            for threshold in (values[:-1] + values[1:]) / 2:
                left = column <= threshold
                if min(left.sum(), (~left).sum()) >= min_leaf:
                    candidates.append(
                        (impurity(y[left]) + impurity(y[~left]), feature, threshold)
                    )
    if not candidates:
        return {path: (len(y), int(y.sum()), None, None)}
    _, feature, threshold = min(candidates)
    nodes = {path: (len(y), int(y.sum()), feature, float(threshold))}
    for branch, mask in zip(
        "01", (x[:, feature] <= threshold, x[:, feature] > threshold)
    ):
        nodes |= greedy_tree(
            x[mask], y[mask], min_leaf, max_depth, min_split, path + branch
        )
    return nodes


def tree_probabilities(nodes: dict[str, tuple], x) -> np.ndarray:
    def predict_probability(row) -> float:
        path = ""
        while (feature := nodes[path][2]) is not None:
            path += "0" if row[feature] <= nodes[path][3] else "1"
        return nodes[path][1] / nodes[path][0]

    return np.array([predict_probability(row) for row in x])


def boosted_margins(x, y, train_mask, params: dict) -> np.ndarray:
    """Fit second-order boosting on the `train_mask` rows and return the margins of all rows."""
    margins = np.zeros(len(y))

    def fit_leaf(mask) -> tuple[float, float]:
        g = gradient[mask & train_mask].sum()
        h = hessian[mask & train_mask].sum() + params["lambda"]
        max_step = params["max_delta_step"] or np.inf
        value = np.clip(-g / h, -max_step, max_step)
        return value, -(2 * g * value + h * value**2)

    def grow_tree(mask, depth: int) -> None:
        best_gain = max(params["gamma"], 1e-6)
        best_split = None
        for column in x.T if depth < params["max_depth"] else ():
            for value in np.unique(column[mask & train_mask])[:-1]:
                children = (mask & (column <= value), mask & (column > value))
                min_weight = min(
                    hessian[child & train_mask].sum() for child in children
                )
                if min_weight >= params["min_child_weight"]:
                    gain = (
                        sum(fit_leaf(child)[1] for child in children)
                        - fit_leaf(mask)[1]
                    )
                    best_gain, best_split = (
                        (gain, children)
                        if gain > best_gain
                        else (best_gain, best_split)
                    )
        if best_split is None:
            margins[mask] += params["eta"] * fit_leaf(mask)[0]
        for child in best_split or ():
            grow_tree(child, depth + 1)

    for _ in range(params["n_estimators"]):
        probability = 1 / (1 + np.exp(-margins))
        gradient, hessian = probability - y, probability * (1 - probability)
        grow_tree(np.ones(len(y), bool), 0)
    return margins


def scores(y, probability) -> dict[str, float]:
    correct = (probability > 0.5) == y
    pairwise_diffs = probability[y == 1][:, None] - probability[y == 0]
    return {
        "accuracy": correct.mean(),
        "balanced_accuracy": (correct[y == 0].mean() + correct[y == 1].mean()) / 2,
        "roc_auc": (np.sign(pairwise_diffs).mean() + 1) / 2,
    }
