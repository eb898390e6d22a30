"""Small gradient-boosted decision trees that are scored with native Spark expressions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from spinledger.llm.columns import nested_literal

_L2_PENALTY = 1.0
_NUM_BIN_EDGES = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored in heap order.

    For internal nodes, ``features`` holds the split feature and ``values`` the threshold. Rows above the threshold
    go to the right child. In the last level, ``values`` holds the leaf values. The calibrated log-odds is the sum
    of the leaf values times ``slope``, plus ``intercept``.
    """

    trees: tuple[dict, ...]
    depth: int
    slope: float
    intercept: float

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1. The ``features`` array expression is evaluated many times."""

        def predict_tree(tree: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["features"][node]] > tree["values"][node]).cast(
                        "int"
                    )
                )

            return tree["values"][
                F.aggregate(
                    F.array_repeat(F.lit(0), self.depth), F.lit(0), select_child
                )
            ]

        trees = nested_literal(
            list(self.trees),
            "array<struct<features: array<int>, values: array<double>>>",
        )
        margin = F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree)
        )
        return 1 / (1 + F.exp(-(margin * self.slope + self.intercept)))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    is_holdout: np.ndarray,
    count: int = 80,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> tuple[BoostedTrees, np.ndarray]:
    """Fit ``count`` trees by Newton boosting on the logistic loss, then calibrate on the holdout rows.

    Holdout rows do not contribute to the gradients. Returns the model and the calibrated probability of every row.
    """
    bin_edges = [
        np.unique(
            np.quantile(column, np.linspace(0, 1, _NUM_BIN_EDGES), method="lower")
        )
        for column in features.T
    ]
    bins = np.column_stack(
        [
            edges.searchsorted(column)
            for edges, column in zip(bin_edges, features.T, strict=True)
        ]
    )
    margins, trees = np.zeros(len(labels)), []
    for _ in range(count):
        probs = _sigmoid(margins)
        neg_gradients = (labels - probs) * ~is_holdout
        hessians = probs * (1 - probs) * ~is_holdout
        nodes = np.zeros(len(labels), int)
        split_features = []
        thresholds = []
        for level in range(depth):
            best_features, best_bins = _find_best_splits(
                bins, nodes, 2**level, neg_gradients, hessians
            )
            split_features += best_features.tolist()
            thresholds += [
                float(bin_edges[i].take(j, mode="clip"))
                for i, j in zip(best_features, best_bins, strict=True)
            ]
            nodes = 2 * nodes + (
                bins[np.arange(len(nodes)), best_features[nodes]] > best_bins[nodes]
            )
        leaves = (
            learning_rate
            * np.bincount(nodes, neg_gradients, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + _L2_PENALTY)
        )
        margins += leaves[nodes]
        trees.append(
            {"features": split_features, "values": thresholds + leaves.tolist()}
        )
    slope, intercept = _fit_platt_scaling(margins[is_holdout], labels[is_holdout])
    return BoostedTrees(tuple(trees), depth, slope, intercept), _sigmoid(
        margins * slope + intercept
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature index and the left child's last bin."""
    num_features = bins.shape[1]
    hist_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _NUM_BIN_EDGES
        + bins
    ).ravel()
    left_grad, left_hess = (
        np.bincount(
            hist_indices,
            np.repeat(weights, num_features),
            width * num_features * _NUM_BIN_EDGES,
        )
        .reshape(width, num_features, -1)
        .cumsum(2)
        for weights in (neg_gradients, hessians)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
        right_hess + _L2_PENALTY
    )
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), _NUM_BIN_EDGES)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to the margins. Platt's smoothed targets keep the fit finite for separable classes."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(design @ coefficients)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
