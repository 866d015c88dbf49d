"""Test forests, boosting and SHAP attributions against recursive reference implementations."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tests.support import load, to_pandas
from tracegrade.exams import FEATURES
from tracegrade.plans import scoring

FEATURE_COLUMNS = ["x0", "x1", "x2", "x3"]
SHAP_COLUMNS = ["phi1", "phi2", "phi3"]


def probabilities(model, df):
    return np.vstack(to_pandas(model.transform(df), "row_id")["probability"])


def leaves_by_brute_force(features, row_mask, score_fn, depth, min_leaf_size):
    """Split greedily on ``score_fn(row_mask)``, trying every feature and threshold; return each leaf's row mask."""
    candidate_splits = [
        (row_mask & (column <= threshold), row_mask & (column > threshold))
        for column in features.T
        for threshold in np.unique(column[row_mask])
    ]
    valid_splits = [
        split
        for split in candidate_splits
        if min(child.sum() for child in split) >= min_leaf_size
    ]
    best_split = max(
        valid_splits, key=lambda split: sum(map(score_fn, split)), default=None
    )
    if (
        not depth
        or not best_split
        or sum(map(score_fn, best_split)) <= score_fn(row_mask) + 1e-9
    ):
        return [row_mask]
    return [
        leaf
        for child in best_split
        for leaf in leaves_by_brute_force(
            features, child, score_fn, depth - 1, min_leaf_size
        )
    ]


def best_first_leaves(features, score_fn, max_depth, max_leaves, min_leaf_size):
    """Split the highest-gain leaf first, trying every feature and threshold; return each leaf's row mask and depth."""

    def evaluate_leaf(row_mask, depth):
        children = leaves_by_brute_force(
            features, row_mask, score_fn, int(depth != max_depth), min_leaf_size
        )
        return (
            sum(map(score_fn, children)) - score_fn(row_mask),
            row_mask,
            depth,
            children,
        )

    leaves = [evaluate_leaf(np.ones(len(features), bool), 0)]
    while len(leaves) < max_leaves and max(gain for gain, *_ in leaves) > 0:
        *leaves, (_, _, depth, children) = sorted(leaves, key=lambda entry: entry[0])
        leaves += [evaluate_leaf(child, depth + 1) for child in children]
    return [(row_mask, depth) for _, row_mask, depth, _ in leaves]


def reference_boosting(pdf, columns, rounds, *tree_params):
    """Run Newton boosting with learning rate 0.3; return the class probabilities and the maximum leaf depth."""
    one_hot_labels = pd.get_dummies(pdf["label"]).to_numpy()
    max_leaf_depth = 0
    sample_weight = one_hot_labels @ [1.0, 1.7, 3.1]
    scores = np.tile(np.log(sample_weight @ one_hot_labels), (len(pdf), 1))
    for _ in range(rounds):
        probs = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        for class_idx, (prob, y_true) in enumerate(zip(probs.T, one_hot_labels.T)):
            gradient, hessian = sample_weight * (
                prob - y_true
            ), 2 * sample_weight * prob * (1 - prob)
            for leaf_mask, depth in best_first_leaves(
                pdf[columns].to_numpy(),
                lambda mask: gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1),
                *tree_params
            ):
                scores[leaf_mask, class_idx] -= (
                    0.3 * gradient[leaf_mask].sum() / (hessian[leaf_mask].sum() + 1)
                )
                max_leaf_depth = max(max_leaf_depth, depth)
    return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True), max_leaf_depth


def expected_value(nodes, node_id, exam, coalition):
    node = nodes[node_id]
    if node.left_id == node_id:
        return np.array([node.p1, node.p2, node.p3])
    if node.feature in coalition:
        next_node_id = (
            node.left_id if exam[node.feature] <= node.threshold else node.right_id
        )
        return expected_value(nodes, next_node_id, exam, coalition)
    children = (node.left_id, node.right_id)
    return (
        sum(
            nodes[child].cover * expected_value(nodes, child, exam, coalition)
            for child in children
        )
        / node.cover
    )


def shapley_by_brute_force(tree, exam):
    nodes = {node.node_id: node for node in tree.itertuples()}
    features = sorted(set(tree["feature"]) - {""})
    coalitions = [
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in itertools.combinations(features, size)
    ]
    coalition_values = {
        coalition: expected_value(
            nodes, tree["node_id"][tree["cover"].idxmax()], exam, coalition
        )
        for coalition in coalitions
    }
    shap_values = {name: np.zeros(3) for name in FEATURES} | {
        "base": coalition_values[frozenset()]
    }
    for coalition, feature in itertools.product(coalitions, features):
        if feature not in coalition:
            inverse_weight = len(features) * math.comb(
                len(features) - 1, len(coalition)
            )
            shap_values[feature] += (
                coalition_values[coalition | {feature}] - coalition_values[coalition]
            ) / inverse_weight
    return pd.DataFrame(shap_values).T.sort_index()


def test_shap_values_sum_to_probabilities_and_importance_is_mean_abs_shap(
    spark, hostile_dir
):
    attributions = to_pandas(scoring.forest_attributions(spark, hostile_dir))
    predictions = to_pandas(
        scoring.forest_probabilities(spark, hostile_dir), "row_id"
    ).dropna()
    assert len(attributions) == 18 * len(predictions)
    np.testing.assert_allclose(
        attributions.groupby("row_id")[SHAP_COLUMNS].sum(),
        predictions[["p1", "p2", "p3"]],
        atol=1e-12,
    )

    importances = to_pandas(scoring.attribution_importance(spark, hostile_dir), "place")
    mean_abs_shap = (
        attributions[SHAP_COLUMNS]
        .abs()
        .groupby(attributions["feature"])
        .mean()
        .loc[importances["feature"]]
    )
    np.testing.assert_allclose(
        importances[["mean_abs_1", "mean_abs_2", "mean_abs_3"]],
        mean_abs_shap,
        atol=1e-12,
    )
    np.testing.assert_allclose(
        importances["importance"],
        sorted(mean_abs_shap.sum(axis=1), reverse=True),
        atol=1e-12,
    )
    assert set(importances["n"]) == {len(predictions)} and set(
        importances["feature"]
    ) == set(FEATURES)
