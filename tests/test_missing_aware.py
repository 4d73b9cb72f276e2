"""Tests for boosted trees with a learned direction for missing values, against an exhaustive split search per node."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitloom.operators.trees.missing_aware import (
    MissingAwareBoosting,
    MissingAwareTrees,
)
from fitloom.runtime import local_table
from tests.support import make_examples, frame, logistic


def verify_trees(rules, feature_names, features, labels, is_training, depth=3):
    """Validate every tree node and return the margins for all rows."""
    margins, splits = np.zeros(len(labels)), []
    for values in features.T:
        left_masks = (
            values <= np.unique(values[is_training & ~np.isnan(values)])[:, None]
        )
        splits += [left_masks, left_masks | np.isnan(values)]
    splits = np.vstack(splits).astype(float)

    def score_node(sums):
        return sums[..., 0] ** 2 / (sums[..., 1] + 1)

    def compute_gain(left_sums, node_sums):
        is_valid = np.minimum(left_sums, node_sums - left_sums)[..., 1] >= 1
        return np.where(
            is_valid,
            score_node(left_sums)
            + score_node(node_sums - left_sums)
            - score_node(node_sums),
            0,
        )

    def verify_node(tree, node_no, row_mask, derivatives):
        node = tree.loc[node_no]
        node_derivatives = derivatives * (row_mask & is_training)[:, None]
        node_sums = node_derivatives.sum(axis=0)
        best_gain = compute_gain(splits @ node_derivatives, node_sums).max()
        assert node.row_count == (row_mask & is_training).sum()
        if node.feature is None:
            assert best_gain <= 2e-6 or node_no.bit_length() == depth + 1
            assert node.leaf_value == pytest.approx(
                0.3 * node_sums[0] / (node_sums[1] + 1)
            )
            margins[row_mask] += node.leaf_value
            return 1
        values = features[:, feature_names.index(node.feature)]
        left_mask = np.where(
            np.isnan(values), bool(node.missing_left), values <= node.threshold
        )
        assert compute_gain(left_mask @ node_derivatives, node_sums) > max(
            best_gain - 1e-6, 1e-6
        ) and np.isnan(node.leaf_value)
        children = enumerate([row_mask & left_mask, row_mask & ~left_mask], 2 * node_no)
        return 1 + sum(verify_node(tree, *child, derivatives) for child in children)

    for _, tree in rules.set_index("node_no").groupby("tree_no"):
        p = logistic(margins)
        assert verify_node(
            tree, 1, np.ones(len(p), bool), np.column_stack([labels - p, p * (1 - p)])
        ) == len(tree)
    return margins


@pytest.mark.parametrize(
    ("like_high_values", "max_grid", "rounds"), [(True, 0, 11), (False, 10_000, 3)]
)
def test_missing_values_are_routed_to_branch_with_matching_labels(
    spark, like_high_values, max_grid, rounds
):
    features = np.column_stack([np.arange(300.0), np.full(300, np.nan)])
    features[::5, 0] = np.nan
    labels = np.where(np.isnan(features[:, 0]), like_high_values, features[:, 0] > 201)
    estimator = MissingAwareBoosting(rounds, depth=2, max_grid=max_grid)
    rules_df = estimator.fit(
        make_examples(spark, features, labels), ["x", "never"]
    ).rules(spark)
    nodes = frame(rules_df, "tree_no", "node_no")
    assert tuple(nodes.iloc[0][["feature", "threshold", "missing_left"]]) == (
        "x",
        201.5,
        not like_high_values,
    )
    verify_trees(nodes, ["x", "never"], features, labels, np.ones(300, bool), depth=2)

    test_df = local_table(
        spark,
        [(None,), (np.nan,), (-np.inf,), (1e9 if like_high_values else -1e9,)],
        "x double",
    )
    assert (
        len(
            set(
                test_df.select(
                    MissingAwareTrees.from_rules(rules_df).probability()
                ).collect()
            )
        )
        == 1
    )


def test_splits_missing_from_non_missing_values(spark):
    features = np.where(np.arange(100) % 2, np.nan, np.arange(100.0))[:, None]
    model = MissingAwareBoosting(rounds=1).fit(
        make_examples(spark, features, np.arange(100) % 2), ["x"]
    )
    assert [row[2:6] for row in model.rules(spark).collect()] == [
        (100, "x", 98, False),
        *[(50, None, None, None)] * 2,
    ]


def test_empty_input_produces_zero_valued_leaves(spark):
    rules_df = (
        MissingAwareBoosting(rounds=2)
        .fit(make_examples(spark, np.zeros((0, 1))), ["x"])
        .rules(spark)
    )
    assert [
        (row.tree_no, row.row_count, row.leaf_value) for row in rules_df.collect()
    ] == [(1, 0, 0), (2, 0, 0)]
    assert (
        spark.range(1)
        .select(MissingAwareTrees.from_rules(rules_df).probability())
        .first()[0]
        == 0.5
    )
