"""Gradient-boosted trees that learn a default direction for missing values at every split (Chen and Guestrin 2016).

Missing values have their own bin. Every threshold is evaluated twice, with that bin on the left and on the right, so
missing values are grouped with values that behave similarly and no imputation is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.scalars import finite_or_null
from fitloom.operators.linalg.blocks import Block, batch_writer, numpy_udf
from fitloom.operators.linear.model import expit
from fitloom.operators.trees.binning import Bins
from fitloom.operators.trees.histograms import (
    MAX_GRID,
    Grid,
    histograms,
    row_weights,
    weighted_rows,
)
from fitloom.operators.validation.examples import TEST_FOLD, training_mask
from fitloom.runtime import collect_bounded

MAX_NODES = 1 << 20
RULE_SCHEMA = (
    "tree_no int, node_no int, row_count bigint, feature string, threshold double, missing_left boolean, "
    "leaf_value double"
)

# A tree is an array of node records. Node n has children 2n and 2n + 1. Leaves and unused slots have feature -1.
_NODE_DTYPE = np.dtype(
    [
        ("feature", int),
        ("threshold", float),
        ("missing_left", bool),
        ("value", float),
        ("rows", int),
    ]
)
_TREES_PER_CHECKPOINT = 10


def features_with_nan(names: Sequence[str]) -> Column:
    """Assemble the columns into an array, replacing null and non-finite values with NaN."""
    return F.array(
        *[
            F.coalesce(finite_or_null(F.col(name).cast("double")), F.lit(np.nan))
            for name in names
        ]
    )


def _empty_tree(depth: int) -> np.ndarray:
    return np.full(2 << depth, np.array((-1, np.nan, False, 0.0, -1), _NODE_DTYPE))


def _leaf_indices(tree: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row reaches."""
    nodes = np.ones(len(features), int)
    rows = np.arange(len(features))
    while (is_split := (split_features := tree["feature"][nodes]) >= 0).any():
        values = features[rows, split_features]
        goes_left = np.where(
            np.isnan(values),
            tree["missing_left"][nodes],
            values <= tree["threshold"][nodes],
        )
        nodes = np.where(is_split, 2 * nodes + ~goes_left, nodes)
    return nodes


def _predict_margins(trees: Sequence[np.ndarray], features: np.ndarray) -> np.ndarray:
    return sum(
        (tree["value"][_leaf_indices(tree, features)] for tree in trees),
        np.zeros(len(features)),
    )


@dataclass(frozen=True, eq=False)
class MissingAwareTrees:
    """Boosted trees fitted on the feature columns in `names`."""

    names: Sequence[str]
    trees: Sequence[np.ndarray]

    def probability(self) -> Column:
        """Return the class 1 probability for any DataFrame with the feature columns. Missing values are allowed."""
        trees = self.trees
        features = features_with_nan(self.names).cast("array<double>")
        return numpy_udf(
            lambda values: expit(_predict_margins(trees, values)), "double"
        )(features)

    def rules(self, spark: SparkSession) -> DataFrame:
        """Export the trees as one `RULE_SCHEMA` row per node.

        Node n routes a row to node 2n if its value is at most the threshold, or is missing and `missing_left` is set.
        """
        all_nodes = np.array(self.trees)
        tree_no, node_no = np.nonzero(all_nodes["rows"] >= 0)
        nodes = all_nodes[tree_no, node_no]
        is_leaf = nodes["feature"] < 0
        columns = {
            "tree_no": tree_no + 1,
            "node_no": node_no,
            "row_count": nodes["rows"],
            "feature": np.array([*self.names, None])[nodes["feature"]],
            "threshold": nodes["threshold"],
            "missing_left": np.where(is_leaf, None, nodes["missing_left"]),
            "leaf_value": np.where(is_leaf, nodes["value"], np.nan),
        }
        return spark.createDataFrame(
            pa.table(batch_writer(RULE_SCHEMA)(columns)), RULE_SCHEMA
        )

    @classmethod
    def from_rules(cls, rules: DataFrame) -> MissingAwareTrees:
        """Rebuild the model from the output of `rules`."""
        nodes = collect_bounded(rules, MAX_NODES, "nodes of boosted trees")
        names = sorted({node.feature for node in nodes} - {None})
        depth = max(node.node_no for node in nodes).bit_length()
        trees = [_empty_tree(depth) for _ in range(max(node.tree_no for node in nodes))]
        for node in nodes:
            split = (
                (names.index(node.feature), node.threshold, node.missing_left)
                if node.feature
                else (-1, np.nan, 0)
            )
            trees[node.tree_no - 1][node.node_no] = (
                *split,
                node.leaf_value or 0.0,
                node.row_count,
            )
        return cls(names, trees)


@dataclass(frozen=True)
class MissingAwareBoosting:
    """Gradient boosting with log loss and an initial margin of 0. Per node, G sums label - p and H sums p * (1 - p).

    A node takes the split with the largest gain in total G^2 / (H + l2), provided the gain exceeds `min_gain` and both
    children have an H of at least `min_curvature`. The leaf value is rate * G / (H + l2). Without `max_bins`, every
    threshold is evaluated.
    """

    rounds: int = 100
    depth: int = 3
    rate: float = 0.3
    l2: float = 1.0
    min_gain: float = 1e-6
    min_curvature: float = 1.0
    max_bins: int | None = None
    max_grid: int = MAX_GRID

    def fit(self, examples: DataFrame, names: Sequence[str]) -> MissingAwareTrees:
        """Fit on the training rows of `examples`, whose features must come from `features_with_nan(names)`."""
        trees, num_checkpointed = [], 0
        with weighted_rows(examples, self.max_grid, self.max_bins) as (rows, bins):
            for _ in range(self.rounds):
                if (
                    len(trees) - num_checkpointed
                    >= (1 if isinstance(rows, Grid) else _TREES_PER_CHECKPOINT)
                    and bins.width
                ):
                    rows.update(partial(_with_margins, bins, trees[num_checkpointed:]))
                    num_checkpointed = len(trees)
                tree = _empty_tree(self.depth)
                tree["rows"][1] = 0
                for level in range(self.depth if bins.width else 0):
                    sums = rows.reduce(
                        partial(
                            _level_histograms,
                            bins,
                            trees[num_checkpointed:],
                            tree,
                            level,
                        )
                    )
                    for offset in np.flatnonzero(
                        tree["rows"][1 << level : 2 << level] >= 0
                    ):
                        self._split(tree, (1 << level) + offset, sums[:, offset], bins)
                trees.append(tree)
        return MissingAwareTrees(names, trees)

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self.l2)

    def _make_leaf(self, tree: np.ndarray, node: int, sums: np.ndarray) -> None:
        tree["value"][node], tree["rows"][node] = self.rate * sums[0] / (
            sums[1] + self.l2
        ), round(sums[2])

    def _split(self, tree: np.ndarray, node: int, sums: np.ndarray, bins: Bins) -> None:
        """Apply the node's best split, if any, given G, H and the row count per feature and bin."""
        feature_histograms = np.split(sums, np.cumsum(bins.sizes + 1)[:-1], axis=1)
        totals = feature_histograms[0].sum(axis=1)
        best_gain = self.min_gain
        self._make_leaf(tree, node, totals)
        for feature, histogram in enumerate(feature_histograms):
            # Axes: statistic, missing-value direction, threshold. The last threshold splits missing from non-missing.
            left = histogram[:, None, :-1].cumsum(axis=2) + histogram[
                :, -1, None, None
            ] * [[0], [1]]
            right = totals[:, None, None] - left
            is_allowed = np.minimum(left[1], right[1]) >= self.min_curvature
            gains = np.where(
                is_allowed,
                self._worth(left) + self._worth(right) - self._worth(totals),
                -np.inf,
            )
            missing_left, cut = np.unravel_index(gains.argmax(), gains.shape)
            if gains[missing_left, cut] > best_gain:
                best_gain = gains[missing_left, cut]
                children = (left[:, missing_left, cut], right[:, missing_left, cut])
                # If this node saw no missing values in training, default to the child with more rows.
                tree["missing_left"][node] = (
                    missing_left
                    if histogram[2, -1]
                    else children[0][2] >= children[1][2]
                )
                tree["feature"][node], tree["threshold"][node] = (
                    feature,
                    bins.tops[feature][cut],
                )
                for child, child_sums in enumerate(children, 2 * node):
                    self._make_leaf(tree, child, child_sums)


def _representative_features(bins: Bins, block: Block) -> np.ndarray:
    """Decode the block's bin codes into values that follow the same path through every tree as the originals."""
    edges_and_codes = zip(bins.tops, block["codes"].T, strict=True)
    return np.column_stack(
        [np.append(edges, np.nan)[codes] for edges, codes in edges_and_codes]
    )


def _with_margins(bins: Bins, recent: Sequence[np.ndarray], block: Block) -> Block:
    return block | {
        "margins": block.get("margins", 0.0)
        + _predict_margins(recent, _representative_features(bins, block))
    }


def _level_histograms(
    bins: Bins, recent: Sequence[np.ndarray], tree: np.ndarray, level: int, block: Block
) -> np.ndarray:
    """Compute G, H and the row count per bin for each node at the given level."""
    node_offsets = _leaf_indices(tree, _representative_features(bins, block)) - (
        1 << level
    )
    weights = row_weights(block) * training_mask(block, TEST_FOLD) * (node_offsets >= 0)
    p = expit(_with_margins(bins, recent, block)["margins"])
    values = ((block["label"] == 1) - p) * weights, p * (1 - p) * weights, weights
    return histograms(
        block["codes"], np.maximum(node_offsets, 0), 1 << level, values, bins.sizes + 1
    )
