"""Tests for the flower PCA, classification and clustering jobs against brute-force references."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from fitloom.plans import flowers, species
from tests.support import (
    frame,
    logistic,
    pairwise_squared_distances,
    read_pandas,
    standardized,
    add_intercept_column,
)

MEASURES = list(flowers.MEASURES)
PETALS = list(flowers.PETALS)


def read_valid_flowers(data_dir, measures, labelled=False):
    rows = read_pandas(data_dir, "flowers").sort_values("flower_id")
    rows = rows[np.isfinite(rows[measures]).all(axis=1)]
    return (rows.dropna(subset="species") if labelled else rows).reset_index(drop=True)


def split(data_dir, measures):
    rows = read_valid_flowers(data_dir, measures, labelled=True)
    is_training = (rows.flower_id % 10 >= 3).to_numpy()
    return (
        standardized(rows[measures].to_numpy(), is_training),
        rows.species.to_numpy(),
        is_training,
    )


def most_common(labels):
    return min(Counter(labels).items(), key=lambda pair: (-pair[1], pair[0]))


def vote(query, points, labels):
    return most_common(
        labels[
            np.argsort(((points - query) ** 2).sum(axis=1).round(9), kind="stable")[:5]
        ]
    )


def squared_error(points, clusters):
    return sum(
        points[clusters == cluster].var(axis=0).sum() * np.sum(clusters == cluster)
        for cluster in set(clusters)
    )


def reference_silhouettes(points, clusters):
    members = clusters[:, None] == np.unique(clusters)
    distance_sums = np.vstack(
        [
            np.sqrt(pairwise_squared_distances(chunk, points)) @ members
            for chunk in np.array_split(points, 20)
        ]
    )
    sizes = members.sum(axis=0)
    intra_dist = distance_sums[members] / np.maximum(members @ sizes - 1, 1)
    inter_dist = np.where(members, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        members @ sizes > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def oriented_axes(covariance):
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1]
    return (
        eigenvalues[::-1],
        axes * np.sign(axes[np.arange(4), np.abs(axes).argmax(axis=1)])[:, None],
    )


@pytest.fixture(scope="module")
def points(data_dir):
    return standardized(read_valid_flowers(data_dir, MEASURES)[MEASURES].to_numpy())


def test_mean_profile(spark, data_dir):
    expected = (
        read_pandas(data_dir, "flowers")
        .replace([np.inf, -np.inf], np.nan)
        .groupby("species")[MEASURES]
        .mean()
        .T
    )
    actual = frame(flowers.species_mean_profile(spark, data_dir), "measure").set_index(
        "measure"
    )
    assert_allclose(actual.loc[MEASURES, expected.columns], expected)


def test_pca_components(spark, data_dir, points):
    eigenvalues, axes = oriented_axes(np.cov(points.T))
    actual = frame(flowers.flower_pca_components(spark, data_dir), "component")
    assert_allclose(actual.eigenvalue, eigenvalues)
    assert_allclose(
        actual.cumulative_pct, 100 * eigenvalues.cumsum() / eigenvalues.sum()
    )
    assert_allclose(actual[MEASURES], axes)


def test_pca_projection(spark, data_dir):
    values = read_valid_flowers(data_dir, MEASURES)[MEASURES].to_numpy()
    expected = (values - values.mean(axis=0)) @ oriented_axes(np.cov(values.T))[1][:3].T
    assert_allclose(
        frame(flowers.flower_pca_projection(spark, data_dir), "flower_id")[
            ["pc1", "pc2", "pc3"]
        ],
        expected,
        atol=1e-10,
    )


def test_scatter_sample(spark, data_dir):
    rows = read_valid_flowers(data_dir, MEASURES).set_index("flower_id")
    actual = frame(
        flowers.flower_scatter_sample(spark, data_dir),
        "flower_id",
        "x_measure",
        "y_measure",
    )
    assert len(actual) == 6 * min(len(rows), 1_000)
    assert set(zip(actual.x_measure, actual.y_measure, strict=True)) == set(
        itertools.combinations(MEASURES, 2)
    )
    assert all(
        (p.x, p.y)
        == (rows.at[p.flower_id, p.x_measure], rows.at[p.flower_id, p.y_measure])
        for p in actual.itertuples()
    )
    assert np.mean(actual.flower_id <= np.median(rows.index)) == pytest.approx(
        0.5, abs=0.06
    )


def test_l1_logistic_matches_proximal_gradient_descent(spark, data_dir):
    features, labels, is_training = split(data_dir, MEASURES)
    classes = np.unique(labels[is_training])
    design = add_intercept_column(features[is_training])
    targets = labels[is_training, None] == classes
    step_size = 0.4 / np.linalg.norm(design, 2) ** 2
    weights = lookahead = np.zeros((5, len(classes)))
    for iteration in range(20_000):
        updated = lookahead - step_size * 10 * design.T @ (
            logistic(design @ lookahead) - targets
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - step_size, 0)
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    probabilities = logistic(add_intercept_column(features) @ weights)

    actual = frame(species.species_l1_logistic(spark, data_dir), "flower_id")
    assert (actual.split == "train").tolist() == is_training.tolist()
    assert np.mean(actual.predicted == classes[probabilities.argmax(axis=1)]) >= 0.999
    assert_allclose(
        actual.probability,
        probabilities.max(axis=1) / probabilities.sum(axis=1),
        atol=2e-3,
    )


def exact_svm_margins(features, signs):
    """Solve the SVM dual by sequential minimal optimisation and return a function mapping features to margins."""
    duals, weights = np.zeros(len(signs)), np.zeros(features.shape[1])
    while True:
        gradient, upper_slack, lower_slack = (
            signs - features @ weights,
            np.maximum(signs, 0) - duals,
            duals - np.minimum(signs, 0),
        )
        i, j = np.argmax(np.where(upper_slack > 1e-12, gradient, -np.inf)), np.argmin(
            np.where(lower_slack > 1e-12, gradient, np.inf)
        )
        if gradient[i] - gradient[j] < 1e-6:
            return lambda rows: rows @ weights + (gradient[i] + gradient[j]) / 2
        direction = features[i] - features[j]
        step_size = min(
            (gradient[i] - gradient[j]) / max(direction @ direction, 1e-12),
            upper_slack[i],
            lower_slack[j],
        )
        duals[[i, j]] += step_size, -step_size
        weights += step_size * direction


def test_linear_svm_matches_dual_solution(spark, data_dir):
    features, labels, is_training = split(data_dir, PETALS)
    votes = pd.DataFrame(0, range(len(labels)), np.unique(labels[is_training]))
    is_support = np.zeros(len(labels), bool)
    for positive_class, negative_class in itertools.combinations(votes.columns, 2):
        in_pair = is_training & np.isin(labels, [positive_class, negative_class])
        signs = np.where(labels == positive_class, 1.0, -1.0)
        margins = exact_svm_margins(features[in_pair], signs[in_pair])(features)
        votes[positive_class] += margins > 0
        votes[negative_class] += margins <= 0
        is_support |= in_pair & (signs * margins <= 1.001)

    actual = frame(species.species_linear_svm(spark, data_dir), "flower_id")
    assert np.mean(actual.predicted == votes.idxmax(axis=1)) >= 0.995
    assert np.mean(actual.is_support == is_support) >= 0.99


def test_knn_matches_brute_force(spark, data_dir, tmp_path):
    features, labels, is_training = split(data_dir, MEASURES)
    x_train = features[is_training]
    y_train = labels[is_training]
    actual = frame(species.species_knn(spark, data_dir, str(tmp_path)), "flower_id")
    assert list(zip(actual.predicted, actual.votes, strict=True)) == [
        vote(query, x_train, y_train) for query in features
    ]
    reported = {
        row.split: row.accuracy
        for row in spark.read.json(str(tmp_path / "accuracy")).collect()
    }
    assert reported == pytest.approx(
        (actual.predicted == actual.species).groupby(actual.split).mean().to_dict()
    )


def test_decision_regions_match_brute_force(spark, data_dir):
    rows = read_valid_flowers(data_dir, PETALS, labelled=True)
    features = standardized(rows[PETALS].to_numpy())
    labels = rows.species.to_numpy()
    axes = [
        np.arange(values.min() - 1, values.max() + 1, 0.02) for values in features.T
    ]
    actual = frame(species.decision_region_grid(spark, data_dir), "x_index", "y_index")
    assert_allclose(actual[["x", "y"]], list(itertools.product(*axes)), atol=1e-9)
    sample = actual.sample(4_000, random_state=0)
    assert sample.predicted.tolist() == [
        vote(query, features, labels)[0] for query in sample[["x", "y"]].to_numpy()
    ]


def test_decision_tree(spark, data_dir, tmp_path):
    actual = frame(
        species.species_decision_tree(spark, data_dir, str(tmp_path)), "flower_id"
    )
    leaf_labels = (
        actual[actual.split == "train"]
        .groupby("leaf_id")
        .species.agg(lambda labels: most_common(labels)[0])
    )
    assert actual.predicted.tolist() == leaf_labels[actual.leaf_id].tolist()
    accuracy = (actual.predicted == actual.species).groupby(actual.split).mean()
    assert accuracy["train"] >= 0.999
    assert accuracy["test"] >= 0.9

    graph = "".join(
        path.read_text() for path in sorted((tmp_path / "tree_graph").glob("part-*"))
    )
    assert graph.startswith("digraph") and graph.endswith("}\n")
    assert (graph.count("entropy ="), graph.count("->")) == (
        2 * len(leaf_labels) - 1,
        2 * len(leaf_labels) - 2,
    )


def assert_named_after_majority(data_dir, actual):
    assert actual.cluster.drop_duplicates().tolist() == [0, 1, 2]
    for cluster, labels in (
        read_valid_flowers(data_dir, MEASURES).species.dropna().groupby(actual.cluster)
    ):
        assert set(actual.matched_species[actual.cluster == cluster]) == {
            most_common(labels)[0]
        }
