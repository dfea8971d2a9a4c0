import pickle
from functools import reduce
from operator import add

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from foldwise import runtime
from foldwise.models.exact_classifiers import Penalty, fit_logistic
from foldwise.models.growth import Sample, grow_subtree, grow_trees
from foldwise.models.large_trees import LargeForest
from foldwise.models.moments import Moments
from foldwise.models.pasting import fit_sample_trees
from foldwise.models.small_trees import TreeLimits, fit_pruned_trees
from foldwise.operators.blocks import training_set
from tests import brute_force
from tests.support import make_examples_df


@pytest.fixture(scope="module")
def ring(spark):
    """Return a training DataFrame, test features and test labels for points inside or outside a circle."""
    x = np.random.default_rng(0).normal(size=(1200, 2))
    labels = (np.square(x).sum(axis=1) > 1.4).astype(int)
    return make_examples_df(spark, x[:800], labels[:800]), x[800:], labels[800:]


def test_merging_moments_is_numerically_stable_for_large_means():
    x = np.random.default_rng(1).normal(1e8, [1, 0, 3], (90, 3))
    merged = reduce(add, map(Moments.of, np.split(x, [1, 30])))
    assert_allclose(merged.covariance, np.cov(x.T, bias=True), rtol=1e-6)
    assert not merged.scatter[1].any()


def test_unregularized_logistic_weights_are_finite_on_separable_data(spark):
    x = np.array([[-2.0, -2], [-1, -1], [1, 1], [3, 3]])
    labels = np.array([0, 0, 1, 1])
    model = fit_logistic(make_examples_df(spark, x, labels, 2), [Penalty(0)])[0]
    assert (
        np.isfinite(model.weights).all()
        and model.predict(x)[:, 0].tolist() == labels.tolist()
    )


@pytest.mark.parametrize("n_classes", [3, None])
def test_nodes_split_on_max_gain_until_pure(n_classes):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3)).round(1)
    labels = rng.integers(3, size=300)
    tree = grow_trees(Sample.of(x, labels, n_classes), 1, 3, np.random.default_rng(0))
    targets = np.eye(3)[labels] if n_classes else labels[:, None]

    def compute_impurity(indices):
        return len(indices) * targets[indices].var(axis=0).sum()

    def compute_gain(indices, feature, threshold):
        left_mask = x[indices, feature] <= threshold
        return (
            compute_impurity(indices)
            - compute_impurity(indices[left_mask])
            - compute_impurity(indices[~left_mask])
        )

    def verify_splits_and_get_depth(node, indices):
        assert_allclose(tree.values[node], targets[indices].mean(axis=0))
        gains = [
            compute_gain(indices, feature, value)
            for feature in range(3)
            for value in np.unique(x[indices, feature])[:-1]
        ]
        if tree.left[node] == node:
            assert not gains or not compute_impurity(indices)
            return 0
        assert_allclose(
            [
                tree.gain[node],
                compute_gain(indices, tree.feature[node], tree.threshold[node]),
            ],
            max(gains),
            1e-6,
            1e-9,
        )
        left_mask = x[indices, tree.feature[node]] <= tree.threshold[node]
        return 1 + max(
            verify_splits_and_get_depth(tree.left[node], indices[left_mask]),
            verify_splits_and_get_depth(tree.right[node], indices[~left_mask]),
        )

    assert (
        verify_splits_and_get_depth(0, np.random.default_rng(0).integers(300, size=300))
        > 8
    )


@pytest.mark.parametrize("n_classes", [3, None])
def test_distributed_node_splits_match_in_memory_tree(spark, n_classes):
    class UnweightedForest(LargeForest):
        def _weights(self, chunk, tree):
            return np.ones(len(chunk.x))

    rng = np.random.default_rng(10)
    x = rng.integers(1000, size=(600, 3)) / 8
    labels = np.digitize(x[:, 0] + x[:, 1] + rng.normal(0, 20, 600), [100, 150])
    df = make_examples_df(spark, x, labels).selectExpr(
        "0 AS trial", "id", "label", "features", "bigint(5 * id) AS draw"
    )
    distributed_tree = UnweightedForest(1, 3, n_classes, 250, 0).fit(df, [0])[0]
    in_memory_tree = grow_subtree(Sample.of(x, labels, n_classes), np.ones(600), 3, rng)
    for depth in range(2):
        actual_nodes = distributed_tree.leaves(x, depth)
        expected_nodes = in_memory_tree.leaves(x, depth)
        for name in ("feature", "threshold", "gain", "values"):
            assert_allclose(
                getattr(distributed_tree, name)[actual_nodes],
                getattr(in_memory_tree, name)[expected_nodes],
                1e-6,
            )


def test_tree_serialization_is_compact_and_lossless():
    x = np.random.default_rng(8).normal(size=(500, 4))
    trees = grow_trees(
        Sample.of(x, x.sum(axis=1), None), 5, 2, np.random.default_rng(0)
    )
    for name, array in vars(pickle.loads(pickle.dumps(trees))).items():
        assert_array_equal(array, getattr(trees, name), strict=True)
    assert runtime.estimate_model_bytes(trees) < 17 * len(trees.left)


def test_tree_fit_on_aggregated_counts_matches_best_first_reference(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 3)).round(1)
    labels = rng.integers(2, size=300)
    x[:100] = x[0]
    tree = fit_pruned_trees(make_examples_df(spark, x, labels), [TreeLimits(7, 4)])[
        0
    ].grown
    impurity = 2 * labels.var() - tree.gain[tree.best_splits(7, 4)].sum() / len(x)
    assert impurity == pytest.approx(brute_force.greedy_tree_impurity(x, labels, 7, 4))


def test_pruned_trees_handle_multiclass_labels_and_constant_features(spark):
    rows = [(0, i // 3, [float(i)]) for i in range(9)] + [
        (1, label, [5.0]) for label in (0, 2, 2)
    ]
    df = spark.createDataFrame(rows, "trial int, label int, features array<double>")
    models = fit_pruned_trees(df, [TreeLimits(3, 5), TreeLimits(1, 5)])
    x = np.array([[-9.0], [4.0], [99.0]])
    assert_array_equal(models[0].predict(x), [[0, 0], [1, 0], [2, 0]])
    assert (models[1].predict(x) == 2).all()


def test_sample_trees_match_best_first_reference_when_sample_covers_table(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 2)).round(1)
    labels = rng.integers(2, size=80)
    probabilities = fit_sample_trees(
        make_examples_df(spark, x, labels), TreeLimits(6, 3), 2, 3, 100, seed=0
    ).mean_values(x)
    assert np.mean(2 * probabilities.prod(axis=1)) == pytest.approx(
        brute_force.greedy_tree_impurity(x, labels, 6, 3)
    )
