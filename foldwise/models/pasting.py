"""Ensembles of small trees, each fitted to its own small random sample (Breiman, "Pasting small votes", 1999)."""

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.models.small_trees import TreeLimits
from foldwise.models.trees import Trees, grow_best_first
from foldwise.operators.matrices import from_arrow
from foldwise.operators.splits import draw_subsamples
from foldwise.runtime import default_parallelism, ship_package


def fit_sample_trees(
    df: DataFrame,
    limits: TreeLimits,
    n_classes: int,
    n_trees: int,
    sample_size: int,
    seed: int,
) -> Trees:
    """Fit one Gini tree per sample on zero-based labels. Spark draws the samples and fits the trees in parallel."""
    spark = df.sparkSession
    ship_package(spark)

    def fit_sample(sample: pa.Table) -> pa.Table:
        x, labels = (
            from_arrow(sample[name].combine_chunks()) for name in ("features", "label")
        )
        tree = _fit_small_tree(x, np.eye(n_classes)[labels], limits)
        return pa.table(
            {"sample_no": sample["sample_no"][:1], "tree": [pickle.dumps(tree)]}
        )

    samples_df = draw_subsamples(
        df.select("id", "features", "label"), n_trees, sample_size, seed
    )
    grouped = samples_df.repartition(
        min(default_parallelism(spark), n_trees), "sample_no"
    ).groupBy("sample_no")
    trees_df = grouped.applyInArrow(fit_sample, "sample_no int, tree binary")
    return Trees.joined([pickle.loads(tree) for _, tree in sorted(trees_df.collect())])


def _fit_small_tree(
    x: np.ndarray, one_hot_labels: np.ndarray, limits: TreeLimits
) -> Trees:
    node_rows, splits = [np.arange(len(x))], {}

    def split_node(node_id: int) -> tuple | None:
        row_idx = node_rows[node_id]
        best_split = _best_threshold(x[row_idx], one_hot_labels[row_idx])
        if best_split is None:
            return None
        feature, threshold, gain = best_split
        goes_left = x[row_idx, feature] <= threshold
        children = len(node_rows), len(node_rows) + 1
        node_rows.extend([row_idx[goes_left], row_idx[~goes_left]])
        splits[node_id] = (*children, *best_split)
        return gain, *children

    internal_ids = set(grow_best_first(0, split_node, *limits))
    nodes = [
        splits[i] if i in internal_ids else (i, i, 0, 0.0, 0.0)
        for i in range(len(node_rows))
    ]
    class_probs = np.array(
        [one_hot_labels[row_idx].mean(axis=0) for row_idx in node_rows]
    )
    return Trees(np.zeros(1, int), *map(np.array, zip(*nodes)), class_probs)


def _best_threshold(
    x: np.ndarray, one_hot_labels: np.ndarray
) -> tuple[int, float, float] | None:
    """Return the feature, threshold and gain of the best Gini split, searching between all distinct values."""
    totals = one_hot_labels.sum(axis=0)
    if totals.max() == len(x):
        return None
    order = x.argsort(axis=0)
    sorted_values = np.take_along_axis(x, order, axis=0)
    left_counts = one_hot_labels[order[:-1]].cumsum(axis=0)
    n_left = np.arange(1, len(x))[:, None]
    purity = (left_counts**2).sum(axis=2) / n_left + (
        (totals - left_counts) ** 2
    ).sum(axis=2) / (len(x) - n_left)
    purity[sorted_values[1:] == sorted_values[:-1]] = -1
    split_idx, feature = np.unravel_index(purity.argmax(), purity.shape)
    if purity[split_idx, feature] < 0:
        return None
    low, high = sorted_values[split_idx : split_idx + 2, feature]
    return (
        feature,
        min((low + high) / 2, np.nextafter(high, low)),
        purity[split_idx, feature] - totals @ totals / len(x),
    )
