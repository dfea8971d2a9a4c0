"""Leaf-limited decision trees, trained on class counts aggregated over all rows.

Spark counts the rows of each class in a grid of quantile bins. Later passes read only those counts, which stay small
regardless of the row count when there are few features. Each pass covers all trials and evaluates only the nodes that
some candidate may still split. Every candidate is then derived by pruning the single resulting tree.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.models.trees import Trees, grow_best_first
from foldwise.operators.blocks import (
    Block,
    map_blocks,
    sample_distinct,
    sum_blocks,
    with_trial,
)
from foldwise.runtime import cached, checkpoint, partition_count

# Bin thresholds are quantiles of a hash-based sample with this many distinct rows per bin.
SAMPLE_ROWS_PER_BIN = 40


class TreeLimits(NamedTuple):
    max_leaves: int
    max_depth: int


@dataclass(frozen=True)
class PrunedTrees:
    """A fitted tree and the class predicted after pruning, for each node and candidate."""

    grown: Trees
    classes: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.classes[self.grown.leaves(x)[0]]


def fit_pruned_trees(
    rows: DataFrame, candidates: Sequence[TreeLimits], bins: int = 256
) -> dict[int, PrunedTrees]:
    """Fit best-first Gini trees on zero-based labels, subject to limits on leaf count and depth.

    All rows are counted, including duplicates, and the result does not depend on row order or partitioning.
    """
    with cached(with_trial(rows).select("trial", "label", "features")) as train_df:
        samples = sample_distinct(train_df, SAMPLE_ROWS_PER_BIN * bins, seed=0)
        thresholds = {
            trial: _compute_bin_thresholds(sample["features"], bins)
            for trial, sample in samples.items()
        }
        binned_df = map_blocks(
            train_df, _bin_features, thresholds, "features array<int>"
        )
        counts_df = checkpoint(binned_df.groupBy("trial", "label", "features").count())
    n_classes = int(counts_df.agg(F.max("label")).first()[0]) + 1
    n_partitions = partition_count(counts_df)

    builders = {trial: _TreeBuilder() for trial in thresholds}
    while pending_ids := {
        trial: node_ids
        for trial, builder in builders.items()
        if (node_ids := builder.wanted(candidates))
    }:
        frontiers = {
            trial: (builders[trial].tree(), np.array(node_ids))
            for trial, node_ids in pending_ids.items()
        }
        counts = sum_blocks(
            counts_df,
            _class_counts,
            (frontiers, bins, n_classes),
            partitions=n_partitions,
        )
        for trial, node_ids in pending_ids.items():
            for node_id, node_counts in zip(node_ids, counts[trial], strict=True):
                builders[trial].examine(node_id, node_counts)

    def build_pruned_trees(tree: Trees, bin_thresholds: np.ndarray) -> PrunedTrees:
        tree = replace(tree, threshold=bin_thresholds[tree.feature, tree.threshold])
        return PrunedTrees(
            tree,
            np.column_stack(
                [_classes_after_pruning(tree, limits) for limits in candidates]
            ),
        )

    return {
        trial: build_pruned_trees(builder.tree(), thresholds[trial])
        for trial, builder in builders.items()
    }


class _Node(NamedTuple):
    left: int
    right: int
    feature: int = 0
    last_left_bin: int = 0
    gain: float = 0.0


class _TreeBuilder:
    """Builds one trial's tree incrementally, with bin indices as thresholds. A node is a leaf until it is evaluated."""

    def __init__(self):
        self.nodes = [_Node(0, 0)]
        self.counts = [np.ones(1)]
        self.examined = set()

    def tree(self) -> Trees:
        class_probs = np.array([counts / counts.sum() for counts in self.counts])
        return Trees(np.zeros(1, int), *map(np.array, zip(*self.nodes)), class_probs)

    def wanted(self, candidates: Sequence[TreeLimits]) -> list[int]:
        """Return the ids of the nodes that must still be evaluated before every candidate's splits are final."""
        visited_ids = set()

        def get_split(node_id: int) -> tuple | None:
            visited_ids.add(node_id)
            node = self.nodes[node_id]
            return None if node.left == node_id else (node.gain, node.left, node.right)

        for limits in candidates:
            grow_best_first(0, get_split, *limits)
        return sorted((visited_ids | {0}) - self.examined)

    def examine(self, node_id: int, counts: np.ndarray) -> None:
        """Find and apply a node's best split, if any, given its counts by feature, bin and class."""
        self.examined.add(node_id)
        left_counts = counts.cumsum(axis=1)
        self.counts[node_id] = totals = left_counts[0, -1]
        child_counts = np.stack([left_counts, totals - left_counts])
        child_sizes = child_counts.sum(axis=3)
        purity = np.where(
            child_sizes.all(axis=0),
            ((child_counts**2).sum(axis=3) / np.maximum(child_sizes, 1)).sum(axis=0),
            0,
        )
        if np.count_nonzero(totals) > 1 and purity.any():
            feature, last_left_bin = np.unravel_index(purity.argmax(), purity.shape)
            gain = purity.max() - totals @ totals / totals.sum()
            left, right = len(self.nodes), len(self.nodes) + 1
            self.nodes[node_id] = _Node(left, right, feature, last_left_bin, gain)
            self.nodes += [_Node(left, left), _Node(right, right)]
            self.counts += list(child_counts[:, feature, last_left_bin].copy())


def _compute_bin_thresholds(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return upper bin edges with shape (features, bins). Each is the midpoint of two adjacent values, or infinity."""
    thresholds = np.full((sample.shape[1], bins), np.inf)
    for edges, values in zip(thresholds, sample.T):
        distinct_values, counts = np.unique(values, return_counts=True)
        split_idx = np.arange(len(distinct_values) - 1)
        if len(distinct_values) > bins:
            split_idx = np.intersect1d(
                split_idx,
                np.searchsorted(
                    counts.cumsum(), np.arange(1, bins) * len(values) / bins
                ),
            )
        low = distinct_values[split_idx]
        high = distinct_values[split_idx + 1]
        edges[: len(split_idx)] = np.clip(
            low / 2 + high / 2, low, np.nextafter(high, low)
        )
    return thresholds


def _bin_features(
    block: Block, thresholds: Mapping[int, np.ndarray]
) -> list[np.ndarray]:
    return [
        np.column_stack(
            list(map(np.searchsorted, thresholds[block.trial], block["features"].T))
        )
    ]


def _class_counts(block: Block, state: tuple) -> np.ndarray | None:
    """Count rows by frontier node, feature, bin and class."""
    frontiers, bins, n_classes = state
    if block.trial not in frontiers:
        return None
    (tree, node_ids), x = frontiers[block.trial], block["features"].astype(int)
    leaves = tree.leaves(x)[0]
    in_frontier = np.isin(leaves, node_ids)
    frontier_idx = np.searchsorted(node_ids, leaves[in_frontier, None])
    labels = block["label"][in_frontier, None].astype(int)
    counts = np.zeros((len(node_ids), x.shape[1], bins, n_classes))
    np.add.at(
        counts,
        (frontier_idx, np.arange(x.shape[1]), x[in_frontier], labels),
        block["count"][in_frontier, None],
    )
    return counts


def _classes_after_pruning(tree: Trees, limits: TreeLimits) -> np.ndarray:
    classes = tree.values.argmax(axis=1)
    keep_split = np.zeros(len(tree.left), bool)
    keep_split[tree.best_splits(*limits)] = True
    level_ids = tree.roots
    while len(level_ids := level_ids[tree.left[level_ids] != level_ids]):
        pruned_ids = level_ids[~keep_split[level_ids]]
        classes[tree.left[pruned_ids]] = classes[tree.right[pruned_ids]] = classes[
            pruned_ids
        ]
        level_ids = np.append(tree.left[level_ids], tree.right[level_ids])
    return classes
