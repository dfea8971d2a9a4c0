"""Distributed training of unpruned trees on datasets too large for a single task (based on Panda et al., 2009).

Large nodes are split level by level using aggregates per node, feature and distinct value, so thresholds stay exact.
Once a node's rows fit in one task, they are shuffled to that task and the rest of the subtree is grown locally.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.models.growth import GrownTrees, Sample, downcast_features, grow_subtree
from foldwise.operators.blocks import CHUNK_BYTES, split_by_trial
from foldwise.operators.matrices import from_arrow
from foldwise.operators.parcels import serialize, uncompressed_size, deserialize
from foldwise.runtime import (
    broadcast_model,
    cached,
    check_model_bytes,
    checkpoint,
    default_parallelism,
    trigger_shuffle_cleanup,
    ship_package,
    truncate_plan,
)

# Each tree shuffles its own copy of the rows, so trees are batched once their uncompressed copies exceed this size.
TREE_BATCH_BYTES = 2**33
_BYTE_VALUES = 256
_CHUNKS_SCHEMA = "trial int, size bigint, chunk binary"
_PARTIALS_SCHEMA = "trial int, key array<int>, part binary"
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(18)])


@dataclass
class _Node:
    """A node in the upper levels of a tree.

    `path` is a leading 1 bit followed by one bit per branch from the root. `sums` holds the row count, the total
    weight and the weighted label sums.
    """

    tree: int
    path: int = 1
    sums: np.ndarray | None = None
    is_leaf: bool = False
    left: int = 0
    feature: int = 0
    threshold: float = 0
    gain: float = 0
    # Candidate features, each with the boundaries of the value ranges that are searched in separate groups.
    # With a random threshold, that threshold is the feature's only boundary.
    tried: list[tuple[int, np.ndarray]] = field(default_factory=list)
    # If all features are uint8, their cardinality is low enough to search them together in one group.
    holds_bytes: bool = False


@dataclass(frozen=True)
class LargeForest:
    """Configuration for training a distributed forest.

    If `n_classes` is None, labels are regression targets. If `tries` is None, each split considers sqrt(n_features)
    features. Each tree is trained on a bootstrap sample or, if `extra` is set, on all rows with one random threshold
    per feature.
    """

    trees: int
    tries: int | None
    n_classes: int | None
    task_rows: int
    seed: int
    extra: bool = False

    def fit(self, df: DataFrame, trials: list[int]) -> dict[int, GrownTrees]:
        """Train the forests with `grow` and assemble each one on the driver."""
        upper_trees, subtrees_df = self.grow(df, trials)
        return {
            trial: attach_subtrees(upper, subtrees_df.filter(F.col("trial") == trial))
            for trial, upper in upper_trees.items()
        }

    def grow(
        self, df: DataFrame, trials: list[int]
    ) -> tuple[dict[int, GrownTrees], DataFrame]:
        """Train one forest per trial on cached rows `(trial, id, label, features, draw)`; `draw` is a hash of the id.

        Returns the upper nodes and a DataFrame with the subtree under each of their leaves (null if the leaf
        cannot be split).
        """
        ship_package(df.sparkSession)
        with cached(
            df.filter(F.col("trial").isin(trials)).mapInArrow(
                _pack_chunks, _CHUNKS_SCHEMA
            )
        ) as chunks_df:
            return self._grow(truncate_plan(chunks_df), trials)

    def _grow(
        self, chunks_df: DataFrame, trials: list[int]
    ) -> tuple[dict[int, GrownTrees], DataFrame]:
        trial_nodes = {
            trial: [_Node(tree) for tree in range(self.trees)] for trial in trials
        }
        n_values = chunks_df.agg(F.sum("size")).first()[0]
        spark = chunks_df.sparkSession
        tree_batches = batch_trees(self.trees, 4 * n_values)
        while large_ids := _open_nodes(trial_nodes, self.task_rows):
            stats_df = _aggregate_by_node(
                chunks_df,
                trial_nodes,
                large_ids,
                self._weights,
                self._survey,
                _merge_node_stats,
            )
            for trial in large_ids:
                for (node_id,), (*stats, is_uint8) in _collect_trial_results(
                    stats_df, trial
                ):
                    trial_nodes[trial][node_id].holds_bytes = (
                        is_uint8 and not self.extra
                    )
                    self._draw_features(trial_nodes[trial][node_id], *stats)
            if large_ids := _open_nodes(trial_nodes, self.task_rows):
                splits_df = _aggregate_by_node(
                    chunks_df,
                    trial_nodes,
                    large_ids,
                    self._weights,
                    self._value_sums,
                    _best_split,
                )
                for trial in large_ids:
                    self._split(
                        trial_nodes[trial], _collect_trial_results(splits_df, trial)
                    )
            if len(tree_batches) > 1:
                trigger_shuffle_cleanup(spark)
        pending_ids = _open_nodes(trial_nodes, 0)
        leaves = [
            (trial, i, node.tree)
            for trial, nodes in trial_nodes.items()
            for i, node in enumerate(nodes)
            if node.is_leaf
        ]
        leaves = pa.table(
            list(np.array(leaves, np.int32).reshape(-1, 3).T),
            ["trial", "node", "first_tree"],
        )
        subtree_dfs = [
            spark.createDataFrame(leaves).withColumn(
                "trees", F.lit(None).cast("binary")
            )
        ]
        for trees in tree_batches:
            target_ids = {
                trial: {i for i in ids if trial_nodes[trial][i].tree in trees}
                for trial, ids in pending_ids.items()
            }
            batch_df = _aggregate_by_node(
                chunks_df,
                trial_nodes,
                target_ids,
                self._weights,
                _emit_node_rows,
                self._subtree,
                GrownTrees.to_bytes,
                2,
            )
            subtree_dfs.append(batch_df.selectExpr("trial", "key[0]", "key[1]", "part"))
            if len(tree_batches) > 1:
                trigger_shuffle_cleanup(spark)
        return {
            trial: self._upper(nodes) for trial, nodes in trial_nodes.items()
        }, reduce(DataFrame.union, subtree_dfs)

    def _random(self, node: _Node) -> np.random.Generator:
        return np.random.default_rng([self.seed, node.tree, self.tries or 0, node.path])

    def _weights(self, chunk: "_Chunk", tree: int) -> np.ndarray:
        return np.ones(len(chunk.x)) if self.extra else chunk.weights(tree)

    def _sums(
        self, group_ids: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each group's row count, total weight, and either its weighted label sum or its weight per class."""
        n_outputs = self.n_classes or 1
        counts = np.bincount(group_ids)
        bins, values = (
            (group_ids * n_outputs + labels.astype(int), weights)
            if self.n_classes
            else (group_ids, weights * labels)
        )
        values = np.bincount(bins, values, len(counts) * n_outputs).reshape(
            -1, n_outputs
        )
        return np.column_stack([counts, np.bincount(group_ids, weights), values])

    def _survey(
        self, node: _Node, chunk: "_Chunk", own: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        x, labels = chunk.x[own], chunk.labels[own]
        mins, maxs = (
            np.append(agg_fn(x, axis=0), agg_fn(labels)).astype(float)
            for agg_fn in (np.min, np.max)
        )
        pivots = x[chunk.draws[own] % self.task_rows == 0]
        yield (), (
            self._sums(np.zeros(len(own), int), labels, weights)[0],
            mins,
            maxs,
            pivots,
            x.dtype == np.uint8,
        )

    def _draw_features(
        self,
        node: _Node,
        sums: np.ndarray,
        mins: np.ndarray,
        maxs: np.ndarray,
        pivots: np.ndarray,
    ):
        """Sample from the node's non-constant features. `mins` and `maxs` cover the features, followed by the label."""
        rng, is_varying = self._random(node), mins < maxs
        features = rng.permutation(np.flatnonzero(is_varying[:-1]))[
            : self.tries or math.isqrt(len(mins) - 1)
        ]
        node.sums, node.is_leaf = sums, not (is_varying[-1] and len(features))
        if self.extra:
            thresholds = np.minimum(
                rng.uniform(mins[features], maxs[features]),
                np.nextafter(maxs[features], -np.inf),
            )
            node.tried = list(zip(features, thresholds[:, None]))
        else:
            node.tried = [
                (feature, np.unique(pivots[:, feature])) for feature in features
            ]

    def _value_sums(
        self, node: _Node, chunk: "_Chunk", own: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        """Yield partial aggregates for each candidate feature and value range.

        Each holds the distinct values in the range, their sums, the sums below the range and the next value above it.
        """
        labels = chunk.labels[own]
        if node.holds_bytes:
            features = np.array([feature for feature, _ in node.tried])
            bins = chunk.x.take(
                own[:, None] * chunk.x.shape[1] + features
            ) + _BYTE_VALUES * np.arange(len(features))
            sums = self._sums(
                bins.ravel(),
                labels.repeat(len(features)),
                weights.repeat(len(features)),
            ).ravel()
            nonzero_idx = np.flatnonzero(sums != 0)
            yield (0, 0), (nonzero_idx.astype(np.uint32), sums[nonzero_idx])
            return
        for candidate_idx, (feature, edges) in enumerate(node.tried):
            column = chunk.x[own, feature]
            if self.extra:
                column = np.where(column > edges, np.inf, edges)
            values, group_ids = np.unique(column, return_inverse=True)
            sums = self._sums(group_ids, labels, weights)
            values = np.append(values, np.inf)
            start, sums_below = 0, np.zeros(sums.shape[1])
            for range_idx, stop in enumerate(
                [*np.searchsorted(values[:-1], edges, "right"), len(sums)]
            ):
                yield (candidate_idx, range_idx), (
                    values[start:stop],
                    sums[start:stop],
                    sums_below,
                    values[stop],
                )
                start, sums_below = stop, sums_below + sums[start:stop].sum(axis=0)

    def _split(self, nodes: list[_Node], splits: list[tuple]) -> None:
        best_splits = {}
        for (node_id, candidate_idx, _), split in splits:
            if split and (
                node_id not in best_splits or split[0] > best_splits[node_id][0]
            ):
                best_splits[node_id] = (
                    split if nodes[node_id].holds_bytes else (*split, candidate_idx)
                )
        for node_id, (gain, threshold, left_sums, candidate_idx) in best_splits.items():
            node = nodes[node_id]
            node.left, node.feature, node.threshold, node.gain = (
                len(nodes),
                node.tried[candidate_idx][0],
                threshold,
                gain,
            )
            node.tried = []
            nodes += [
                _Node(node.tree, 2 * node.path, left_sums),
                _Node(node.tree, 2 * node.path + 1, node.sums - left_sums),
            ]

    def _subtree(self, node: _Node, parts: list[tuple]) -> GrownTrees:
        ids, labels, x, weights = map(np.concatenate, zip(*parts))
        order = ids.argsort()
        max_features = self.tries or math.isqrt(x.shape[1])
        sample = Sample.of(x[order], labels[order], self.n_classes)
        return grow_subtree(sample, weights[order], max_features, self._random(node))

    def _upper(self, nodes: list[_Node]) -> GrownTrees:
        left, feature, threshold, gain, sums = (
            np.array([getattr(node, name) for node in nodes])
            for name in ("left", "feature", "threshold", "gain", "sums")
        )
        children = (
            np.where(left > 0, left + side, np.arange(len(nodes))).astype(np.int32)
            for side in (0, 1)
        )
        splits = (
            feature.astype(np.int32),
            threshold.astype(float),
            gain.astype(np.float32),
        )
        return GrownTrees(
            np.arange(self.trees, dtype=np.int32),
            *children,
            *splits,
            sums[:, 2:] / sums[:, 1:2],
        )


def batch_trees(n_trees: int, bytes_per_tree: int) -> list[range]:
    """Split the trees into batches whose row copies total at most `TREE_BATCH_BYTES`, with at least one tree each."""
    batch_size = max(TREE_BATCH_BYTES // max(bytes_per_tree, 1), 1)
    return [
        range(start, min(start + batch_size, n_trees))
        for start in range(0, n_trees, batch_size)
    ]


def collect_subtrees(subtrees_df: DataFrame) -> dict[int, GrownTrees]:
    """Collect one forest's stored subtrees to the driver, ordered by node id."""
    check_model_bytes(
        subtrees_df.agg(F.sum(uncompressed_size("trees"))).first()[0] or 0,
        "forests; keep them stored",
    )
    table = subtrees_df.filter("trees IS NOT NULL").toArrow().sort_by("node")
    return {
        node.as_py(): GrownTrees.from_bytes(payload.as_buffer())
        for node, payload in zip(table["node"], table["trees"])
    }


def attach_subtrees(upper: GrownTrees, subtrees_df: DataFrame) -> GrownTrees:
    """Merge the subtrees into the upper nodes, with each subtree's root replacing the node it was grown from."""
    subtrees = collect_subtrees(subtrees_df)
    merged = GrownTrees.joined([upper, *subtrees.values()])
    source_ids, new_ids = np.tile(np.arange(len(merged.left), dtype=np.int32), (2, 1))
    source_ids[list(subtrees)] = merged.roots[len(upper.roots) :]
    source_ids = np.delete(source_ids, merged.roots[len(upper.roots) :])
    new_ids[source_ids] = np.arange(len(source_ids))
    node_arrays = (
        array[source_ids]
        for array in (merged.feature, merged.threshold, merged.gain, merged.values)
    )
    return GrownTrees(
        upper.roots,
        new_ids[merged.left[source_ids]],
        new_ids[merged.right[source_ids]],
        *node_arrays,
    )


@dataclass(frozen=True)
class _Chunk:
    """A batch of rows from a single trial."""

    ids: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    x: np.ndarray

    def weights(self, tree: int) -> np.ndarray:
        """Return a tree's Poisson bootstrap weights (Oza and Russell, 2001), using SplitMix64 on each row's hash."""
        bits = self.draws.view(np.uint64) + (tree + 1) * 0x9E3779B97F4A7C15 % 2**64
        bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
        bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
        return np.searchsorted(_POISSON_CDF, (bits ^ bits >> 31) / 2.0**64).astype(
            float
        )

    def members(
        self, nodes: list[_Node], target_ids: set[int], weight_fn: Callable
    ) -> Iterator[tuple]:
        """Yield the node id, row indices and row weights of each target node that has rows in this chunk."""
        for tree in sorted({nodes[node_id].tree for node_id in target_ids}):
            weights = weight_fn(self, tree)
            stack = [(tree, np.flatnonzero(weights))]
            while stack:
                node_id, row_idx = stack.pop()
                if len(row_idx) and node_id in target_ids:
                    yield node_id, row_idx, weights[row_idx]
                elif len(row_idx) and (node := nodes[node_id]).left:
                    goes_right = (
                        self.x[row_idx, node.feature].astype(float) > node.threshold
                    )
                    stack += [
                        (node.left, row_idx[~goes_right]),
                        (node.left + 1, row_idx[goes_right]),
                    ]


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into compact, compressed chunks to avoid converting them again for each level and tree batch."""
    buffers, buffered_bytes = defaultdict(list), 0

    def flush() -> Iterator[pa.RecordBatch]:
        for trial in list(buffers):
            chunk = _Chunk(*map(np.concatenate, zip(*buffers.pop(trial))))
            metadata = {"trial": pa.array([trial], pa.int32()), "size": [chunk.x.size]}
            yield pa.record_batch(metadata | {"chunk": [serialize(chunk)]})

    for trial, trial_batch in (
        entry for batch in batches for entry in split_by_trial(batch).items()
    ):
        x = downcast_features(from_arrow(trial_batch["features"]))
        buffers[trial].append(
            [
                *(
                    from_arrow(trial_batch[name]).copy()
                    for name in ("id", "label", "draw")
                ),
                x,
            ]
        )
        if (
            buffered_bytes := buffered_bytes
            + sum(array.nbytes for array in buffers[trial][-1])
        ) >= CHUNK_BYTES:
            yield from flush()
            buffered_bytes = 0
    yield from flush()


def _open_nodes(
    trial_nodes: dict[int, list[_Node]], row_threshold: int
) -> dict[int, set[int]]:
    """Return the ids of unfinished nodes with more than `row_threshold` rows or an unknown size, by trial.

    Trials with no such nodes are omitted.
    """

    def is_open(node: _Node) -> bool:
        return not (node.left or node.is_leaf) and (
            node.sums is None or node.sums[0] > row_threshold
        )

    open_ids = {
        trial: {i for i, node in enumerate(nodes) if is_open(node)}
        for trial, nodes in trial_nodes.items()
    }
    return {trial: ids for trial, ids in open_ids.items() if ids}


def _merge_node_stats(node: _Node, parts: list[tuple]) -> tuple:
    sums, mins, maxs, pivots, is_uint8 = zip(*parts)
    return (
        np.sum(sums, axis=0),
        np.min(mins, axis=0),
        np.max(maxs, axis=0),
        np.concatenate(pivots),
        all(is_uint8),
    )


def _best_split(node: _Node, parts: list[tuple]) -> tuple | None:
    """Find the best split in one value range.

    For a node with uint8 features, search all candidate features and append the best one's index in `node.tried`.
    """
    if not node.holds_bytes:
        return _best_split_in_range(node, parts)
    histograms = np.zeros((len(node.tried), _BYTE_VALUES, len(node.sums)))
    for nonzero_idx, sums in parts:
        histograms.reshape(-1)[nonzero_idx] += sums
    splits = []
    for candidate_idx, sums in enumerate(histograms):
        values = np.flatnonzero(sums[:, 0])
        if split := _best_split_in_range(node, [(values, sums[values], 0, np.inf)]):
            splits.append((*split, candidate_idx))
    return max(splits, key=lambda split: split[0], default=None)


def _best_split_in_range(node: _Node, parts: list[tuple]) -> tuple | None:
    """Return the gain, threshold and left-child sums of the best split after any value in one range."""
    values, sums, sums_below, next_values = zip(*parts)
    values, group_ids = np.unique(np.concatenate(values), return_inverse=True)
    merged_sums = np.column_stack(
        [np.bincount(group_ids, column) for column in np.concatenate(sums).T]
    )
    left_sums = np.sum(sums_below, axis=0) + merged_sums.cumsum(axis=0)
    left_sums = left_sums[left_sums[:, 0] < node.sums[0]]
    if not len(left_sums):
        return None
    left_weight = left_sums[:, 1]
    total_weight = node.sums[1]
    squared_deviation = np.square(
        left_sums[:, 2:] - np.outer(left_weight, node.sums[2:] / total_weight)
    ).sum(axis=1)
    gains = (
        squared_deviation * total_weight / (left_weight * (total_weight - left_weight))
    )
    best_idx = gains.argmax()
    low, high = np.append(values, min(next_values))[best_idx : best_idx + 2]
    return (
        gains[best_idx],
        (low + high) / 2 if high < np.inf else low,
        left_sums[best_idx],
    )


def _emit_node_rows(
    node: _Node, chunk: _Chunk, own: np.ndarray, weights: np.ndarray
) -> Iterator[tuple]:
    # Column-major order compresses better in the shuffle.
    yield (node.tree,), (
        chunk.ids[own],
        chunk.labels[own],
        np.asfortranarray(chunk.x[own]),
        weights,
    )


def _to_partials_batch(
    trial: int, keys: list, parts: list, serialize_fn: Callable = serialize
) -> pa.RecordBatch:
    columns = {
        "trial": pa.array([trial] * len(keys), pa.int32()),
        "key": pa.array(keys, pa.list_(pa.int32())),
    }
    return pa.record_batch(columns | {"part": [serialize_fn(part) for part in parts]})


def _aggregate_by_node(
    chunks_df: DataFrame,
    trial_nodes: dict,
    target_ids: dict[int, set[int]],
    weight_fn: Callable,
    map_fn: Callable,
    merge_fn: Callable,
    serialize_fn: Callable = serialize,
    nodes_per_task: int = 16,
) -> DataFrame:
    """Aggregate each target node's rows in one pass.

    `map_fn` emits keyed partial results for a node's rows in one chunk, and `merge_fn` combines them by key.
    """
    spark = chunks_df.sparkSession
    broadcast_nodes = broadcast_model(spark, trial_nodes)

    def emit_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trial, payload in (
            entry
            for batch in batches
            for entry in zip(batch["trial"].to_pylist(), batch["chunk"])
        ):
            nodes = broadcast_nodes.value[trial]
            chunk = deserialize(payload)
            for node_id, row_idx, weights in chunk.members(
                nodes, target_ids[trial], weight_fn
            ):
                keys, parts = zip(*map_fn(nodes[node_id], chunk, row_idx, weights))
                yield _to_partials_batch(
                    trial, [[node_id, *key] for key in keys], parts
                )

    def merge_partials(group: pa.Table) -> pa.Table:
        trial = group["trial"][0].as_py()
        key = group["key"][0].as_py()
        # Partials arrive in arbitrary order; sort them so floating-point sums are deterministic.
        parts = [deserialize(part) for part in group["part"].sort()]
        return pa.table(
            _to_partials_batch(
                trial,
                [key],
                [merge_fn(broadcast_nodes.value[trial][key[0]], parts)],
                serialize_fn,
            )
        )

    n_partitions = max(
        default_parallelism(spark), sum(map(len, target_ids.values())) // nodes_per_task
    )
    partials_df = (
        chunks_df.filter(F.col("trial").isin(list(target_ids)))
        .mapInArrow(emit_partials, _PARTIALS_SCHEMA)
        .repartition(n_partitions, "trial", "key")
    )
    return checkpoint(
        partials_df.groupBy("trial", "key").applyInArrow(
            merge_partials, _PARTIALS_SCHEMA
        )
    )


def _collect_trial_results(results_df: DataFrame, trial: int) -> list[tuple]:
    """Collect one trial's `(key, result)` pairs, sorted by key."""
    trial_df = results_df.filter(F.col("trial") == trial)
    check_model_bytes(
        trial_df.agg(F.sum(F.length("part"))).first()[0] or 0,
        "forests; grow fewer trees",
    )
    table = trial_df.toArrow()
    results = zip(table["key"].to_pylist(), map(deserialize, table["part"]))
    return sorted(results, key=lambda result: result[0])
