"""Grow unpruned decision trees on a single task's rows, vectorised over all open nodes of several trees."""

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foldwise.models.trees import Trees
from foldwise.operators.parcels import compress, decompress

# Bits per field in the packed sort key of (node index, value rank, row position).
_ROW_BITS = 21
MAX_ROWS = 2**_ROW_BITS
# Small trees are batched so that each step processes about this many values.
_VALUES_PER_BATCH = 2**17


class GrownTrees(Trees):
    """Trees in which each right child is stored directly after its left sibling.

    Serialisation omits the unused split fields of leaves, which halves the size.
    """

    def __reduce__(self) -> tuple:
        is_split = self.left != self.right
        feature = self.feature[is_split].astype(np.min_scalar_type(self.feature.max()))
        packed = (
            self.left[is_split],
            feature,
            self.threshold[is_split],
            self.gain[is_split],
        )
        return _unpack_trees, (self.roots, np.packbits(is_split), packed, self.values)

    def to_bytes(self) -> bytes:
        """Serialise only the packed arrays, without pickle, so loading saved trees cannot execute code."""
        _, (roots, bits, packed, values) = self.__reduce__()
        buffer = io.BytesIO()
        np.savez(buffer, roots, bits, *packed, values)
        return compress(buffer.getvalue())

    @staticmethod
    def from_bytes(buffer: pa.Buffer) -> "GrownTrees":
        roots, bits, *packed, values = np.load(
            io.BytesIO(decompress(buffer)), allow_pickle=False
        ).values()
        return _unpack_trees(roots, bits, packed, values)


def _unpack_trees(
    roots: np.ndarray, bits: np.ndarray, packed: tuple, values: np.ndarray
) -> GrownTrees:
    n_nodes = len(values)
    is_split = np.unpackbits(bits, count=n_nodes).astype(bool)
    left = np.arange(n_nodes, dtype=np.int32)
    feature, threshold, gain = (
        np.zeros(n_nodes, dtype) for dtype in (np.int32, float, np.float32)
    )
    left[is_split], feature[is_split], threshold[is_split], gain[is_split] = packed
    return GrownTrees(roots, left, left + is_split, feature, threshold, gain, values)


def downcast_features(x: np.ndarray) -> np.ndarray:
    """Cast to uint8 if that is lossless (e.g. for pixels), otherwise to float32."""
    as_uint8 = x.clip(0, 255).astype(np.uint8)
    return as_uint8 if (as_uint8 == x).all() else x.astype(np.float32)


@dataclass(frozen=True)
class Sample:
    """Rank-encoded training rows. `ranks` (feature x row) holds each value's index in its feature's distinct `levels`.

    Each row adds its `amount` to one `column` of a node's values: 1 to its class column for classification, or its
    label to the single column for regression.
    """

    features: np.ndarray
    ranks: np.ndarray
    levels: np.ndarray
    first_level: np.ndarray
    labels: np.ndarray
    column: np.ndarray
    amount: np.ndarray
    n_columns: int

    @classmethod
    def of(cls, x: np.ndarray, labels: np.ndarray, n_classes: int | None) -> "Sample":
        """Build a sample, dropping constant features (the first is kept if all are constant).

        Without `n_classes`, the labels are treated as regression targets.
        """
        is_varying = x.min(axis=0) < x.max(axis=0)
        features = np.flatnonzero(is_varying) if is_varying.any() else np.zeros(1, int)
        columns = np.ascontiguousarray(x.T[features])
        if x.dtype == np.uint8:
            levels, ranks = [np.arange(256)] * len(features), columns
        else:
            levels = [np.unique(values) for values in columns]
            ranks = np.array(
                [np.searchsorted(*pair) for pair in zip(levels, columns)], np.int32
            )
        offsets = np.cumsum([0, *map(len, levels)])
        targets = (
            (labels.astype(int), np.ones(len(x)))
            if n_classes
            else (np.zeros(len(x), int), labels.astype(float))
        )
        return cls(
            features,
            ranks,
            np.concatenate(levels).astype(float),
            offsets,
            labels,
            *targets,
            n_classes or 1
        )


def grow_trees(
    sample: Sample,
    n_trees: int,
    tries: int,
    rng: np.random.Generator,
    extra_trees: bool = False,
) -> Trees:
    """Grow trees by Gini impurity or squared error until every leaf is pure or its rows have identical features.

    Each node picks the best threshold among `tries` random features, sampling more if all are constant. Each tree is
    trained on a bootstrap sample or, with `extra_trees`, on all rows using one random threshold per feature.
    """
    n_rows, tries = len(sample.labels), min(tries, len(sample.features))
    if extra_trees:
        weights = np.ones((n_trees, n_rows))
    else:
        weights = np.array(
            [
                np.bincount(rng.integers(n_rows, size=n_rows), minlength=n_rows)
                for _ in range(n_trees)
            ],
            float,
        )
    batches = np.array_split(
        weights, min(n_trees, math.ceil(n_trees * n_rows * tries / _VALUES_PER_BATCH))
    )
    return GrownTrees.joined(
        [
            _TreeBuilder(sample, batch, tries, rng, extra_trees).finish()
            for batch in batches
        ]
    )


def grow_subtree(
    sample: Sample,
    weights: np.ndarray,
    tries: int,
    rng: np.random.Generator,
    extra_trees: bool = False,
) -> GrownTrees:
    """Grow a single tree as in `grow_trees`, using precomputed sample weights."""
    return _TreeBuilder(
        sample, weights[None], min(tries, len(sample.features)), rng, extra_trees
    ).finish()


class _TreeBuilder:
    """Builds a batch of trees. `node`, `row` and `weight` list the rows of all open nodes, sorted by node."""

    def __init__(
        self,
        sample: Sample,
        weights: np.ndarray,
        tries: int,
        rng: np.random.Generator,
        extra_trees: bool,
    ):
        self.sample = sample
        self.tries = tries
        self.random = rng
        self.extra = extra_trees
        self.node, self.row = np.nonzero(weights)
        self.weight = weights[self.node, self.row]
        self.trees = len(weights)
        self.size = len(weights)
        max_nodes = 2 * len(self.row)
        n_features = len(sample.features)
        self.left, self.right = np.tile(np.arange(max_nodes, dtype=np.int32), (2, 1))
        self.feature, self.tried = np.zeros((2, max_nodes), np.int32)
        self.threshold = np.zeros(max_nodes)
        self.gain = np.zeros(max_nodes)
        self.values = np.zeros((max_nodes, sample.n_columns))
        # Each node scans the shuffled features with its own offset and coprime stride, sampling without replacement.
        self.order = rng.permutation(n_features)
        self.start = rng.integers(n_features, size=max_nodes)
        self.stride = rng.choice(
            np.flatnonzero(np.gcd(np.arange(n_features + 1), n_features) == 1),
            max_nodes,
        )

    def finish(self) -> GrownTrees:
        while self._close_finished_nodes():
            self._split_open_nodes()
        arrays = (
            self.left,
            self.right,
            self.feature,
            self.threshold,
            self.gain.astype(np.float32),
            self.values,
        )
        return GrownTrees(
            np.arange(self.trees, dtype=np.int32),
            *(array[: self.size].copy() for array in arrays)
        )

    def _open_nodes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the open nodes, the start offset of each node's rows, and each row's index into those nodes."""
        is_first = np.diff(self.node, prepend=-1) != 0
        return self.node[is_first], np.flatnonzero(is_first), np.cumsum(is_first) - 1

    def _close_finished_nodes(self) -> bool:
        """Record the open nodes' values and close those that cannot be split. Return whether any remain open."""
        sample, (nodes, starts, node_idx) = self.sample, self._open_nodes()
        bins = node_idx * sample.n_columns + sample.column[self.row]
        labels = sample.labels[self.row]
        sums = np.bincount(
            bins, self.weight * sample.amount[self.row], len(nodes) * sample.n_columns
        )
        self.values[nodes] = (
            sums.reshape(len(nodes), -1) / np.bincount(node_idx, self.weight)[:, None]
        )
        is_impure = np.minimum.reduceat(labels, starts) < np.maximum.reduceat(
            labels, starts
        )
        self._keep((is_impure & (self.tried[nodes] < len(self.order)))[node_idx])
        return len(self.row) > 0

    def _split_open_nodes(self) -> None:
        sample, (nodes, starts, node_idx) = self.sample, self._open_nodes()
        draw_numbers = self.tried[nodes] + np.arange(self.tries)[:, None]
        sampled_features = self.order[
            (self.start[nodes] + self.stride[nodes] * draw_numbers) % len(self.order)
        ]
        self.tried[nodes] += self.tries
        ranks = sample.ranks.take(
            (sampled_features * sample.ranks.shape[1]).take(node_idx, axis=1) + self.row
        )
        if self.extra:
            values = sample.levels[
                sample.first_level[sampled_features][:, node_idx] + ranks
            ]
            thresholds = self.random.uniform(
                *(
                    ufunc.reduceat(values, starts, axis=1)
                    for ufunc in (np.minimum, np.maximum)
                )
            )
            ranks = values > thresholds[:, node_idx]
        split_idx, best_draw, left_rank, right_rank, gain = self._best_cuts(
            ranks, nodes, node_idx
        )

        parents = nodes[split_idx]
        best_features = sampled_features[best_draw, split_idx]
        low, high = (
            sample.levels[sample.first_level[best_features] + rank]
            for rank in (left_rank, right_rank)
        )
        self.threshold[parents] = (
            thresholds[best_draw, split_idx] if self.extra else (low + high) / 2
        )
        self.feature[parents], self.gain[parents] = sample.features[best_features], gain
        self.left[parents], self.right[parents] = (
            self.size + np.arange(2 * len(split_idx)).reshape(-1, 2).T
        )
        self.size += 2 * len(split_idx)
        # A node with no valid split still points to itself, so it keeps its rows for the next feature draw.
        draw_by_node, left_rank_by_node = np.zeros((2, len(nodes)), int)
        draw_by_node[split_idx], left_rank_by_node[split_idx] = best_draw, left_rank
        goes_right = (
            ranks[draw_by_node[node_idx], np.arange(len(node_idx))]
            > left_rank_by_node[node_idx]
        )
        self.node = np.where(goes_right, self.right[self.node], self.left[self.node])
        self._keep(np.argsort(self.node, kind="stable"))

    def _best_cuts(
        self, ranks: np.ndarray, nodes: np.ndarray, node_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each splittable node's index, best feature draw, ranks on either side of the split, and gain.

        Rows are sorted into runs with the same draw, node and rank. Each run's sums are centred on its node's values,
        so a single cumulative sum over all runs returns to zero at every node boundary.
        """
        keys = np.left_shift(ranks, _ROW_BITS, dtype=np.int64)
        keys |= node_idx << 2 * _ROW_BITS | np.arange(len(node_idx))
        keys.sort(axis=1)
        row_pos = keys.ravel() & MAX_ROWS - 1
        keys = keys.ravel() >> _ROW_BITS
        is_first = np.append(True, keys[1:] != keys[:-1])
        is_first[:: len(node_idx)] = True
        run_starts = np.flatnonzero(is_first)
        run_idx = np.cumsum(is_first) - 1
        run_draw = run_starts // len(node_idx)
        run_node = keys[run_starts] >> _ROW_BITS
        run_rank = keys[run_starts] & MAX_ROWS - 1

        sample = self.sample
        run_weights = np.bincount(run_idx, self.weight[row_pos])
        bin_offsets = sample.column[self.row] * len(run_starts)
        amounts = self.weight * sample.amount[self.row]
        sums = np.bincount(
            bin_offsets[row_pos] + run_idx,
            amounts[row_pos],
            sample.n_columns * len(run_starts),
        ).reshape(-1, len(run_starts))
        squared_deviation = sum(
            np.cumsum(column_sums - means[run_node] * run_weights) ** 2
            for column_sums, means in zip(sums, self.values[nodes].T)
        )
        node_weights = np.bincount(node_idx, self.weight)
        right_weights = (
            run_draw * node_weights.sum()
            + node_weights.cumsum()[run_node]
            - run_weights.cumsum()
        )
        candidates = np.flatnonzero(right_weights)
        parent_weights = node_weights[run_node[candidates]]
        gains = (
            squared_deviation[candidates]
            * parent_weights
            / (right_weights[candidates] * (parent_weights - right_weights[candidates]))
        )

        best_gains = np.zeros(len(nodes))
        np.maximum.at(best_gains, run_node[candidates], gains)
        best_runs = candidates[gains == best_gains[run_node[candidates]]]
        split_idx, first = np.unique(run_node[best_runs], return_index=True)
        return (
            split_idx,
            run_draw[best_runs[first]],
            run_rank[best_runs[first]],
            run_rank[best_runs[first] + 1],
            best_gains[split_idx],
        )

    def _keep(self, indexer: np.ndarray) -> None:
        self.node, self.row, self.weight = (
            self.node[indexer],
            self.row[indexer],
            self.weight[indexer],
        )
