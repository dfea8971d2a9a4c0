"""Decision trees stored as node arrays, so one fitted tree can be evaluated under different size limits."""

import heapq
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

import numpy as np


@dataclass(frozen=True)
class Trees:
    """The nodes of one or more trees. A row goes `left` if its `feature` is at most the `threshold`.

    A leaf is its own left and right child. `values` holds each node's class proportions or mean label, and
    `gain` holds the decrease in row-weighted impurity from its split.
    """

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    values: np.ndarray

    @classmethod
    def joined(cls, forests: Sequence["Trees"]) -> "Trees":
        offsets = np.cumsum([0, *(len(forest.left) for forest in forests)])

        def concat_field(name: str) -> np.ndarray:
            shifts = (
                offsets
                if name in ("roots", "left", "right")
                else np.zeros_like(offsets)
            )
            return np.concatenate(
                [
                    getattr(forest, name) + int(shift)
                    for forest, shift in zip(forests, shifts)
                ]
            )

        return cls(*(concat_field(field.name) for field in fields(cls)))

    @classmethod
    def unsplit(cls, values: np.ndarray) -> "Trees":
        """Create a single-leaf tree for each row of `values`."""
        nodes = np.arange(len(values), dtype=np.int32)
        return cls(
            nodes,
            nodes,
            nodes,
            *(np.zeros(len(nodes), dtype) for dtype in (np.int32, float, np.float32)),
            values,
        )

    def leaves(
        self,
        x: np.ndarray,
        depth: float = math.inf,
        start_nodes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the node per tree (axis 0) and row (axis 1) after up to `depth` steps from the roots or `start_nodes`."""
        nodes = (
            np.repeat(self.roots, len(x))
            if start_nodes is None
            else start_nodes.flatten()
        )
        flat_x, active = x.ravel(), np.arange(len(nodes))
        row_offsets = active % max(len(x), 1) * x.shape[1]
        while depth > 0 and len(active):
            parents = nodes[active]
            goes_right = (
                flat_x[row_offsets + self.feature[parents]] > self.threshold[parents]
            )
            nodes[active] = children = np.where(
                goes_right, self.right[parents], self.left[parents]
            )
            active = active[children != parents]
            row_offsets = row_offsets[children != parents]
            depth = depth - 1
        return nodes.reshape(len(self.roots), len(x))

    def mean_values(self, x: np.ndarray) -> np.ndarray:
        """Average each row's leaf values over the trees, giving class probabilities or a regression estimate."""
        return self.values.take(self.leaves(x), axis=0).mean(axis=0)

    def best_splits(self, max_leaves: int, max_depth: int) -> list[int]:
        """Return the nodes of the first tree that best-first growth would split under these limits."""

        def get_split(node: int) -> tuple | None:
            return (
                None
                if self.left[node] == node
                else (self.gain[node], self.left[node], self.right[node])
            )

        return grow_best_first(self.roots[0], get_split, max_leaves, max_depth)


def grow_best_first(
    root: int, get_split: Callable[[int], tuple | None], max_leaves: int, max_depth: int
) -> list[int]:
    """Repeatedly split the node with the highest gain until the leaf limit is reached, and return the split nodes.

    `get_split(node)` returns `(gain, left, right)`, or None if the node cannot be split.
    """
    heap, split_nodes = [], []

    def push_candidate(node: int, depth: int) -> None:
        if depth < max_depth and (split := get_split(node)):
            heapq.heappush(heap, (-split[0], node, depth, split[1:]))

    push_candidate(root, 0)
    while heap and len(split_nodes) + 1 < max_leaves:
        _, node, depth, children = heapq.heappop(heap)
        split_nodes.append(node)
        for child in children:
            push_candidate(child, depth + 1)
    return split_nodes
