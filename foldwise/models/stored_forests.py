"""Forests stored as a DataFrame of subtrees, because the size of a full tree grows with the training data.

Only the small upper trees are kept on the driver. They route each row to its subtrees, and the subtree outputs
are aggregated by the row's source chunk.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from foldwise.features.stages import DataclassTransformer
from foldwise.models.growth import GrownTrees, downcast_features
from foldwise.models.large_trees import batch_trees
from foldwise.models.trees import Trees
from foldwise.operators.blocks import merge_summaries, coalesce_batches, with_trial
from foldwise.operators.matrices import from_arrow, to_arrow
from foldwise.operators.parcels import serialize, deserialize
from foldwise.runtime import (
    broadcast_model,
    checkpoint,
    default_parallelism,
    trigger_shuffle_cleanup,
    ship_package,
    create_small_df,
)

SUBTREES_SCHEMA = "trial int, tries int, node int, first_tree int, trees binary"
# Maximum stored size of a bundle of full trees that share one copy of the rows. Row shards are about the same size.
BUNDLE_BYTES = 32 * 2**20
_CHUNK_ROWS = 2**14
_SHARD_KEY = ["trial", "tries", "node", "shard"]
_PREDICTIONS_SCHEMA = "chunk bigint, tries int, first_tree int, part binary"


@dataclass(frozen=True)
class UpperTrees:
    """The `upper` trees keyed by trial and feature count (0 for the default). `rows` is a trial's training row count."""

    upper: dict[tuple[int, int], Trees]
    candidates: tuple[tuple, ...]
    regression: bool
    rows: int

    @property
    def depths(self) -> list[float]:
        return sorted({depth for _, depth, _ in self.candidates})

    @property
    def counts(self) -> list[int]:
        return sorted({n_trees for n_trees, *_ in self.candidates})

    def answers(
        self, leaf_key: tuple, subtrees: Trees | None, x: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node values reached by one upper leaf's rows, and indices into them by tree, depth and row."""
        trial, max_features, node = leaf_key
        upper = self.upper[trial, max_features]
        path = [node]
        while path[0] >= len(upper.roots):
            path.insert(
                0, np.flatnonzero((upper.left == path[0]) | (upper.right == path[0]))[0]
            )
        if subtrees is None:
            subtrees = Trees.unsplit(upper.values[[node]])
        nodes = subtrees.leaves(x, 0)
        current_depth = len(path) - 1
        nodes_by_depth = []
        for depth in self.depths:
            if depth < len(path) - 1:
                nodes_by_depth.append(np.full_like(nodes, depth))
            else:
                nodes = subtrees.leaves(x, depth - current_depth, nodes)
                current_depth = depth
                nodes_by_depth.append(nodes + len(path))
        unique_nodes, value_indices = np.unique(
            np.stack(nodes_by_depth, axis=1), return_inverse=True
        )
        path_nodes, subtree_nodes = np.split(
            unique_nodes, [np.searchsorted(unique_nodes, len(path))]
        )
        values = np.vstack(
            [upper.values[path][path_nodes], subtrees.values[subtree_nodes - len(path)]]
        )
        return values, value_indices.astype(np.min_scalar_type(len(unique_nodes)))

    def sums(self, n_rows: int, outputs: Iterator[tuple]) -> dict[int, np.ndarray]:
        """Sum a chunk's subtree outputs per feature count, bucketed between consecutive candidate tree counts."""
        tree_counts = self.counts
        depths = self.depths
        sums = {}
        for max_features, first_tree, row_indices, values, value_indices in outputs:
            if max_features not in sums:
                sums[max_features] = np.zeros(
                    (len(tree_counts), n_rows, len(depths), values.shape[1])
                )
            for tree, indices in enumerate(value_indices, first_tree):
                sums[max_features][
                    np.searchsorted(tree_counts, tree, "right"), row_indices
                ] += values.take(indices.T, axis=0)
        return sums

    def predictions(self, sums: dict[int, np.ndarray]) -> np.ndarray:
        """Compute each candidate's predictions for a chunk from the `sums` of all trees."""
        tree_counts, depths = self.counts, self.depths
        for bucket_sums in sums.values():
            bucket_sums.cumsum(axis=0, out=bucket_sums)
        predictions = []
        for n_trees, depth, max_features in self.candidates:
            total = sums[max_features or 0][
                tree_counts.index(n_trees), :, depths.index(depth)
            ]
            predictions.append(
                total[:, 0] / n_trees if self.regression else total.argmax(axis=1)
            )
        return np.column_stack(predictions)


@dataclass(eq=False)
class StoredForests(DataclassTransformer):
    """The forests of all trials. As a transformer, it replaces `features` with the first candidate's `prediction`."""

    tops: UpperTrees
    subtrees: DataFrame

    def _transform(self, df: DataFrame) -> DataFrame:
        return (
            self.predict_rows(df)
            .withColumn("prediction", F.col("predictions")[0])
            .drop("predictions")
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Run `predict_rows` on a small in-memory feature matrix, using the first trial's forests."""
        input_table = pa.table(
            {"id": np.arange(len(x)), "features": to_arrow(x, pa.list_(pa.float64()))}
        )
        result = (
            self.predict_rows(self.subtrees.sparkSession.createDataFrame(input_table))
            .toArrow()
            .sort_by("id")
        )
        return from_arrow(result["predictions"].combine_chunks())

    def predict_rows(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `predictions`, one per candidate, using the forests of each row's trial."""
        spark = df.sparkSession
        upper_trees = self.tops
        passthrough_schema = df.drop("features").schema
        ship_package(spark)
        trees_per_bundle = self._trees_per_bundle()

        def split_into_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for trial, batch in (
                entry
                for trial_batches in coalesce_batches(batches)
                for entry in trial_batches.items()
            ):
                for start in range(0, len(batch), _CHUNK_ROWS):
                    chunk = batch.slice(start, _CHUNK_ROWS)
                    x = _downcast_lossless(from_arrow(chunk["features"]))
                    passthrough = chunk.select(passthrough_schema.names).take(
                        np.arange(len(chunk))
                    )
                    metadata = {
                        "trial": pa.array([trial], pa.int32()),
                        "size": [len(x)],
                        "bytes": [x.nbytes],
                    }
                    yield pa.record_batch(
                        metadata
                        | {"x": [serialize(x)], "rest": [serialize(passthrough)]}
                    )

        def aggregate_predictions(partials: pa.Table) -> pa.Table:
            feature_counts, first_trees, payloads = (
                partials.sort_by("first_tree")
                .select(["tries", "first_tree", "part"])
                .columns
            )
            passthrough = deserialize(payloads[0])
            tree_partials = zip(feature_counts[1:], first_trees[1:], payloads[1:])
            if trees_per_bundle > 1:
                sums = reduce(
                    merge_summaries,
                    (deserialize(payload) for *_, payload in tree_partials),
                )
            else:
                outputs = (
                    (max_features.as_py(), first_tree.as_py(), *deserialize(payload))
                    for max_features, first_tree, payload in tree_partials
                )
                sums = upper_trees.sums(len(passthrough), outputs)
            predictions = to_arrow(
                upper_trees.predictions(sums), pa.list_(pa.float64())
            )
            return pa.table(passthrough.append_column("predictions", predictions))

        chunks_df = with_trial(df).mapInArrow(
            split_into_chunks,
            "trial int, size bigint, bytes bigint, x binary, rest binary",
        )
        chunks_df = checkpoint(
            chunks_df.withColumn("chunk", F.monotonically_increasing_id())
        )
        trial_stats = (
            chunks_df.groupBy("trial")
            .agg(F.sum("size"), F.sum("bytes"), F.sum(F.length("x")), F.count("*"))
            .collect()
        )
        _, n_rows, n_bytes, n_serialized_bytes, n_chunks = zip(
            *trial_stats or [(0, 1, 1, 1, 1)]
        )
        partial_dfs = [
            chunks_df.selectExpr(
                "chunk", "0 AS tries", "-1 AS first_tree", "rest AS part"
            )
        ]
        n_trees = max(len(upper.roots) for upper in upper_trees.upper.values())
        for tree_batch in (
            tree_batches := batch_trees(
                math.ceil(n_trees / trees_per_bundle), sum(n_bytes)
            )
        ):
            if trees_per_bundle > 1:
                partial_dfs.append(
                    self._bundle_sums(
                        chunks_df,
                        tree_batch,
                        trees_per_bundle,
                        math.ceil(max(n_serialized_bytes) / BUNDLE_BYTES),
                    )
                )
            else:
                partial_dfs.append(
                    self._answers(
                        chunks_df,
                        tree_batch,
                        math.ceil(max(n_rows) / max(upper_trees.rows, _CHUNK_ROWS)),
                    )
                )
            if len(tree_batches) > 1:
                trigger_shuffle_cleanup(spark)
        grouped = (
            reduce(DataFrame.union, partial_dfs)
            .repartition(max(default_parallelism(spark), sum(n_chunks)), "chunk")
            .groupBy("chunk")
        )
        return grouped.applyInArrow(
            aggregate_predictions,
            StructType(
                [
                    *passthrough_schema,
                    StructField("predictions", ArrayType(DoubleType())),
                ]
            ),
        )

    def _trees_per_bundle(self) -> int:
        """Return how many trees to bundle per copy of the rows. Trees with a common upper tree already share a copy."""
        if not all(isinstance(upper, GrownTrees) for upper in self.tops.upper.values()):
            return 1
        tree_sizes_df = self.subtrees.groupBy("trial", "tries", "first_tree").agg(
            F.sum(F.length("trees")).alias("size")
        )
        return max(
            BUNDLE_BYTES // (tree_sizes_df.agg(F.max("size")).first()[0] or 1), 1
        )

    def _bundle_sums(
        self, chunks_df: DataFrame, bundles: range, trees_per_bundle: int, n_shards: int
    ) -> DataFrame:
        """Compute each chunk's partial `sums` for the given bundles of `trees_per_bundle` full trees."""
        spark = chunks_df.sparkSession
        group_keys = ["trial", "tries", "bundle", "shard"]
        model_broadcast = broadcast_model(spark, self.tops)

        def score_bundle(queries: pa.Table, subtree_table: pa.Table) -> pa.Table:
            partials = []
            if len(queries):
                upper_trees, (trial, max_features, bundle) = model_broadcast.value, (
                    queries[name][0].as_py() for name in group_keys[:3]
                )
                upper = upper_trees.upper[trial, max_features]
                roots = range(
                    bundle * trees_per_bundle, (bundle + 1) * trees_per_bundle
                )
                node_payloads = zip(
                    subtree_table["node"].to_pylist(), subtree_table["trees"]
                )
                subtrees = {
                    node: GrownTrees.from_bytes(payload.as_buffer())
                    for node, payload in node_payloads
                    if payload.is_valid
                }
                for x in map(deserialize, queries["x"]):
                    outputs = (
                        (
                            max_features,
                            tree,
                            row_indices,
                            *upper_trees.answers(
                                (trial, max_features, node),
                                subtrees.get(node),
                                x[row_indices],
                            ),
                        )
                        for tree in roots[: len(upper.roots) - roots.start]
                        for node, row_indices in _route_to_leaves(
                            upper, range(tree, tree + 1), x
                        )
                    )
                    partials.append(serialize(upper_trees.sums(len(x), outputs)))
            result_columns = {
                "first_tree": queries["bundle"],
                "part": pa.array(partials, pa.binary()),
            }
            return pa.table(
                {"chunk": queries["chunk"], "tries": queries["tries"]} | result_columns
            )

        bundle_keys = [
            (*forest_key, bundle)
            for forest_key in self.tops.upper
            for bundle in bundles
        ]
        bundle_keys_df = F.broadcast(
            create_small_df(spark, bundle_keys, "trial int, tries int, bundle int")
        )
        query_side = chunks_df.selectExpr(
            "trial", "chunk", f"int(pmod(xxhash64(chunk), {n_shards})) AS shard", "x"
        )
        subtree_side = self.subtrees.withColumn(
            "bundle", F.expr(f"int(first_tree DIV {trees_per_bundle})")
        ).join(bundle_keys_df, group_keys[:3])
        subtree_side = subtree_side.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        )
        n_partitions = max(default_parallelism(spark), 2 * len(bundle_keys) * n_shards)
        query_side, subtree_side = (
            side.repartition(n_partitions, *group_keys).groupBy(group_keys)
            for side in (query_side.join(bundle_keys_df, "trial"), subtree_side)
        )
        return checkpoint(
            query_side.cogroup(subtree_side).applyInArrow(
                score_bundle, _PREDICTIONS_SCHEMA
            )
        )

    def _answers(self, chunks_df: DataFrame, roots: range, n_shards: int) -> DataFrame:
        """Evaluate the subtrees under `roots`. Each subtree's rows are split into `n_shards` to bound group size."""
        spark = chunks_df.sparkSession
        model_broadcast = broadcast_model(spark, self.tops)

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for trial, chunk, shard, payload in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                x = deserialize(payload)
                for (
                    forest_trial,
                    max_features,
                ), upper in model_broadcast.value.upper.items():
                    for node, row_indices in (
                        _route_to_leaves(upper, roots, x)
                        if forest_trial == trial.as_py()
                        else ()
                    ):
                        key_columns = (
                            pa.array([key], pa.int32())
                            for key in (forest_trial, max_features, node, shard.as_py())
                        )
                        leaf_payload = serialize(
                            (
                                row_indices.astype(np.uint16),
                                np.asfortranarray(x[row_indices]),
                            )
                        )
                        yield pa.record_batch(
                            dict(
                                zip(_SHARD_KEY, key_columns),
                                chunk=[chunk.as_py()],
                                part=[leaf_payload],
                            )
                        )

        def score_subtrees(queries: pa.Table, subtree_table: pa.Table) -> pa.Table:
            first_tree, partials = 0, []
            if len(queries):
                leaf_key = tuple(queries[name][0].as_py() for name in _SHARD_KEY[:3])
                first_tree = subtree_table["first_tree"][0].as_py()
                payload = subtree_table["trees"][0]
                subtrees = (
                    GrownTrees.from_bytes(payload.as_buffer())
                    if payload.is_valid
                    else None
                )
                for row_indices, x in map(deserialize, queries["part"]):
                    partials.append(
                        serialize(
                            (
                                row_indices,
                                *model_broadcast.value.answers(
                                    leaf_key, subtrees, np.ascontiguousarray(x)
                                ),
                            )
                        )
                    )
            result_columns = {
                "first_tree": pa.array([first_tree] * len(partials), pa.int32()),
                "part": pa.array(partials, pa.binary()),
            }
            return pa.table(
                {"chunk": queries["chunk"], "tries": queries["tries"]} | result_columns
            )

        leaves_by_forest = {
            key: _leaves_under(upper, roots) for key, upper in self.tops.upper.items()
        }
        leaf_keys = np.array(
            [(*key, node) for key, nodes in leaves_by_forest.items() for node in nodes],
            np.int32,
        )
        leaf_keys_df = spark.createDataFrame(
            pa.table(list(leaf_keys.T), _SHARD_KEY[:3])
        )
        subtree_side = self.subtrees.join(
            F.broadcast(leaf_keys_df), leaf_keys_df.columns
        )
        subtree_side = subtree_side.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        )
        query_side = chunks_df.selectExpr(
            "trial", "chunk", f"int(pmod(xxhash64(chunk), {n_shards})) AS shard", "x"
        ).mapInArrow(
            route_rows,
            "trial int, tries int, node int, shard int, chunk bigint, part binary",
        )
        n_partitions = max(default_parallelism(spark), len(leaf_keys) * n_shards // 16)
        query_side, subtree_side = (
            side.repartition(n_partitions, *_SHARD_KEY).groupBy(*_SHARD_KEY)
            for side in (query_side, subtree_side)
        )
        return checkpoint(
            query_side.cogroup(subtree_side).applyInArrow(
                score_subtrees, _PREDICTIONS_SCHEMA
            )
        )


def _downcast_lossless(x: np.ndarray) -> np.ndarray:
    downcast = downcast_features(x)
    return downcast if (downcast == x).all() else x


def _leaves_under(upper: Trees, roots: range) -> list[int]:
    nodes = upper.roots[roots.start : roots.stop].tolist()
    for node in nodes:
        if upper.left[node] != node:
            nodes += [upper.left[node], upper.right[node]]
    return [node for node in nodes if upper.left[node] == node]


def _route_to_leaves(
    upper: Trees, roots: range, x: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(leaf, row_indices)` for each leaf under `roots` that receives at least one row."""
    stack = [
        (root, np.arange(len(x))) for root in upper.roots[roots.start : roots.stop]
    ]
    while stack:
        node, row_indices = stack.pop()
        if len(row_indices) and upper.left[node] == node:
            yield int(node), row_indices
        elif len(row_indices):
            goes_right = x[row_indices, upper.feature[node]] > upper.threshold[node]
            stack += [
                (upper.left[node], row_indices[~goes_right]),
                (upper.right[node], row_indices[goes_right]),
            ]
