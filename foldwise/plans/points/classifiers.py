"""Point classification with a decision tree, a majority-vote tree ensemble and k-nearest neighbours."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import sql
from foldwise.models.pasting import fit_sample_trees
from foldwise.models.selection import ACCURACY, fit_trials, score_trials
from foldwise.models.small_trees import TreeLimits, fit_pruned_trees
from foldwise.models.trees import Trees
from foldwise.neighbors.exact import exact_neighbors
from foldwise.neighbors.predictions import votes
from foldwise.operators import metrics
from foldwise.operators.blocks import Block, map_blocks
from foldwise.operators.splits import assign_contiguous_folds
from foldwise.operators.trials import build_cv_trials
from foldwise.plans.points import table
from foldwise.plans.points.table import POINTS, SAMPLE_SIZE, N_SUBSAMPLES, SEED
from foldwise.runtime import cached, create_small_df, ensure_parallelism
from foldwise.sources.outputs import Outputs

# Search grid in tie-breaking order, and size limits for the tree that is reported as decision rules.
PARAM_GRID = [
    TreeLimits(leaves, depth) for depth in range(3, 30, 2) for leaves in range(5, 30, 2)
]
SMALL_TREE_LIMITS = TreeLimits(max_leaves=15, max_depth=5)
N_FOLDS = 5
N_NEIGHBORS = 5


def evaluate_tree_ensemble(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune a decision tree and compare it with a majority-vote ensemble of 1,000 trees fitted on 100 points each.

    Both use the tuned hyperparameters and are evaluated on a 20% holdout. Writes and returns `predictions`.
    Also writes `accuracy` for the single tree, the average ensemble member and the majority vote.
    """
    outputs = Outputs.at(spark, output, "point-trees")
    with cached(ensure_parallelism(table.read_valid(spark, source))) as points:
        split_df = table.with_holdout(points).select("id", "label", "split", "features")
        train = split_df.filter("split = 'train'")
        train_folds = assign_contiguous_folds(train, N_FOLDS, stratify=["label"])
        trees, encoded = fit_trials(
            train_folds,
            None,
            build_cv_trials(N_FOLDS, refit=True),
            fit_pruned_trees,
            PARAM_GRID,
        )
        best_idx = ACCURACY.best(
            np.mean(
                list(
                    score_trials(encoded.filter("held_out"), trees, ACCURACY).values()
                ),
                axis=0,
            )
        )
        ensemble = fit_sample_trees(
            train, PARAM_GRID[best_idx], 2, N_SUBSAMPLES, SAMPLE_SIZE, SEED
        )

        with_params = split_df.withColumns(
            {
                name: F.lit(limit)
                for name, limit in PARAM_GRID[best_idx]._asdict().items()
            }
        )
        test = map_blocks(
            with_params.filter("split = 'test'"),
            _predict_tree_and_votes,
            (trees[N_FOLDS], best_idx, ensemble),
            "tree_prediction int, votes int",
        )
        test = test.withColumn(
            "vote_prediction", F.expr(f"int(2 * votes > {N_SUBSAMPLES})")
        )
        all_points = test.unionByName(
            with_params.filter("split = 'train'").drop("features"),
            allowMissingColumns=True,
        )
        predictions = outputs.table("predictions", all_points)
    accuracy = predictions.filter("split = 'test'").agg(
        metrics.accuracy("label", "tree_prediction").alias("single_tree"),
        F.expr(
            f"avg(IF(label = 1, votes, {N_SUBSAMPLES} - votes)) / {N_SUBSAMPLES} AS mean_copy"
        ),
        metrics.accuracy("label", "vote_prediction").alias("vote"),
    )
    outputs.report("accuracy", accuracy)
    return predictions


def tree_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `evaluate_tree_ensemble` on the points table in `data_dir`."""
    return evaluate_tree_ensemble(spark, POINTS.path(data_dir))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small decision tree and return the bounding box and exact class counts of each leaf."""
    points = table.load_valid(spark, data_dir)
    tree = fit_pruned_trees(points, [SMALL_TREE_LIMITS])[0].grown
    leaves = list(
        _iter_leaf_bounds(
            tree, set(tree.best_splits(*SMALL_TREE_LIMITS)), tree.roots[0], (None,) * 4
        )
    )
    when_clauses = " ".join(
        f"WHEN {_bounds_predicate(bounds)} THEN {i}"
        for i, (bounds, _) in enumerate(leaves)
    )
    counts = points.groupBy(F.expr(f"CASE {when_clauses} END")).agg(
        F.expr("count_if(label = 0)"), F.expr("count_if(label = 1)")
    )
    return create_small_df(
        spark,
        [
            (i, *leaves[i][0], leaves[i][1], n0, n1, int(n1 > n0))
            for i, n0, n1 in sorted(counts.collect())
        ],
        "leaf int, x0_low double, x0_high double, x1_low double, x1_high double, "
        "depth int, n0 bigint, n1 bigint, prediction int",
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each point by uniform and distance-weighted votes of its five nearest neighbours, excluding itself."""
    with cached(ensure_parallelism(table.load_valid(spark, data_dir))) as points:
        predictions = votes(exact_neighbors(points, N_NEIGHBORS), [N_NEIGHBORS])
    return points.select("id", "label").join(
        predictions.select("id", "radius", "uniform_vote", "weighted_vote"),
        "id",
        "left",
    )


def _predict_tree_and_votes(block: Block, models: tuple) -> list[np.ndarray]:
    (tree, best_idx, ensemble), x = models, block["features"]
    return [
        tree.predict(x)[:, best_idx],
        ensemble.values.argmax(axis=1)[ensemble.leaves(x)].sum(axis=0),
    ]


def _iter_leaf_bounds(
    tree: Trees, split_nodes: set[int], node: int, bounds: tuple, depth: int = 0
) -> Iterator[tuple[tuple, int]]:
    """Yield the bounds (lower and upper for each coordinate) and depth of every leaf under `node`."""
    if node not in split_nodes:
        yield bounds, depth
        return
    lower_idx = 2 * tree.feature[node]
    for child, idx in ((tree.left[node], lower_idx + 1), (tree.right[node], lower_idx)):
        yield from _iter_leaf_bounds(
            tree,
            split_nodes,
            child,
            (*bounds[:idx], tree.threshold[node], *bounds[idx + 1 :]),
            depth + 1,
        )


def _bounds_predicate(bounds: tuple) -> str:
    conditions = (
        f"features[{i // 2}] {'<=' if i % 2 else '>'} {sql.literal(bound)}"
        for i, bound in enumerate(bounds)
        if bound is not None
    )
    return " AND ".join(conditions) or "true"
