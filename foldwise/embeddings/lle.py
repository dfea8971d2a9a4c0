"""Locally linear embedding (Roweis and Saul, 2000) using landmarks (Vladymyrov and Carreira-Perpinan, 2013).

Each row is reconstructed as a weighted sum of its nearest neighbours, and the embedding minimises the
reconstruction error. To keep the eigenproblem small, each row's coordinates are interpolated from nearby
landmarks. All rows and all their edges contribute to the landmark matrices, which Spark sums in one pass.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.neighbors.approximate import dense_neighbors
from foldwise.neighbors.cells import with_popularity
from foldwise.operators.blocks import Block, map_blocks, sample_distinct, sum_blocks
from foldwise.operators.lookup import lookup
from foldwise.operators.matrices import COMPRESSED, smallest, squared_distances
from foldwise.runtime import checkpoint

# Fraction of the local Gram matrix's trace added to its diagonal, so degenerate neighbourhoods have unique weights.
REGULARIZATION = 1e-3
LANDMARKS_PER_ROW = 8


def lle(
    df: DataFrame, neighbors: int = 5, landmarks: int = 512, seed: int = 0
) -> DataFrame:
    """Return uncorrelated, zero-mean, unit-variance coordinates that best preserve the reconstruction weights."""
    vectors = sample_distinct(df.select("features"), landmarks, seed)[0]["features"]
    if len(vectors) == 1:
        return df.selectExpr("id", "label", "0D AS x", "0D AS y")
    edges_df = dense_neighbors(df, neighbors)
    anchored_df = map_blocks(
        df,
        _compute_anchor_weights,
        vectors,
        f"features {COMPRESSED}, anchors array<int>, shares array<double>",
    )
    anchored_df = checkpoint(with_popularity(anchored_df, edges_df))
    cost_matrix, gram = sum_blocks(
        _with_neighborhoods(anchored_df, edges_df), _landmark_matrices, len(vectors)
    )[0]
    weights_df = anchored_df.select("id", "label", "anchors", "shares")
    layout = _solve_landmark_embedding(cost_matrix, gram)
    return map_blocks(
        weights_df, _place, layout, "x double, y double", drop=["anchors", "shares"]
    )


def reconstruction_weights(x: np.ndarray, neighborhoods: np.ndarray) -> np.ndarray:
    """Compute the weights, summing to 1, that best reconstruct each row from its neighbours."""
    offsets = neighborhoods - x[:, None]
    gram = offsets @ offsets.transpose(0, 2, 1)
    trace = np.trace(gram, axis1=1, axis2=2)
    gram += (REGULARIZATION * np.where(trace > 0, trace, 1))[:, None, None] * np.eye(
        gram.shape[1]
    )
    weights = np.linalg.solve(gram, np.ones(gram.shape[1]))
    return weights / weights.sum(axis=1, keepdims=True)


def _compute_anchor_weights(block: Block, vectors: np.ndarray) -> list[np.ndarray]:
    anchors, _ = smallest(
        squared_distances(block["features"], vectors), LANDMARKS_PER_ROW
    )
    return [
        block["features"],
        anchors,
        reconstruction_weights(block["features"], vectors[anchors]),
    ]


def _with_neighborhoods(anchored_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Concatenate each row's `features`, `anchors` and `shares` with those of its neighbours, in rank order."""
    members_df = edges_df.select("id", "neighbor_rank", "neighbor_id").union(
        anchored_df.selectExpr("id", "0", "id")
    )
    neighbors_df = anchored_df.withColumnRenamed("id", "neighbor_id")
    joined_df = lookup(
        members_df,
        neighbors_df,
        "neighbor_id",
        uses="popularity",
        entry_bytes="length(features[0]) + 192",
    )
    grouped_df = joined_df.groupBy("id").agg(
        F.expr(
            "sort_array(collect_list(struct(neighbor_rank, features, anchors, shares))) AS members"
        )
    )
    return grouped_df.selectExpr(
        *(
            f"flatten(members.{name}) AS {name}"
            for name in ("features", "anchors", "shares")
        )
    )


def _landmark_matrices(block: Block, landmarks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the quadratic forms, in landmark coordinates, of the rows' reconstruction errors and embedding norms."""
    n_anchors = min(LANDMARKS_PER_ROW, landmarks)
    anchors, anchor_weights = (
        block[name].reshape(len(block), -1, n_anchors) for name in ("anchors", "shares")
    )
    members = block["features"].reshape(len(block), anchors.shape[1], -1)
    coefficients = np.column_stack(
        [np.ones(len(block)), -reconstruction_weights(members[:, 0], members[:, 1:])]
    )
    flat_indices = (
        anchors.astype(int) + landmarks * np.arange(len(block))[:, None, None]
    )

    def compute_gram(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        matrix = np.bincount(
            indices.ravel(), weights.ravel(), len(block) * landmarks
        ).reshape(-1, landmarks)
        return matrix.T @ matrix

    return compute_gram(
        flat_indices, coefficients[:, :, None] * anchor_weights
    ), compute_gram(flat_indices[:, 0], anchor_weights[:, 0])


def _solve_landmark_embedding(cost_matrix: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Find the 2D landmark coordinates that minimise reconstruction error for zero-mean, unit-variance embeddings."""
    n_rows = gram.sum()
    mean = gram.sum(axis=0) / n_rows
    eigenvalues, eigenvectors = np.linalg.eigh(gram / n_rows - np.outer(mean, mean))
    nonzero_mask = eigenvalues > 1e-10 * eigenvalues[-1]
    whitening = eigenvectors[:, nonzero_mask] / np.sqrt(eigenvalues[nonzero_mask])
    layout = whitening @ np.linalg.eigh(whitening.T @ cost_matrix @ whitening)[1][:, :2]
    layout -= mean @ layout
    layout *= np.sign(layout.max(axis=0) + layout.min(axis=0) + np.finfo(float).tiny)
    return np.pad(layout, [(0, 0), (0, 2 - layout.shape[1])])


def _place(block: Block, layout: np.ndarray) -> list[np.ndarray]:
    return list(
        np.einsum("ij,ijk->ki", block["shares"], layout[block["anchors"].astype(int)])
    )
