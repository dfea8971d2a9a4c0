import numpy as np
import pytest
from numpy.testing import assert_array_equal

from foldwise.embeddings import lle as local_mixes
from foldwise.embeddings.lle import lle
from foldwise.neighbors import exact
from tests import brute_force
from tests.support import make_examples_df, to_sorted_pandas


def as_sparse(df, n_features):
    indices_expr = f"filter(sequence(0, {n_features - 1}), at -> features[at] != 0)"
    return df.selectExpr(
        "id",
        "label",
        f"struct({n_features} AS size, {indices_expr} AS indices, array_remove(features, 0D) AS `values`) AS features",
    )


def test_exact_neighbors_match_brute_force_for_distant_queries(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 3))
    queries = rng.normal(0, 20, (40, 3))
    neighbors_df = exact.exact_neighbors(
        make_examples_df(spark, x, np.zeros(700)),
        3,
        make_examples_df(spark, queries, np.zeros(40)),
    )
    assert_array_equal(
        to_sorted_pandas(neighbors_df, "id", "neighbor_rank").neighbor_id,
        brute_force.nearest(brute_force.pairwise_distances(queries, x), 3)[0].ravel(),
    )


def test_lle_unrolls_spiral(spark):
    angles = np.sqrt(np.linspace(9, 150, 400))
    spiral = np.column_stack(
        [angles * np.cos(angles), angles * np.sin(angles)]
    ) @ np.random.default_rng(6).normal(size=(2, 12))
    embedding = to_sorted_pandas(
        lle(make_examples_df(spark, spiral, angles), landmarks=300), "id"
    )
    assert abs(np.corrcoef(embedding.x, angles)[0, 1]) > 0.95


def test_lle_builds_neighborhoods_from_compressed_vectors(spark, monkeypatch):
    x = np.random.default_rng(9).choice([0.0, 0, 0, 255], (30, 784))
    captured_dfs = []
    original_sum_blocks = local_mixes.sum_blocks
    monkeypatch.setattr(
        local_mixes,
        "sum_blocks",
        lambda *args: captured_dfs.append(args[0]) or original_sum_blocks(*args),
    )
    lle(make_examples_df(spark, x, np.zeros(30)), neighbors=5)
    assert captured_dfs[0].toArrow()["features"].nbytes < 6 * x.size / 2
