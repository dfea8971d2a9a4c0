"""Tests that computation and memory usage stay bounded as tables grow, without changing results."""

import threading
import time
import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from foldwise import runtime
from foldwise.features.vocabulary import Vocabulary
from foldwise.operators import blocks, matrices
from tests.support import make_examples_df, physical_plan
from tests.test_neighbors import as_sparse


def test_group_sums_peak_memory_stays_below_input_size():
    x = np.random.default_rng(0).normal(size=(4000, 64))
    groups = np.arange(4000) % 500 * 2
    tracemalloc.start()
    sums = matrices.group_sums(x, groups, 1000)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < x.nbytes
    assert_allclose(sums, [x[groups == group].sum(axis=0) for group in range(1000)])


def measure_peak_concurrent_families(
    spark, monkeypatch, training_module, input_dir: str, output_dir: str
) -> int:
    active_threads, concurrency_samples = set(), []

    def fake_train_family(df, outputs):
        active_threads.add(threading.get_ident())
        time.sleep(0.3)
        concurrency_samples.append(len(active_threads))
        active_threads.remove(threading.get_ident())

    monkeypatch.setattr(runtime, "FEW_ROWS", 10, raising=False)
    monkeypatch.setattr(
        training_module,
        "FAMILIES",
        {"first": fake_train_family, "second": fake_train_family},
    )
    training_module.train_winners(spark, input_dir, output_dir)
    assert len(concurrency_samples) == 2
    return max(concurrency_samples)


def test_training_set_truncates_feature_lineage(spark):
    with blocks.training_set(
        as_sparse(make_examples_df(spark, np.eye(5), np.zeros(5)), 5)
    ) as training:
        assert len(physical_plan(training.packed).splitlines()) == 1
        assert training.sum_blocks(lambda block, _: len(block)) == {0: 5}


def to_sparse_rows(x: np.ndarray) -> matrices.SparseRows:
    return matrices.SparseRows(
        np.append(0, (x != 0).sum(axis=1).cumsum()),
        x.nonzero()[1],
        x[x != 0],
        x.shape[1],
    )


def generate_term_counts(n_documents: int, seed: int) -> np.ndarray:
    return (
        np.random.default_rng(seed)
        .poisson(2 / np.arange(1, 301), (n_documents, 300))
        .astype(float)
    )


@pytest.mark.parametrize("longest", [0, 40])
def test_inner_products_of_short_texts_avoid_dense_conversion(monkeypatch, longest):
    a = generate_term_counts(1100, 6)
    b = generate_term_counts(500, 7)
    a[0], a[1], b[0], b[1] = 0, longest, 0, longest // 20
    monkeypatch.delattr(matrices.SparseRows, "dense")
    assert_array_equal(
        matrices.inner_products(to_sparse_rows(a), to_sparse_rows(b)), a @ b.T
    )


def test_tokens_are_counted_with_one_shuffle(spark):
    documents = [
        (0, ["b", "a", "b", "b"]),
        (1, []),
        (2, None),
        (3, ["c", "x", "c", None]),
        (4, ["x"]),
    ]
    df = spark.createDataFrame(documents, "id int, tokens array<string>")
    vectors_df = (
        Vocabulary().fit(df.selectExpr("array('a', 'b', 'c') AS tokens")).transform(df)
    )
    assert physical_plan(vectors_df).count("Exchange hashpartitioning") == 1
    term_counts = [
        dict(zip(vector.indices, vector["values"]))
        for _, vector in sorted(vectors_df.collect())
    ]
    assert term_counts == [{0: 1, 1: 3}, {}, {}, {2: 2}, {}]
