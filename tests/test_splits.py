import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_array_equal
from pyspark.sql import functions as F

from foldwise.operators import splits
from foldwise.operators.trials import Trial, build_cv_trials, explode_by_trial
from foldwise.runtime import SizeLimitError
from tests import brute_force
from tests.support import assert_proportional, to_sorted_pandas, physical_plan

THREE_WAY_SPLIT_WEIGHTS = {"train": 3, "validation": 1, "test": 1}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a third of its rows in one stratum, plus a null stratum and a few singleton strata."""
    stratum_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 9 THEN 100 + id ELSE nullif(id % 7, 0) END AS stratum"
    return spark.range(3001).selectExpr("id * id - 500 AS id", stratum_expr)


@pytest.mark.parametrize(
    "n, sizes", [(11, [6, 2, 3]), (2, [1, 0, 1]), (1, [0, 0, 1]), (0, [0, 0, 0])]
)
def test_splits_have_exact_sizes(spark, n, sizes):
    assignments = [
        row.split
        for row in splits.random_split(
            spark.range(n), THREE_WAY_SPLIT_WEIGHTS, seed=3
        ).collect()
    ]
    assert [assignments.count(name) for name in THREE_WAY_SPLIT_WEIGHTS] == sizes


def test_stratified_split_uses_largest_remainder_allocation(spark):
    df = spark.createDataFrame(enumerate("aaaaabbbcc"), "id bigint, stratum string")
    split_df = splits.random_split(
        df, {"train": 4, "test": 1}, seed=0, stratify=["stratum"]
    )
    assert dict(
        split_df.where("split = 'train'").groupBy("stratum").count().collect()
    ) == {"a": 4, "b": 2, "c": 2}


def test_split_depends_on_seed_but_not_row_or_id_order(skewed):
    def run_split(df, seed):
        return to_sorted_pandas(
            splits.random_split(
                df, THREE_WAY_SPLIT_WEIGHTS, seed, stratify=["stratum"]
            ),
            "id",
        )

    split_df = run_split(skewed, 1)
    assert_proportional(split_df.stratum, split_df.split == "train")
    pd.testing.assert_frame_equal(
        run_split(skewed.orderBy(F.desc("id")).repartition(5), 1), split_df
    )
    for independent_values in (split_df.index, run_split(skewed, 2).split == "train"):
        assert (
            abs(np.corrcoef(independent_values, split_df.split == "train")[0, 1]) < 0.06
        )


def test_split_filter_tolerates_rows_dropped_by_upstream_filter(spark):
    df = (
        spark.range(20)
        .selectExpr("id", "nullif(id % 4, 0) AS stratum")
        .where("stratum IN (1, 2)")
    )
    assert (
        splits.random_split(df, THREE_WAY_SPLIT_WEIGHTS, 0, stratify=["stratum"])
        .where("split = 'train'")
        .count()
        == 6
    )


def test_split_plan_has_no_shuffle(skewed):
    assert "Exchange" not in physical_plan(
        splits.random_split(skewed, THREE_WAY_SPLIT_WEIGHTS, 1, stratify=["stratum"])
    )


def test_ranking_fallback_for_many_strata_matches_inline_assignment(
    skewed, monkeypatch
):
    def assign_splits_and_folds():
        split_df = splits.random_split(
            skewed, THREE_WAY_SPLIT_WEIGHTS, 1, stratify=["stratum"], with_sizes=True
        )
        return to_sorted_pandas(
            splits.assign_contiguous_folds(split_df, 4, stratify=["split", "stratum"]),
            "id",
        )

    inline_result = assign_splits_and_folds()
    monkeypatch.setattr(splits, "MAX_INLINE_STRATA", 3)
    pd.testing.assert_frame_equal(assign_splits_and_folds(), inline_result)


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_folds_are_contiguous_with_larger_folds_first(skewed, key_type):
    df = skewed.withColumn("id", F.col("id").cast(key_type))
    folds_df = to_sorted_pandas(
        splits.assign_contiguous_folds(df, 3, stratify=["stratum"]), "id"
    )
    assert_array_equal(
        folds_df.fold, brute_force.contiguous_folds(folds_df.stratum.fillna(-9), 3)
    )


def test_cumulative_folds_are_nested_even_when_some_are_empty(spark):
    assert list(
        to_sorted_pandas(splits.assign_cumulative_folds(spark.range(4), 10), "id").fold
    ) == [0, 2, 5, 7]


def test_subsamples_include_all_rows_when_sample_size_exceeds_row_count(spark):
    samples = to_sorted_pandas(
        splits.draw_subsamples(spark.range(4), 3, 100, seed=0), "sample_no", "id"
    )
    assert list(samples.id) == [0, 1, 2, 3] * 3
    assert splits.draw_subsamples(spark.range(0), 3, 100, seed=0).count() == 0


def test_subsamples_are_deterministic_across_partitionings(skewed):
    first, second = (
        to_sorted_pandas(splits.draw_subsamples(df, 5, 7, 1), "sample_no", "slot")
        for df in (skewed, skewed.repartition(3))
    )
    pd.testing.assert_frame_equal(first, second)
    with pytest.raises(SizeLimitError):
        splits.draw_subsamples(skewed, 10**6, 100, seed=0)


def test_rows_are_replicated_only_for_trials_that_use_their_fold(spark):
    exploded_df = explode_by_trial(
        spark.range(4).selectExpr("int(id) AS fold"),
        [*build_cv_trials(2), Trial([0], [2])],
    )
    assert sorted(exploded_df.collect()) == [
        (0, 0, True),
        (0, 1, False),
        (0, 2, False),
        (1, 0, False),
        (1, 1, True),
        (2, 2, True),
    ]
