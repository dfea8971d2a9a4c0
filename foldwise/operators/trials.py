"""Define multiple training sets over one table so that all models can be fitted in the same passes."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from foldwise.functions import sql


class Trial(NamedTuple):
    """The training folds (`learn`) and test folds (`test`) for one model fit."""

    learn: Collection[int]
    test: Collection[int] = ()


def leave_one_group_out(groups: Sequence[Collection[int]]) -> list[Trial]:
    """Build one trial per group of folds, holding out that group and training on the others."""
    folds = {fold for group in groups for fold in group}
    return [Trial(folds - set(group), group) for group in groups]


def build_cv_trials(k: int, refit: bool = False) -> list[Trial]:
    """Build k-fold cross-validation trials, where trial i holds out fold i. `refit` adds one trained on all folds."""
    trials = leave_one_group_out([[fold] for fold in range(k)])
    return [*trials, Trial(range(k))] if refit else trials


def explode_by_trial(
    df: DataFrame, trials: Sequence[Trial], held_out: bool = True
) -> DataFrame:
    """Replicate each row for every trial that uses its `fold`, without a shuffle. Adds `trial` and `held_out`.

    With `held_out=False`, a row is replicated only for the trials that train on it.
    """
    trials_by_fold = [
        []
        for _ in range(
            1 + max(fold for trial in trials for fold in (*trial.learn, *trial.test))
        )
    ]
    for trial_idx, trial in enumerate(trials):
        for fold in (*trial.learn, *trial.test) if held_out else trial.learn:
            trials_by_fold[fold].append(f"struct({trial_idx}, {fold in trial.test})")
    lookup_sql = f"CAST({sql.array(map(sql.array, trials_by_fold))} AS ARRAY<ARRAY<STRUCT<trial: INT, held_out: BOOLEAN>>>)"
    return df.selectExpr("*", f"inline(get({lookup_sql}, fold))")
