"""Job that tunes a support vector classifier for the rating and analyses its errors."""

from collections.abc import Collection
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.kernels import Effort, Svm, fit_svc
from foldwise.models.selection import (
    ACCURACY,
    fit_trials,
    score_trials,
    with_model_output,
)
from foldwise.operators import metrics, profile
from foldwise.operators.splits import assign_contiguous_folds, random_split
from foldwise.operators.trials import Trial, leave_one_group_out
from foldwise.plans.students import table
from foldwise.plans.students.table import STUDENTS
from foldwise.runtime import cached, create_small_df
from foldwise.sources.outputs import Outputs

# Hyperparameter grid. Ties are broken by the order of this list.
PARAM_GRID = [
    Svm(kernel, c)
    for c in (0.01, 0.03, 0.05, 0.07, 0.1, 0.3, 1, 3, 6, 9)
    for kernel in ("linear", "poly")
]

# The training set has nine base folds. An outer fold is three of them, and an inner fold is two of the other six.
TRAIN_FOLDS = range(9)
TEST_FOLD = 9


def _build_three_fold_trials(folds: Collection[int]) -> list[Trial]:
    return leave_one_group_out([sorted(folds)[offset::3] for offset in range(3)])


OUTER_TRIALS = _build_three_fold_trials(TRAIN_FOLDS)
# Trials that produce predictions. Each uses the best candidate from a grid search on its own training rows.
# For the last one, the outer trials serve as that search.
PREDICTION_TRIALS = [*OUTER_TRIALS, Trial(TRAIN_FOLDS, [TEST_FOLD])]
TRIALS = [
    *PREDICTION_TRIALS,
    *(
        inner
        for outer in OUTER_TRIALS
        for inner in _build_three_fold_trials(outer.learn)
    ),
]


def predict_ratings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune a support vector classifier for weekend drinking and analyse its errors with nested cross-validation.

    20% of the valid students are held out and scored by the best model from a three-fold grid search on the rest.
    Each training row is scored by a model tuned and fitted without that row's fold. All thirteen trials share
    their passes over the data. Writes `quarantine`, `columns`, `accuracy`, `predictions` and `confusion`, which
    holds the counts and error rates of the training set predictions.
    """
    outputs = Outputs.at(spark, output, "student-ratings")
    students = STUDENTS.read(spark, source)
    outputs.table("quarantine", table.rejected(students))
    outputs.report("columns", profile.filled_counts(students))

    final_trial = len(PREDICTION_TRIALS) - 1
    with cached(table.as_examples(students)) as examples:
        split_df = random_split(
            examples, {"train": 4, "test": 1}, seed=15, stratify=["sex"]
        )
        folds_df = assign_contiguous_folds(
            split_df, len(TRAIN_FOLDS), stratify=["split", "label"]
        )
        folds_df = folds_df.withColumn(
            "fold", F.expr(f"IF(split = 'test', {TEST_FOLD}, fold)")
        )
        learner = partial(fit_svc, effort=Effort(landmarks=256), pairwise=True)
        models, encoded_df = fit_trials(
            folds_df, table.encoder(examples), TRIALS, learner, PARAM_GRID
        )

        scores = score_trials(encoded_df.filter("held_out"), models, ACCURACY)
        best_by_trial = {
            i: _select_by_inner_cv(trial, scores)
            for i, trial in enumerate(PREDICTION_TRIALS)
        }
        best = best_by_trial[final_trial]
        train_score = score_trials(
            encoded_df.filter(f"trial = {final_trial} AND NOT held_out"),
            models,
            ACCURACY,
        )[final_trial][best]
        scored_df = with_model_output(
            encoded_df.filter(f"held_out AND trial <= {final_trial}"),
            models,
            "prediction int",
            candidate=best_by_trial,
        )
        scored_df = scored_df.selectExpr(
            "id",
            "label AS walc",
            f"IF(fold = {TEST_FOLD}, 'test', 'train') AS split",
            "prediction",
        )
        best_params = {
            "best_c": F.lit(float(PARAM_GRID[best].c)),
            "best_kernel": F.lit(PARAM_GRID[best].kernel),
        }
        predictions = outputs.table("predictions", scored_df.withColumns(best_params))

    accuracy = [
        ("train", train_score),
        *((f"fold {i}", scores[i][best]) for i in range(final_trial)),
        ("test", scores[final_trial][best]),
    ]
    outputs.report(
        "accuracy",
        create_small_df(spark, accuracy, "measured_on string, accuracy double"),
    )
    outputs.report(
        "confusion",
        metrics.confusion_matrix(predictions.filter("split = 'train'"), label="walc"),
    )
    return predictions


def rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `predict_ratings` on the students table in `data_dir`."""
    return predict_ratings(spark, STUDENTS.path(data_dir))


def _select_by_inner_cv(trial: Trial, scores: dict[int, np.ndarray]) -> int:
    inner_indices = map(TRIALS.index, _build_three_fold_trials(trial.learn))
    return ACCURACY.best(
        np.mean([scores[i] for i in inner_indices if i in scores], axis=0)
    )
