"""Cross-validation, grid search and parameter sweeps.

Feature encoders are always fitted per trial, so a held-out fold cannot leak into the model or its inputs.
"""

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import Protocol

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.features.stages import DataclassTransformer
from foldwise.functions import sql
from foldwise.models.stored_forests import StoredForests
from foldwise.operators.blocks import Block, Views, map_blocks, sum_blocks
from foldwise.operators.matrices import Matrix
from foldwise.operators.trials import Trial, build_cv_trials, explode_by_trial
from foldwise.runtime import (
    checkpoint,
    run_concurrently,
    batch_by_size,
    create_small_df,
)


class Model(Protocol):
    def predict(self, x: Matrix) -> np.ndarray:
        """Return one column of predictions per candidate."""


class Encoder(Protocol):
    def fit(self, df: DataFrame) -> Transformer: ...

    def encode_trials(self, df: DataFrame, trials: Sequence[Trial]) -> DataFrame: ...


Learner = Callable[[DataFrame, Sequence], dict[int, Model]]


@dataclass(frozen=True)
class Metric:
    """An evaluation metric, computed by applying `finish` to the mean of `of_rows(labels, predictions)`."""

    of_rows: Callable[[np.ndarray, np.ndarray], np.ndarray]
    higher_is_better: bool
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray

    def best(self, scores: Sequence[float]) -> int:
        """Return the index of the best score, choosing the first on ties."""
        return int(
            np.nanargmax(scores) if self.higher_is_better else np.nanargmin(scores)
        )


def _squared_errors(labels: np.ndarray, predictions: np.ndarray) -> np.ndarray:
    return (labels - predictions) ** 2


ACCURACY = Metric(np.equal, higher_is_better=True)
RMSE = Metric(_squared_errors, higher_is_better=False, finish=np.sqrt)


@dataclass(frozen=True)
class GridSearchResult:
    """Grid search scores by fold and candidate, with the `models` that hold the best candidate at index `column`."""

    candidates: Sequence
    fold_scores: np.ndarray
    best: int
    held_out: DataFrame
    models: Mapping[int, Model]
    column: int
    train_scores: np.ndarray | None = None

    @property
    def winner(self):
        return self.candidates[self.best]

    @property
    def scores(self) -> list[tuple[object, float, bool]]:
        """A `(candidate, mean held-out score, is_best)` tuple for each candidate."""
        mean_scores = self.fold_scores.mean(axis=0).tolist()
        return [
            (candidate, mean_scores[i], i == self.best)
            for i, candidate in enumerate(self.candidates)
        ]

    def out_of_fold(
        self, output_schema: str = "prediction double", method: str = "predict"
    ) -> DataFrame:
        """Return the best candidate's out-of-fold output, scoring each row with the model not trained on it."""
        scored_df = with_model_output(
            self.held_out, self.models, output_schema, method, self.column
        )
        return checkpoint(scored_df.drop("trial", "held_out"))


def fit_trials(
    df: DataFrame,
    encoder: Encoder | None,
    trials: Sequence[Trial],
    learner: Learner,
    candidates: Sequence,
) -> tuple[dict[int, Model], DataFrame]:
    """Fit all candidates in every trial. Returns the models and the encoded rows of all trials."""
    encoded_df = _encode_trials(df, encoder, trials)
    return _fit_trials(encoded_df, trials, learner, candidates), encoded_df


def grid_search(
    df: DataFrame,
    encoder: Encoder | None,
    n_folds: int,
    learner: Learner,
    candidates: Sequence,
    metric: Metric,
    batch_key: Callable[[object], Hashable] = lambda _: None,
    score_train: bool = False,
) -> GridSearchResult:
    """Cross-validate the candidates on rows with `id`, `fold` and `label`, selecting the best mean score.

    Ties go to the first candidate. Consecutive candidates with the same `batch_key` are fitted as one batch, and only
    the models of the batch containing the best candidate are kept. If `score_train` is set, every fit is also scored
    on its training rows.
    """
    trials = build_cv_trials(n_folds)
    encoded_df = _encode_trials(df, encoder, trials)
    held_out_df = encoded_df.filter("held_out")
    train_df = encoded_df.filter("NOT held_out")
    fold_scores, train_scores, batch_start = [], [], 0
    for batch in (list(group) for _, group in groupby(candidates, batch_key)):
        models = _fit_trials(encoded_df, trials, learner, batch)
        fold_scores.append(list(score_trials(held_out_df, models, metric).values()))
        if score_train:
            train_scores.append(list(score_trials(train_df, models, metric).values()))
        best_idx = metric.best(np.hstack(fold_scores).mean(axis=0))
        if best_idx >= batch_start:
            best_fit = models, best_idx - batch_start
        batch_start += len(batch)
    return GridSearchResult(
        candidates,
        np.hstack(fold_scores),
        best_idx,
        held_out_df,
        *best_fit,
        np.hstack(train_scores) if train_scores else None,
    )


def score_trials(
    df: DataFrame,
    models: Mapping[int, Model],
    metric: Metric,
    views: Views | None = None,
) -> dict[int, np.ndarray]:
    """Score every candidate on each trial's rows. Takes a single pass unless the models are large."""
    input_df, sums = (
        df.select(
            *(name for name in ("trial", "label", "features") if name in df.columns)
        ),
        {},
    )
    if stored_forests := _stored(models):
        sums = sum_blocks(
            stored_forests.predict_rows(input_df), _prediction_scores, metric.of_rows
        )
    else:
        for batch_df, batch in _batch_models(input_df, models):
            sums |= sum_blocks(
                batch_df, partial(_block_scores, of_rows=metric.of_rows), batch, views
            )
    return {
        trial: metric.finish(total / count) for trial, (count, total) in sums.items()
    }


def with_model_output(
    df: DataFrame,
    models: Mapping[int, Model],
    output_schema: str,
    method: str = "predict",
    candidate: int | Mapping[int, int] = 0,
) -> DataFrame:
    """Replace `features` with the predictions or `margins` of a single candidate, or of one candidate per trial.

    `output_schema` gives the new column's name and type.
    """
    candidate_by_trial = (
        candidate
        if isinstance(candidate, Mapping)
        else dict.fromkeys(models, candidate)
    )
    if stored_forests := _stored(models):
        output_col, data_type = output_schema.split(maxsplit=1)
        index_expr = f"{sql.literal(candidate_by_trial)}[{'trial' if 'trial' in df.columns else 0}]"
        output = F.expr(f"CAST(predictions[int({index_expr})] AS {data_type})")
        return (
            stored_forests.predict_rows(df)
            .withColumn(output_col, output)
            .drop("predictions")
        )
    selected_models = {
        trial: (models[trial], candidate_idx)
        for trial, candidate_idx in candidate_by_trial.items()
    }
    output = partial(_block_output, method=method)
    return reduce(
        DataFrame.union,
        (
            map_blocks(batch_df, output, batch, output_schema)
            for batch_df, batch in _batch_models(df, selected_models)
        ),
    )


@dataclass(eq=False)
class PredictionStage(DataclassTransformer):
    """Replaces `features` with the numeric `prediction` of a model's first candidate."""

    model: Model

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_model_output(df, {0: self.model}, "prediction double")


def validation_curve(
    make_estimator: Callable[[float], Estimator],
    param_values: Sequence[float],
    train_df: DataFrame,
    validation_df: DataFrame,
    loss: Column,
) -> DataFrame:
    """Compute the training and validation loss for each value of a parameter.

    `make_estimator(value)` returns any `pyspark.ml` estimator or pipeline, and `loss` is any aggregate over
    its output. The fits run concurrently, so both DataFrames should be cached.
    """

    def compute_losses(value: float) -> tuple[float, ...]:
        model = make_estimator(value).fit(train_df)
        return float(value), *(
            model.transform(df).agg(loss).first()[0] for df in (train_df, validation_df)
        )

    results = run_concurrently(
        train_df.sparkSession,
        [partial(compute_losses, value) for value in param_values],
    )
    return create_small_df(
        train_df.sparkSession,
        results,
        "value double, train_loss double, validation_loss double",
    )


def _encode_trials(
    df: DataFrame, encoder: Encoder | None, trials: Sequence[Trial]
) -> DataFrame:
    encoded_df = (
        encoder.encode_trials(df, trials) if encoder else explode_by_trial(df, trials)
    )
    return encoded_df.select("id", "fold", "label", "trial", "held_out", "features")


def _fit_trials(
    encoded_df: DataFrame,
    trials: Sequence[Trial],
    learner: Learner,
    candidates: Sequence,
) -> dict[int, Model]:
    models = learner(encoded_df.filter("NOT held_out"), candidates)
    if len(models) < len(trials):
        raise ValueError(
            "too few rows to cross-validate: without one of the folds, nothing is left to learn from"
        )
    return models


def _batch_models(
    df: DataFrame, models: Mapping[int, object]
) -> list[tuple[DataFrame, Mapping]]:
    """Split the models into batches small enough to broadcast, pairing each batch with the rows of its trials."""
    batches = batch_by_size(models)
    if len(batches) == 1 or "trial" not in df.columns:
        return [(df, models)]
    return [(df.filter(F.col("trial").isin(*batch)), batch) for batch in batches]


def _stored(models: Mapping[int, object]) -> StoredForests | None:
    """Return the `StoredForests` holding the models of all trials, or None if the models are in driver memory."""
    return next(
        (model for model in models.values() if isinstance(model, StoredForests)), None
    )


def _prediction_scores(block: Block, of_rows: Callable) -> tuple:
    return len(block), of_rows(block["label"][:, None], block["predictions"]).sum(
        axis=0
    )


def _block_scores(
    block: Block, models: Mapping[int, Model], of_rows: Callable
) -> tuple:
    predictions = models[block.trial].predict(block["features"])
    return len(block), of_rows(block["label"][:, None], predictions).sum(axis=0)


def _block_output(
    block: Block, models: Mapping[int, tuple[Model, int]], method: str
) -> list[np.ndarray]:
    model, candidate = models[block.trial]
    return [getattr(model, method)(block["features"])[:, candidate]]
