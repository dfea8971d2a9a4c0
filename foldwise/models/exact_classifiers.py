"""Linear classifiers for up to a few thousand dense features, solved to their unique minimum.

Newton's method needs about ten passes regardless of feature conditioning, and those passes are shared by all
trials and penalties. This suits hyperparameter sweeps over collinear features such as interaction terms, where
a first-order solver would take hundreds of passes per fit.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldwise.models.descent import Newton, minimize
from foldwise.models.linear import (
    BinaryClassifier,
    SoftmaxClassifier,
    log_loss,
    log_softmax,
)
from foldwise.models.moments import check_width
from foldwise.operators.blocks import Block, TrainingSet, training_set, with_trial
from foldwise.operators.metrics import MAX_CLASSES
from foldwise.runtime import EmptyDatasetError, collect_at_most

MAX_PASSES = 100


class Penalty(NamedTuple):
    """L2 penalty that adds `strength / 2` times the squared weights to the summed loss.

    If `width` is set, the model uses only the first `width` features.
    """

    strength: float
    width: int | None = None


def fit_logistic(
    df: DataFrame, penalties: Sequence[Penalty]
) -> dict[int, BinaryClassifier]:
    """Fit logistic regression on a 0/1 label with an unpenalised intercept."""
    return _fit_binary(df, penalties, log_loss, intercept_share=0.0)


def fit_squared_hinge(
    df: DataFrame, costs: Sequence[float]
) -> dict[int, BinaryClassifier]:
    """Minimise `C * sum(max(0, 1 - y * margin)^2) + (|weights|^2 + intercept^2) / 2` for each C."""
    return _fit_binary(
        df, [Penalty(1 / cost) for cost in costs], _squared_hinge, intercept_share=1.0
    )


def fit_softmax(df: DataFrame, costs: Sequence[float]) -> dict[int, SoftmaxClassifier]:
    """Minimise `C * summed log loss + |weights|^2 / 2` over all classes for each C; intercepts are unpenalised."""
    with training_set(df) as training:
        shapes = _shapes(training)
        solvers = {}
        for trial, (n_features, classes) in shapes.items():
            check_width((n_features + 1) * len(classes))
            for i, cost in enumerate(costs):
                solvers[trial, i] = Newton(
                    np.tile(np.append(0, np.full(n_features, 1 / cost)), len(classes))
                )
        minimize(training, solvers, _softmax_derivatives, shapes, MAX_PASSES)
    models = {}
    for trial, (_, classes) in shapes.items():
        weights = np.stack(
            [
                solvers[trial, i].solution.reshape(len(classes), -1).T
                for i in range(len(costs))
            ]
        )
        models[trial] = SoftmaxClassifier(weights[:, 1:], weights[:, 0], classes)
    return models


def _fit_binary(
    df: DataFrame, penalties: Sequence[Penalty], loss: Callable, intercept_share: float
) -> dict[int, BinaryClassifier]:
    with training_set(df) as training:
        feature_counts = {
            trial: n_features for trial, (n_features, _) in _shapes(training).items()
        }
        solvers = {
            (trial, penalty): Newton(
                penalty.strength
                * np.append(intercept_share, np.ones(n_features)[: penalty.width])
            )
            for trial, n_features in feature_counts.items()
            for penalty in penalties
        }
        minimize(training, solvers, _binary_derivatives, loss, MAX_PASSES)
    models = {}
    for trial, n_features in feature_counts.items():
        solutions = [solvers[trial, penalty].solution for penalty in penalties]
        weights = np.column_stack(
            [
                np.pad(solution, (0, n_features + 1 - len(solution)))
                for solution in solutions
            ]
        )
        models[trial] = BinaryClassifier(weights[1:], weights[0])
    return models


def _shapes(training: TrainingSet) -> dict[int, tuple[int, np.ndarray]]:
    """Return the feature count and sorted class labels for each trial."""
    classes_df = (
        with_trial(training.rows)
        .selectExpr("trial", "size(features)", "label")
        .distinct()
    )
    shapes = {}
    for trial, n_features, label in sorted(
        collect_at_most(classes_df, MAX_CLASSES, "classes")
    ):
        check_width(n_features)
        shapes.setdefault(trial, (n_features, []))[1].append(label)
    if not shapes:
        raise EmptyDatasetError
    return {
        trial: (n_features, np.array(classes))
        for trial, (n_features, classes) in shapes.items()
    }


def _with_intercept(block: Block) -> np.ndarray:
    return np.column_stack([np.ones(len(block)), block["features"]])


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def _binary_derivatives(block: Block, proposals: dict, loss: Callable) -> dict:
    signed_x = _with_intercept(block) * (2.0 * block["label"] - 1)[:, None]
    sums = {}
    for name, weights in proposals.items():
        x = signed_x[:, : len(weights)]
        losses, slopes, curvatures = loss(x @ weights)
        weighted_x = x * np.sqrt(curvatures)[:, None]
        sums[name] = losses.sum(), slopes @ x, weighted_x.T @ weighted_x
    return sums


def _softmax_derivatives(block: Block, proposals: dict, shapes: dict) -> dict:
    x = _with_intercept(block)
    one_hot = block["label"][:, None] == shapes[block.trial][1]
    n_classes, n_coefs = one_hot.shape[1], x.shape[1]
    sums = {}
    for name, weights in proposals.items():
        log_probabilities = log_softmax(x @ weights.reshape(n_classes, n_coefs).T)
        probabilities = np.exp(log_probabilities)
        weighted_x = (probabilities[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        hessian = -(weighted_x.T @ weighted_x)
        for start, diagonal_block in zip(
            range(0, len(hessian), n_coefs), np.split(weighted_x.T @ x, n_classes)
        ):
            hessian[start : start + n_coefs, start : start + n_coefs] += diagonal_block
        sums[name] = (
            -log_probabilities[one_hot].sum(),
            ((probabilities - one_hot).T @ x).ravel(),
            hessian,
        )
    return sums
