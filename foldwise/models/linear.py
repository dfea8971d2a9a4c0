"""Fitted linear models."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from foldwise.functions.vectors import weighted_sum
from foldwise.operators.matrices import Matrix


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one column of `weights` and one entry in `intercepts` per candidate."""

    weights: np.ndarray
    intercepts: np.ndarray

    def margins(self, x: Matrix) -> np.ndarray:
        return x @ self.weights + self.intercepts

    def predict(self, x: Matrix) -> np.ndarray:
        return self.margins(x)

    def margin(self, features_col: str = "features", candidate: int = 0) -> Column:
        """Build a column expression for one candidate's margin on a dense array. It runs without a Python worker."""
        return weighted_sum(
            features_col, self.weights[:, candidate], self.intercepts[candidate]
        )


class BinaryClassifier(LinearModel):
    def predict(self, x: Matrix) -> np.ndarray:
        return (self.margins(x) > 0).astype(int)


@dataclass(frozen=True)
class SoftmaxClassifier:
    """A multinomial linear classifier.

    `weights` has shape (candidates, features, classes) and `intercepts` has shape (candidates, classes).
    """

    weights: np.ndarray
    intercepts: np.ndarray
    classes: np.ndarray
    converged: bool = True

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.classes[
            (x @ self.weights + self.intercepts[:, None]).argmax(axis=2).T
        ]

    def probabilities(self, x: np.ndarray, candidate: int = 0) -> np.ndarray:
        return np.exp(
            log_softmax(x @ self.weights[candidate] + self.intercepts[candidate])
        )


def log_sum_exp(logits: np.ndarray) -> np.ndarray:
    row_max = logits.max(axis=1)
    return row_max + np.log(np.exp(logits - row_max[:, None]).sum(axis=1))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - log_sum_exp(logits)[:, None]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first two derivatives. Positive margins must favour the true class."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)
