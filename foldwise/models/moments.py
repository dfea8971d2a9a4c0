"""Means and covariances of feature vectors, computed in a single pass."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldwise.operators.blocks import Block, sum_blocks
from foldwise.runtime import SizeLimitError

MAX_WIDTH = 4100
_STRIP_SIZE = 128


def check_width(n_features: int) -> None:
    """Raise `SizeLimitError` if a square matrix over `n_features` would not fit comfortably in a task's memory."""
    if n_features > MAX_WIDTH:
        raise SizeLimitError(
            f"{n_features:,} dense features; at most {MAX_WIDTH:,} can be fitted exactly"
        )


@dataclass(frozen=True)
class Moments:
    """The weighted row count, mean and scatter matrix (the sum of outer products of the mean-centred rows)."""

    count: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, weights: np.ndarray | None = None) -> "Moments":
        check_width(x.shape[1])
        count = len(x) if weights is None else weights.sum()
        # Subtracting the first row keeps the scatter of a constant feature at exactly zero.
        centred = x - x[0]
        shift = np.average(centred, axis=0, weights=weights) if count else 0.0
        centred -= shift
        if weights is not None:
            centred *= np.sqrt(weights)[:, None]
        return cls(count, x[0] + shift, centred.T @ centred)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments without catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        other_fraction = other.count / count if count else 0.0
        delta = other.mean - self.mean
        scatter = self.scatter + other.scatter
        # Apply the correction in blocks of rows to avoid allocating a second full matrix.
        for start in range(0, len(delta), _STRIP_SIZE):
            scatter[start : start + _STRIP_SIZE] += np.outer(
                delta[start : start + _STRIP_SIZE] * (self.count * other_fraction),
                delta,
            )
        return Moments(count, self.mean + other_fraction * delta, scatter)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance."""
        return self.scatter / (self.count or 1)


def compute_moments(df: DataFrame) -> Moments:
    """Compute the moments of the `features` column. An empty DataFrame gives a count of 0."""
    return sum_blocks(df.select("features"), _block_moments).get(
        0, Moments(0, np.zeros(1), np.zeros((1, 1)))
    )


def _block_moments(block: Block, _) -> Moments:
    return Moments.of(block["features"])
