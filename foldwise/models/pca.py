"""Principal component analysis (PCA) from moments computed in a single pass."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldwise.models.moments import Moments
from foldwise.operators.blocks import Block, map_blocks


@dataclass(frozen=True)
class PrincipalAxes:
    """Principal components, stored as unit-length columns of `axes` in descending order of sample variance.

    Each component is signed so that its largest-magnitude entry is positive.
    """

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, moments: Moments) -> "PrincipalAxes":
        covariance = moments.scatter / max(moments.count - 1, 1)
        variances, axes = np.linalg.eigh(covariance)
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
        return cls(
            moments.mean,
            axes[:, ::-1],
            np.maximum(variances[::-1], 0),
            float(covariance.trace()),
        )

    def first(self, n_components: int) -> "PrincipalAxes":
        return PrincipalAxes(
            self.mean,
            self.axes[:, :n_components].copy(),
            self.variances[:n_components],
            self.total_variance,
        )

    def keeping(self, variance_ratio: float) -> "PrincipalAxes":
        """Return the fewest leading components whose explained variance ratio exceeds `variance_ratio`.

        Returns no components if the total variance is zero.
        """
        if not self.total_variance:
            return self.first(0)
        return self.first(
            int(
                np.searchsorted(
                    self.variances.cumsum() / self.total_variance,
                    variance_ratio,
                    "right",
                )
            )
            + 1
        )

    def __len__(self) -> int:
        return len(self.variances)

    @property
    def floored_variances(self) -> np.ndarray:
        """The variances plus a tenth of their mean, used to scale the optimisation steps of a linear classifier.

        Without a floor, early steps fit noise along near-constant axes, which regularisation is slow to correct.
        """
        return self.variances + self.variances.mean() / 10

    def coordinates(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.axes

    def reconstruct(self, x: np.ndarray) -> np.ndarray:
        return self.mean + self.coordinates(x) @ self.axes.T

    def squared_errors(self, x: np.ndarray) -> np.ndarray:
        """Return the mean squared reconstruction error of each row."""
        return np.square(x - self.reconstruct(x)).mean(axis=1)

    def reduce(self, moments: Moments) -> Moments:
        """Return the moments of the projected rows without another pass over the data."""
        return Moments(
            moments.count,
            self.coordinates(moments.mean),
            self.axes.T @ moments.scatter @ self.axes,
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Replace `features` with its centred, unwhitened projection onto the components."""
        return map_blocks(df, _project_block, self, "features array<double>")


def _project_block(block: Block, axes: PrincipalAxes) -> list[np.ndarray]:
    return [axes.coordinates(block["features"])]
