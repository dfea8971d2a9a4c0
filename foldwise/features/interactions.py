"""Standardised interaction terms (products of distinct features)."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import combinations, islice, product

from pyspark.sql import DataFrame

from foldwise.features.scaling import Scaling, Standardizer
from foldwise.features.stages import DataclassEstimator, DataclassTransformer
from foldwise.functions import sql
from foldwise.functions.vectors import products
from foldwise.operators.metrics import get_distinct_classes
from foldwise.runtime import SizeLimitError

MAX_PRODUCTS = 20_000


@dataclass(eq=False)
class Interactions(DataclassEstimator):
    """Generates all products of up to `degree` distinct inputs, drops the constant ones and standardises the rest.

    A `categorical` input expands to one indicator per value in the training data. Products are ordered
    by ascending degree, so the features of a lower degree are a prefix of those of any higher degree.
    """

    inputs: Sequence[str]
    degree: int
    categorical: Collection[str] = ()
    output: str = "features"

    def _fit(self, df: DataFrame) -> "InteractionFeatures":
        base = [
            (name, value) for name in self.inputs for value in self._values(df, name)
        ]
        # Indicators of the same input are mutually exclusive, so a product uses at most one from each input.
        indices_by_input = [
            [i for i, (source, _) in enumerate(base) if source == name]
            for name in self.inputs
        ]
        subsets = (
            inputs
            for size in range(1, self.degree + 1)
            for inputs in combinations(indices_by_input, size)
        )
        factors = tuple(
            islice(
                (f for inputs in subsets for f in product(*inputs)), MAX_PRODUCTS + 1
            )
        )
        if len(factors) > MAX_PRODUCTS:
            raise SizeLimitError(f"more than {MAX_PRODUCTS:,} interaction features")
        scaler = Standardizer(self.output, drop_constant=True).fit(
            _with_interactions(df, base, factors, self.output)
        )
        selected_factors = tuple(factors[position] for position in scaler.positions)
        scaling = Scaling(
            self.output,
            tuple(range(len(selected_factors))),
            scaler.means,
            scaler.deviations,
        )
        return InteractionFeatures(tuple(base), selected_factors, scaling)

    def _values(self, df: DataFrame, name: str) -> list:
        return get_distinct_classes(df, name) if name in self.categorical else [None]


@dataclass(eq=False)
class InteractionFeatures(DataclassTransformer):
    """Adds the fitted interaction terms.

    `base` lists the inputs as `(column, category or None)`; `factors` holds each product's indices into `base`.
    """

    base: tuple[tuple[str, object], ...]
    factors: tuple[tuple[int, ...], ...]
    scaling: Scaling

    @property
    def names(self) -> list[str]:
        """Feature names such as `age*class=3`."""
        base_names = [
            name if value is None else f"{name}={value}" for name, value in self.base
        ]
        return ["*".join(base_names[i] for i in factors) for factors in self.factors]

    def width(self, degree: int) -> int:
        """Count the features of at most this degree."""
        return sum(len(factors) <= degree for factors in self.factors)

    def up_to(self, degree: int) -> "InteractionFeatures":
        """Return the transformer that fitting with a lower degree would have produced."""
        width, s = self.width(degree), self.scaling
        scaling = Scaling(
            s.column, s.positions[:width], s.means[:width], s.deviations[:width]
        )
        return InteractionFeatures(self.base, self.factors[:width], scaling)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.scaling.transform(
            _with_interactions(df, self.base, self.factors, self.scaling.column)
        )


def _with_interactions(
    df: DataFrame, base: Sequence[tuple], factors: Sequence[tuple], output: str
) -> DataFrame:
    base_exprs = [
        sql.quote_identifier(name)
        + ("" if value is None else f" <=> {sql.literal(value)}")
        for name, value in base
    ]
    return df.withColumn(output, products(base_exprs, factors))
