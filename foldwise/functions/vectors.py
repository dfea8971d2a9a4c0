"""Column expressions for numeric arrays."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions import sql


def is_complete(column: str, width: int, is_integral: bool = False) -> Column:
    """Check whether the array contains exactly `width` finite numbers. The result is never null."""
    values = sql.quote_identifier(column)
    # array_contains returns null if there is no match and the array contains a null. NaN sorts above all numbers.
    if is_integral:
        all_finite = f"NOT array_contains(array_remove({values}, 0), 0)"
    else:
        all_finite = f"NOT array_contains({values}, float('-inf')) AND array_max({values}) < float('inf')"
    return F.expr(f"coalesce(size({values}) = {width} AND {all_finite}, false)")


def select_elements(column: str, indices: Iterable[int]) -> Column:
    """Select the elements at the given zero-based indices, in that order, as doubles."""
    return F.expr(
        sql.wide_array(f"{sql.quote_identifier(column)}[{index}]" for index in indices)
    )


def weighted_sum(
    column: str, weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Compute the dot product of the array with constant weights, plus the intercept."""
    weights_sql = sql.typed_literal(
        [float(weight) for weight in weights], "ARRAY<DOUBLE>"
    )
    terms = f"zip_with({sql.quote_identifier(column)}, {weights_sql}, (x, weight) -> x * weight)"
    return F.expr(
        f"aggregate({terms}, {sql.literal(float(intercept))}, (total, term) -> total + term)"
    )


def with_bias(column: str) -> Column:
    """Prepend a constant bias term of 1 to the array."""
    return F.array_prepend(column, 1.0)


def products(exprs: Sequence[str], factors: Iterable[Sequence[int]]) -> Column:
    """Multiply the SQL expressions selected by each index list in `factors`. An empty list yields the constant 1."""
    return F.expr(
        sql.wide_array(
            " * ".join(f"double({exprs[i]})" for i in indices) or "1D"
            for indices in factors
        )
    )


def monomials(columns: Sequence[str], degree: int) -> Column:
    """Build all monomials up to `degree`, starting with the constant 1 and ordered by degree, then by factor order."""
    factors = (
        f
        for size in range(degree + 1)
        for f in combinations_with_replacement(range(len(columns)), size)
    )
    return products([sql.quote_identifier(name) for name in columns], factors)


def sigmoid(margin: Column) -> Column:
    """Convert a logistic model's margin to a probability."""
    return 1 / (1 + F.exp(-margin))
