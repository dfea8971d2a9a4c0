"""Standardise each feature in an array column using its mean and population standard deviation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.features.stages import DataclassEstimator, DataclassTransformer
from foldwise.functions import sql
from foldwise.runtime import collect_at_most

MAX_WIDTH = 20_000


@dataclass(eq=False)
class Standardizer(DataclassEstimator):
    """Computes each feature's mean and standard deviation.

    Constant features scale to 0, or are dropped if `drop_constant` is set.
    """

    column: str = "features"
    drop_constant: bool = False

    def _fit(self, df: DataFrame) -> "Scaling":
        values_df = df.selectExpr(
            f"posexplode_outer({sql.quote_identifier(self.column)}) AS (position, value)"
        )
        stats_df = values_df.groupBy("position").agg(
            F.expr("IF(min(value) < max(value), avg(value), min(value)) AS mean"),
            F.expr("IF(min(value) < max(value), stddev_pop(value), 0) AS deviation"),
        )
        selected_df = stats_df.filter(
            "deviation > 0" if self.drop_constant else "position IS NOT NULL"
        )
        stats = sorted(collect_at_most(selected_df, MAX_WIDTH, "dense features"))
        return Scaling(
            self.column,
            *(tuple(row[name] for row in stats) for name in selected_df.columns),
        )


@dataclass(eq=False)
class Scaling(DataclassTransformer):
    """Replaces the array column with the standardised values at the selected `positions`."""

    column: str
    positions: tuple[int, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = (
            (
                f"({sql.quote_identifier(self.column)}[{i}] - {sql.literal(mean)}) / {sql.literal(stddev)}"
                if stddev
                else "0D"
            )
            for i, mean, stddev in zip(self.positions, self.means, self.deviations)
        )
        return df.withColumn(self.column, F.expr(sql.wide_array(scaled_exprs)))

    def restored(self, column: str) -> Column:
        """Inverse-transform a standardised array to its original units."""
        unscaled_exprs = (
            f"{sql.quote_identifier(column)}[{i}] * {sql.literal(stddev)} + {sql.literal(mean)}"
            for i, (mean, stddev) in enumerate(zip(self.means, self.deviations))
        )
        return F.expr(sql.wide_array(unscaled_exprs))
