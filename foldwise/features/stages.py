"""Base classes for feature transforms, and pipeline stages for custom logic."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


class DataclassEstimator(Estimator):
    """An estimator whose parameters are dataclass fields."""

    def __post_init__(self):
        super().__init__()


class DataclassTransformer(Transformer):
    """A transformer that stores its state in dataclass fields so `save_model` can serialise it."""

    def __post_init__(self):
        super().__init__()


@dataclass(eq=False)
class Derive(DataclassEstimator):
    """Adds a user-defined column, optionally based on statistics of the training data.

    `learn` maps names to aggregates. `fit` evaluates them on the training data, and the stored results are
    passed to `expression` as keyword arguments. The expression may use any input columns, built-in functions
    or a vectorised UDF:

        Derive("gap", lambda max_year: max_year - F.col("year"), learn={"max_year": F.max("year")})
    """

    output: str
    expression: Callable[..., Column]
    learn: Mapping[str, Column] = field(default_factory=dict)

    def _fit(self, df: DataFrame) -> "Derived":
        aggregates = [aggregate.alias(name) for name, aggregate in self.learn.items()]
        return Derived(
            self.output,
            self.expression,
            df.agg(*aggregates).first().asDict() if aggregates else {},
        )


@dataclass(eq=False)
class Derived(DataclassTransformer):
    output: str
    expression: Callable[..., Column]
    learned: Mapping[str, object]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.output, self.expression(**self.learned))


@dataclass(eq=False)
class Concatenate(DataclassTransformer):
    """Concatenates numeric columns and arrays into one array of doubles."""

    inputs: Sequence[str]
    output: str = "features"

    def _transform(self, df: DataFrame) -> DataFrame:
        arrays = [
            F.col(c) if isinstance(df.schema[c].dataType, ArrayType) else F.array(c)
            for c in self.inputs
        ]
        return df.withColumn(
            self.output, F.concat(*(array.cast("array<double>") for array in arrays))
        )


@dataclass(eq=False)
class ToVector(DataclassTransformer):
    """Converts an array or sparse term counts to an MLlib vector."""

    column: str = "features"

    def _transform(self, df: DataFrame) -> DataFrame:
        if isinstance(df.schema[self.column].dataType, ArrayType):
            return df.withColumn(self.column, array_to_vector(F.col(self.column)))
        # Spark has no function to build a sparse vector, but this struct matches its Arrow representation.
        vector_struct = F.struct(
            F.lit(0).cast("tinyint").alias("type"), f"{self.column}.*"
        )
        fields = [
            StructField(f.name, VectorUDT()) if f.name == self.column else f
            for f in df.schema
        ]
        return df.withColumn(self.column, vector_struct).mapInArrow(
            lambda batches: batches, StructType(fields)
        )
