"""Schema and readers for the flowers table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.vectors import is_complete
from foldwise.sources.tables import Table

FLOWERS = Table(
    "flowers", {"id": "bigint", "features": "array<double>", "label": "int"}
)
MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def read_valid(spark: SparkSession, source: str) -> DataFrame:
    """Read the flowers that have a species label and all four measurements."""
    return FLOWERS.read(spark, source).filter(
        F.col("label").isNotNull() & is_complete("features", len(MEASUREMENTS))
    )


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid(spark, FLOWERS.path(data_dir))
