"""Schema, readers and holdout split for the labelled points table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.vectors import is_complete
from foldwise.operators.splits import random_split
from foldwise.sources.tables import Table

POINTS = Table("points", {"id": "bigint", "features": "array<double>", "label": "int"})
SEED = 42
N_SUBSAMPLES = 1000
SAMPLE_SIZE = 100


def read_valid(spark: SparkSession, source: str) -> DataFrame:
    """Read the points that have two finite coordinates and a label of 0 or 1."""
    return POINTS.read(spark, source).filter(
        F.expr("label IN (0, 1)") & is_complete("features", 2)
    )


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid(spark, POINTS.path(data_dir))


def with_holdout(points: DataFrame) -> DataFrame:
    """Add a random 80/20 train/test `split` column."""
    return random_split(points, {"train": 4, "test": 1}, SEED, with_sizes=True)
