"""Reproducible random splits and subsamples of the points table."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.splits import draw_subsamples
from foldwise.plans.points import table


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's train/test assignment and the row count of its split."""
    split_df = table.with_holdout(table.load_valid(spark, data_dir)).selectExpr(
        "*", "4 * stratum_rows DIV 5 AS n_train"
    )
    return split_df.selectExpr(
        "id",
        "label",
        "split",
        "IF(split = 'train', n_train, stratum_rows - n_train) AS split_rows",
    )


def repeated_subsamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 1,000 independent subsamples of 100 points, each sampled without replacement."""
    return draw_subsamples(
        table.load_valid(spark, data_dir).select("id", "label"),
        table.N_SUBSAMPLES,
        table.SAMPLE_SIZE,
        table.SEED,
    )
