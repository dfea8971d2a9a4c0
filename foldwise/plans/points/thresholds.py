"""Binary classification metrics that use each point's first coordinate as its decision score (margin)."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import metrics
from foldwise.plans.points.table import load_valid


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall, F1 and log loss at a threshold of zero."""
    return metrics.binary_metrics(_load_scored_points(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score."""
    return metrics.precision_recall_curve(_load_scored_points(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false and true positive rates at every distinct score."""
    return metrics.roc_curve(_load_scored_points(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises F1, with its precision, recall and accuracy."""
    return metrics.best_f1_threshold(_load_scored_points(spark, data_dir))


def _load_scored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_valid(spark, data_dir).selectExpr("label", "features[0] AS margin")
