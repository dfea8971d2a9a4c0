"""Evaluation metrics for scored DataFrames. Binary labels are 0 and 1, where 1 is the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions import sql
from foldwise.operators.ranking import running_totals
from foldwise.runtime import collect_at_most

MAX_CLASSES = 10_000

_PRECISION = "coalesce(try_divide(tp, tp + fp), 0) AS precision_score"
_RECALL = "coalesce(try_divide(tp, tp + fn), 0) AS recall_score"
_F1 = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1"
_ACCURACY = "coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0) AS accuracy"


def accuracy(label: str = "label", prediction: str = "prediction") -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.expr(
        f"avg(int({sql.quote_identifier(label)} = {sql.quote_identifier(prediction)}))"
    )


def rmse(label: str = "label", prediction: str = "prediction") -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.expr(
        f"sqrt(avg(pow({sql.quote_identifier(label)} - {sql.quote_identifier(prediction)}, 2)))"
    )


def mean_absolute_error(label: str = "label", prediction: str = "prediction") -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.expr(
        f"avg(abs({sql.quote_identifier(label)} - {sql.quote_identifier(prediction)}))"
    )


def log_loss(label: str = "label", margin: str = "margin") -> Column:
    """Return an aggregate expression for the mean cross-entropy of margins, in an overflow-safe form."""
    z = sql.quote_identifier(margin)
    return F.expr(
        f"avg(greatest({z}, 0) - {sql.quote_identifier(label)} * {z} + log1p(exp(-abs({z}))))"
    )


def compute_accuracy_by_group(
    scored_df: DataFrame,
    predictions: Sequence[str],
    group_col: str,
    label: str = "label",
) -> DataFrame:
    """Return the accuracy of each prediction column per split or fold as `(group_col, n, model, accuracy)`."""
    wide_df = scored_df.groupBy(group_col).agg(
        F.count("*").alias("n"), *(accuracy(label, p).alias(p) for p in predictions)
    )
    return wide_df.unpivot([group_col, "n"], list(predictions), "model", "accuracy")


def with_group_metric(
    scored_df: DataFrame, group_col: str, output_col: str, metric: Column
) -> DataFrame:
    """Add a column with the aggregate metric of each row's split or fold, using a map literal instead of a window."""
    scores = dict(
        collect_at_most(
            scored_df.groupBy(group_col).agg(metric),
            MAX_CLASSES,
            f"values of {group_col}",
        )
    )
    return scored_df.withColumn(
        output_col,
        F.expr(
            f"double({sql.literal(scores)}[{sql.quote_identifier(group_col)}])"
            if scores
            else "NULL"
        ),
    )


def binary_metrics(
    scored_df: DataFrame, label: str = "label", margin: str = "margin"
) -> DataFrame:
    """Return one row with the confusion counts, accuracy, precision, recall, F1 and log loss.

    A margin above zero predicts the positive class. Ratios with a zero denominator are reported as 0.
    """
    y = sql.quote_identifier(label)
    z = sql.quote_identifier(margin)
    conditions = {"tp": (1, ">"), "fp": (0, ">"), "fn": (1, "<="), "tn": (0, "<=")}
    counts = [
        F.expr(f"count_if({y} = {value} AND {z} {op} 0) AS {name}")
        for name, (value, op) in conditions.items()
    ]
    totals_df = scored_df.agg(*counts, log_loss(label, margin).alias("log_loss"))
    return totals_df.selectExpr(
        *conditions, _ACCURACY, _PRECISION, _RECALL, _F1, "log_loss"
    )


def threshold_counts(
    scored_df: DataFrame, label: str = "label", score: str = "margin"
) -> DataFrame:
    """Return the confusion counts for `score >= threshold` at each distinct score. Ties share one threshold."""
    per_score_df = scored_df.groupBy(
        F.expr(f"{sql.quote_identifier(score)} + 0D").alias("threshold")
    ).agg(
        F.expr(f"count_if({sql.quote_identifier(label)} = 1) AS positives"),
        F.expr(f"count_if({sql.quote_identifier(label)} = 0) AS negatives"),
    )
    count_exprs = {"tp": F.col("positives"), "fp": F.col("negatives")}
    counts_df, totals = running_totals(per_score_df, [F.desc("threshold")], count_exprs)
    return counts_df.selectExpr(
        "threshold",
        "tp",
        "fp",
        f"{totals['tp']} - tp AS fn",
        f"{totals['fp']} - fp AS tn",
    )


def precision_recall_curve(
    scored_df: DataFrame, label: str = "label", score: str = "margin"
) -> DataFrame:
    return threshold_counts(scored_df, label, score).selectExpr(
        "threshold", "tp", "fp", _PRECISION, _RECALL
    )


def roc_curve(
    scored_df: DataFrame, label: str = "label", score: str = "margin"
) -> DataFrame:
    """Return the false and true positive rates at each distinct score. A rate is null if its class is absent."""
    counts_df = threshold_counts(scored_df, label, score)
    return counts_df.selectExpr(
        "threshold", "try_divide(fp, fp + tn) AS fpr", "try_divide(tp, tp + fn) AS tpr"
    )


def best_f1_threshold(
    scored_df: DataFrame, label: str = "label", score: str = "margin"
) -> DataFrame:
    """Return the threshold that maximizes F1 (the lowest if tied), with its precision, recall and accuracy."""
    metrics_df = threshold_counts(scored_df, label, score).selectExpr(
        "threshold", _F1, _PRECISION, _RECALL, _ACCURACY
    )
    return metrics_df.orderBy(F.desc("f1"), "threshold").limit(1)


def get_distinct_classes(df: DataFrame, *columns: str) -> list:
    """Return the sorted distinct non-null values across the given columns."""
    distinct_df = df.select(F.explode(F.array(*columns))).dropna().distinct()
    return sorted(
        value for (value,) in collect_at_most(distinct_df, MAX_CLASSES, "classes")
    )


def confusion_matrix(
    scored_df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Return the count `n` and `error_rate` for every `(actual, predicted)` pair, including zero counts.

    The rate is the count normalized by actual class, with the diagonal set to 0 to highlight misclassifications.
    """
    pairs_df = scored_df.select(
        F.col(label).alias("actual"), F.col(prediction).alias("predicted")
    ).dropna()
    classes_sql = f"CAST({sql.literal(get_distinct_classes(pairs_df, 'actual', 'predicted'))} AS ARRAY<{pairs_df.dtypes[0][1]}>)"
    zero_counts_df = scored_df.sparkSession.range(1).selectExpr(
        f"explode({classes_sql}) AS actual"
    )
    zero_counts_df = zero_counts_df.selectExpr(
        "actual", f"explode({classes_sql}) AS predicted", "0L AS n"
    )
    grouped = (
        pairs_df.selectExpr("*", "1L AS n")
        .union(zero_counts_df)
        .groupBy("actual", "predicted")
    )
    return grouped.agg(F.sum("n").alias("n")).selectExpr(
        "*",
        "IF(actual = predicted, 0, try_divide(n, sum(n) OVER (PARTITION BY actual))) AS error_rate",
    )
