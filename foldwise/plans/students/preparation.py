"""Profiling and feature preparation for the student survey data."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.features.columns import ColumnEncoder, NumericFeature
from foldwise.features.flags import YesNoDetector
from foldwise.functions import sql
from foldwise.functions.vectors import monomials
from foldwise.operators import profile
from foldwise.plans.students import table
from foldwise.plans.students.table import STUDENTS
from foldwise.runtime import cached


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey column's type and non-missing count, plus distribution statistics for numeric columns."""
    return profile.profile(STUDENTS.load(spark, data_dir).drop("id"))


def yes_no_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's binary flag for every column that contains only yes/no values."""
    students = STUDENTS.load(spark, data_dir)
    return YesNoDetector().fit(students).cells(students)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded features of every valid student as `(id, feature, value)` rows."""
    with cached(table.as_examples(STUDENTS.load(spark, data_dir))) as examples:
        encoder_model = table.encoder(examples).fit(examples)
    exploded_df = encoder_model.transform(examples).selectExpr(
        "id", "posexplode_outer(features) AS (position, value)"
    )
    return exploded_df.selectExpr(
        "id",
        f"{sql.typed_literal(encoder_model.names(), 'ARRAY<STRING>')}[position] AS feature",
        "value",
    )


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unscaled monomials of the numeric features up to degree two, after median imputation."""
    students = STUDENTS.load(spark, data_dir)
    numeric_cols = profile.numeric_columns(students, without=["id", "walc"])
    medians = (
        ColumnEncoder([NumericFeature(name) for name in numeric_cols])
        .fit(students)
        .fills()
    )
    impute_exprs = (
        f"coalesce({name}, {sql.literal(medians[name] or 0.0)}) AS {name}"
        for name in numeric_cols
    )
    return students.selectExpr("id", *impute_exprs).select(
        "id", monomials(numeric_cols, degree=2).alias("features")
    )
