"""Data profiling and feature preparation for house sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.features.columns import CategoricalFeature, ColumnEncoder, NumericFeature
from foldwise.features.stages import Derive
from foldwise.functions import sql
from foldwise.operators import profile
from foldwise.plans.houses import table
from foldwise.plans.houses.table import HOUSES, NEW_HOUSES
from foldwise.runtime import cached, ensure_parallelism
from foldwise.sources import csv
from foldwise.sources.outputs import Outputs
from foldwise.sources.tables import union_labelled_and_new


def csv_schema_inference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the sales as CSV with a header, then infer column types and missing values from the files alone."""
    return csv.infer_column_types(
        csv.read_csv_as_strings(spark, _export_houses_csv(spark, data_dir, output))
    )


def csv_typed_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the sales through CSV with a header, inferring the schema and reading missing values as null."""
    return csv.read_csv_with_inferred_schema(
        spark, _export_houses_csv(spark, data_dir, output)
    )


def validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per value, in the labelled or new houses, that is invalid for encoding or training."""
    rejected = union_labelled_and_new(
        *(
            table.rejected(source.load(spark, data_dir))
            for source in (HOUSES, NEW_HOUSES)
        )
    )
    return rejected.selectExpr("is_new", "id", "inline_outer(problems)")


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the dwelling code as a string, months from January 2006 to the sale, and years since remodelling.

    Years are relative to the latest remodelling year in the labelled sales, so new houses cannot shift them.
    """
    houses = HOUSES.load(spark, data_dir)
    year = F.col("year_remod_add").cast("bigint")
    remodeled_ago = Derive(
        "remodeled_ago", lambda latest: F.lit(latest) - year, {"latest": F.max(year)}
    ).fit(houses)
    return remodeled_ago.transform(
        union_labelled_and_new(houses, NEW_HOUSES.load(spark, data_dir))
    ).selectExpr(
        "is_new",
        "id",
        "string(ms_sub_class) AS ms_sub_class",
        f"{table.SALE_MONTH_INDEX_EXPR} AS sold_months",
        "remodeled_ago",
    )


def numeric_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of the five sales with the lowest ids."""
    houses = HOUSES.load(spark, data_dir)
    return profile.head(houses, profile.numeric_columns(houses, without=["id"]))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric column."""
    houses = HOUSES.load(spark, data_dir)
    return profile.histograms(houses, profile.numeric_columns(houses, without=["id"]))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of each numeric column in one scan, with a relative rank error of at most 0.001."""
    houses = HOUSES.load(spark, data_dir)
    return profile.approximate_quantiles(
        houses, profile.numeric_columns(houses, without=["id"])
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid sale's train/test assignment and the size of its quality stratum."""
    ratings = table.valid(HOUSES.load(spark, data_dir)).select("id", "overall_qual")
    return table.with_holdout(ratings).select(
        "id", "overall_qual", "stratum_rows", "split"
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the new houses with the exact medians of the labelled houses."""
    new_houses = NEW_HOUSES.load(spark, data_dir)
    features = [
        NumericFeature(name)
        for name in profile.numeric_columns(new_houses, without=["id", "ms_sub_class"])
    ]
    return (
        ColumnEncoder(features)
        .fit(HOUSES.load(spark, data_dir))
        .number_cells(new_houses)
    )


def category_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in the new houses with a constant or the mode of the labelled houses."""
    new_houses = NEW_HOUSES.load(spark, data_dir)
    features = [
        CategoricalFeature(name, levels=(), fill=table.FILL_VALUES.get(name, "NA"))
        for name in profile.text_columns(new_houses)
    ]
    imputed = (
        ColumnEncoder(features)
        .fit(HOUSES.load(spark, data_dir))
        .category_cells(new_houses)
    )
    return imputed.select("id", "column_name", "value", "was_missing")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot vector size and active index, if any, for each new house and nominal column."""
    encoder = ColumnEncoder(table.ONE_HOT_FEATURES).fit(HOUSES.load(spark, data_dir))
    return encoder.category_cells(NEW_HOUSES.load(spark, data_dir)).select(
        "id", "column_name", "width", "slot"
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each ordinal value as its index in the declared levels, or null if it is not declared."""
    houses = HOUSES.load(spark, data_dir)
    return (
        ColumnEncoder(table.ORDINAL_FEATURES)
        .fit(houses)
        .category_cells(houses)
        .selectExpr("id", "column_name", "slot AS code")
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named features of each valid new house in long format, omitting one-hot indicators that are 0."""
    with cached(table.load_valid(spark, data_dir)) as houses:
        encoder = table.encoder().fit(houses)
    encoded = encoder.transform(table.valid(NEW_HOUSES.load(spark, data_dir)))
    exploded = encoded.selectExpr(
        "id", "posexplode_outer(features) AS (position, value)"
    )
    features = exploded.selectExpr(
        "id",
        f"{sql.typed_literal(encoder.names(), 'ARRAY<STRING>')}[position] AS feature",
        "value",
    )
    return features.filter("value != 0 OR NOT contains(feature, '=')")


def _export_houses_csv(spark: SparkSession, data_dir: str, output: str | None) -> str:
    return Outputs.at(spark, output, "house-csv").export(
        ensure_parallelism(HOUSES.load(spark, data_dir)), missing="NA"
    )
