"""Queries on face images grouped by person."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.functions import sql
from foldwise.models.kmeans import class_centres, with_distances
from foldwise.models.silhouette import label_silhouettes
from foldwise.operators.blocks import training_set
from foldwise.plans.faces import table
from foldwise.plans.faces.table import FACES
from foldwise.runtime import cached, create_small_df


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's position in a five-column gallery of that person's images."""
    return table.gallery(table.valid(FACES.load(spark, data_dir)), "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each image to the training, validation or test split, and include the image count for its label."""
    with cached(
        table.valid(FACES.load(spark, data_dir)).select("id", "label")
    ) as faces_df:
        return table.with_split(faces_df).selectExpr(
            "id", "label", "stratum_rows AS label_rows", "split"
        )


def centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each image to every person's centroid and flag the nearest one."""
    with cached(table.load_valid(spark, data_dir)) as faces_df:
        centroids = class_centres(faces_df)
    distances_df = with_distances(
        faces_df.drop("label"), np.array(list(centroids.values()))
    )
    exploded_df = distances_df.selectExpr(
        "*", "array_position(features, array_min(features)) - 1 AS nearest"
    ).selectExpr("id", "nearest", "posexplode(features) AS (position, distance)")
    labels_sql = sql.typed_literal(list(centroids), "ARRAY<INT>")
    return exploded_df.selectExpr(
        "id",
        f"{labels_sql}[position] AS centre_label",
        "distance",
        "position = nearest AS is_nearest",
    )


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette score per person and overall."""
    with training_set(table.load_valid(spark, data_dir)) as training_data:
        labels, silhouettes = label_silhouettes(training_data)
    rows = [
        (label, size, total / size, silhouettes.overall)
        for label, size, total in zip(labels, *silhouettes)
    ]
    report_df = create_small_df(
        spark, rows, "label int, n bigint, silhouette double, overall double"
    )
    return report_df.replace(math.nan, None, ["silhouette", "overall"])
