"""Linear decision boundary separating one species from the rest by petal length and width."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.features.scaling import Scaling, Standardizer
from foldwise.functions.vectors import select_elements
from foldwise.models.exact_classifiers import fit_squared_hinge
from foldwise.models.linear import LinearModel
from foldwise.plans.flowers import table
from foldwise.plans.flowers.table import FLOWERS, MEASUREMENTS
from foldwise.runtime import create_small_df, ensure_parallelism
from foldwise.sources.outputs import Outputs

TARGET_SPECIES = 2
PETAL_FEATURES = ("petal_length", "petal_width")
# Petal lengths at which the decision boundary is evaluated.
BOUNDARY_PETAL_LENGTHS = np.linspace(0.8, 7, 100)


def compute_decision_boundary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a one-vs-rest linear SVM on the petal features and compute its decision boundary in original units.

    Writes `petals` (the features of both classes) and `boundary`. Returns `boundary`: the petal width on the
    decision boundary at 100 petal lengths, with the weights and intercept of the standardised model.
    """
    outputs = Outputs.at(spark, output, "flower-boundary")
    petals = _select_petal_features(table.read_valid(spark, source))
    outputs.table(
        "petals",
        petals.selectExpr(
            "id",
            "label = 1 AS is_positive",
            *(f"features[{i}] AS {name}" for i, name in enumerate(PETAL_FEATURES)),
        ),
    )
    scaling, model = _fit_scaled_svm(petals)
    unscaled_model = _unscale_model(scaling, model)
    (length_weight, width_weight), intercept = (
        unscaled_model.weights[:, 0],
        unscaled_model.intercepts[0],
    )
    boundary = create_small_df(
        spark,
        [
            (
                step,
                length,
                (
                    -(length_weight * length + intercept) / width_weight
                    if width_weight
                    else None
                ),
                *model.weights[:, 0],
                *model.intercepts,
            )
            for step, length in enumerate(BOUNDARY_PETAL_LENGTHS)
        ],
        "step int, x0 double, x1 double, w0 double, w1 double, b double",
    )
    outputs.report("boundary", boundary)
    return boundary


def boundary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_decision_boundary` on the flowers table in `data_dir`."""
    return compute_decision_boundary(spark, FLOWERS.path(data_dir))


def boundary_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower's margin and signed distance from the decision boundary in original units."""
    petals = _select_petal_features(table.load_valid(spark, data_dir))
    unscaled_model = _unscale_model(*_fit_scaled_svm(petals))
    margins = petals.select(
        "id",
        F.expr("label = 1 AS is_positive"),
        unscaled_model.margin().alias("margin"),
    )
    distance = F.try_divide("margin", F.lit(math.hypot(*unscaled_model.weights[:, 0])))
    return margins.withColumns(
        {"distance": distance, "predicted_positive": F.expr("margin > 0")}
    )


def _select_petal_features(flowers: DataFrame) -> DataFrame:
    features = select_elements("features", map(MEASUREMENTS.index, PETAL_FEATURES))
    return flowers.select(
        "id",
        F.expr(f"int(label = {TARGET_SPECIES}) AS label"),
        features.alias("features"),
    )


def _fit_scaled_svm(petals: DataFrame) -> tuple[Scaling, LinearModel]:
    scaling = Standardizer().fit(petals)
    return (
        scaling,
        fit_squared_hinge(scaling.transform(ensure_parallelism(petals)), costs=[1])[0],
    )


def _unscale_model(scaling: Scaling, model: LinearModel) -> LinearModel:
    stds = np.array(scaling.deviations)[:, None]
    weights = np.divide(
        model.weights, stds, out=np.zeros_like(model.weights), where=stds > 0
    )
    return LinearModel(weights, model.intercepts - np.array(scaling.means) @ weights)
