"""Standardisation and Gaussian mixture modelling of the flower measurements."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.features.scaling import Standardizer
from foldwise.functions import sql
from foldwise.models.gaussians import fit_mixture
from foldwise.operators.blocks import training_set
from foldwise.plans.flowers.table import load_valid
from foldwise.runtime import create_small_df, ensure_parallelism
from foldwise.sources.outputs import Outputs

N_COMPONENTS = 3


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement's scaled and inverse-transformed values, with the mean and standard deviation used."""
    flowers = load_valid(spark, data_dir)
    scaling = Standardizer().fit(flowers)
    scaled = scaling.transform(flowers).withColumn(
        "original", scaling.restored("features")
    )
    exploded = scaled.selectExpr(
        "id", "original", "posexplode_outer(features) AS (pos, scaled)"
    )
    means, stds = (
        sql.typed_literal(stats, "ARRAY<DOUBLE>")
        for stats in (scaling.means, scaling.deviations)
    )
    return exploded.selectExpr(
        "id",
        "pos",
        f"{means}[pos] AS mean",
        f"{stds}[pos] AS std",
        "scaled",
        "original[pos] AS restored",
    )


def gaussian_mixture(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a mixture of three Gaussians, write `components`, and return each flower's component and log density."""
    flowers = load_valid(spark, data_dir).drop("label")
    with training_set(ensure_parallelism(flowers)) as training:
        mixture = fit_mixture(training, N_COMPONENTS)
    components = create_small_df(
        spark,
        [
            (
                i,
                mixture.weights[i],
                component.mean.tolist(),
                component.covariance.tolist(),
            )
            for i, component in enumerate(mixture.components)
        ],
        "component int, weight double, mean array<double>, covariance array<array<double>>",
    )
    Outputs.at(spark, output, "flower-mixture").report("components", components)
    return mixture.assign(flowers)
