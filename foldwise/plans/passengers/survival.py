"""Logistic regression for passenger survival: training, validation curves and prediction export."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.features.interactions import InteractionFeatures
from foldwise.functions.vectors import sigmoid
from foldwise.models.exact_classifiers import Penalty, fit_logistic
from foldwise.models.linear import LinearModel
from foldwise.operators import metrics
from foldwise.operators.blocks import Block, sum_blocks
from foldwise.plans.passengers import table
from foldwise.plans.passengers.table import DEGREE, KEY, NEW_PASSENGERS, PASSENGERS
from foldwise.runtime import cached, create_small_df
from foldwise.sources.outputs import Outputs
from foldwise.sources.tables import union_labelled_and_new

# Regularisation strengths for the final model, the degree curve and the penalty curve, respectively.
REG_STRENGTH = 1
DEGREE_CURVE_REG_STRENGTH = 3
CURVE_REG_STRENGTHS = (
    0,
    0.01,
    0.02,
    0.04,
    0.08,
    0.16,
    0.32,
    0.64,
    1.28,
    2.56,
    5.12,
    8,
    10.24,
    13,
    16,
    18,
    20,
    30,
    40,
    50,
    60,
    70,
    80,
    90,
    100,
)

# Hyperparameters are (regularisation strength, interaction degree) pairs.
FINAL_PARAMS = (REG_STRENGTH, DEGREE)
PENALTY_CURVE_PARAMS = [(strength, DEGREE) for strength in CURVE_REG_STRENGTHS]
DEGREE_CURVE_PARAMS = [(DEGREE_CURVE_REG_STRENGTH, degree) for degree in range(1, 10)]


class HyperparameterSweep:
    """Fit one logistic model per hyperparameter pair in shared passes over the train split, and record the losses."""

    def __init__(self, passengers: DataFrame, param_grid: Sequence[tuple[float, int]]):
        self.spark = passengers.sparkSession
        self.settings = list(param_grid)
        self.features = table.build_interactions(
            max(degree for _, degree in param_grid)
        ).fit(passengers.filter("split = 'train'"))
        encoded = self.features.transform(passengers.filter("split != 'test'"))
        encoded = encoded.selectExpr(
            "int(split = 'validation') AS trial", "survived AS label", "features"
        )
        penalties = [
            Penalty(strength, self.features.width(degree))
            for strength, degree in param_grid
        ]
        self.models = fit_logistic(encoded.filter("trial = 0"), penalties)[0]
        totals = sum_blocks(encoded, _sum_log_loss, self.models)
        self.sizes = [totals[split][0] if split in totals else 0 for split in (0, 1)]
        self.losses = {
            params: [
                totals[split][1][i] / size if size else None
                for split, size in enumerate(self.sizes)
            ]
            for i, params in enumerate(param_grid)
        }

    def penalty_curve(self) -> DataFrame:
        rows = [
            (strength, *self.sizes, *self.losses[strength, degree])
            for strength, degree in PENALTY_CURVE_PARAMS
        ]
        schema = "penalty double, n_train bigint, n_validation bigint, train_loss double, validation_loss double"
        return create_small_df(self.spark, rows, schema)

    def degree_curve(self) -> DataFrame:
        return create_small_df(
            self.spark,
            [
                (
                    degree,
                    *self.sizes,
                    self.features.width(degree),
                    *self.losses[strength, degree],
                )
                for strength, degree in DEGREE_CURVE_PARAMS
            ],
            "degree int, n_train bigint, n_validation bigint, n_features int, "
            "train_loss double, validation_loss double",
        )

    def model(
        self, params: tuple[float, int]
    ) -> tuple[InteractionFeatures, LinearModel]:
        idx = self.settings.index(params)
        features = self.features.up_to(params[1])
        return features, LinearModel(
            self.models.weights[: len(features.factors), [idx]],
            self.models.intercepts[[idx]],
        )


def predict_survival(
    spark: SparkSession, labelled: str, new: str, output: str | None = None
) -> DataFrame:
    """Fit a logistic regression on raw passenger records and export survival predictions for new passengers.

    The model is trained on 60% of the valid records. Writes `quarantine`, `degree_curve`, `penalty_curve`,
    the final model's `loss`, `model`, `predictions` and `export`, a CSV with the header `PassengerId,Survived`.
    Returns the predictions for all four splits, each with its split's accuracy.
    """
    outputs = Outputs.at(spark, output, "passenger-survival")
    records = PASSENGERS.read(spark, labelled)
    new_records = NEW_PASSENGERS.read(spark, new)
    outputs.table(
        "quarantine",
        union_labelled_and_new(table.rejected(records), table.rejected(new_records)),
    )

    with cached(table.valid(records)) as passengers:
        split_df = table.with_split(passengers)
        sweep = HyperparameterSweep(
            split_df, [FINAL_PARAMS, *PENALTY_CURVE_PARAMS, *DEGREE_CURVE_PARAMS]
        )
        all_passengers = union_labelled_and_new(
            split_df, table.valid(new_records).withColumn("split", F.lit("new"))
        )
        scored = _score_passengers(all_passengers, *sweep.model(FINAL_PARAMS)).select(
            "is_new", KEY, "split", "survived", "probability", "prediction"
        )
        predictions = outputs.table("predictions", scored)

    outputs.report("degree_curve", sweep.degree_curve())
    outputs.report("penalty_curve", sweep.penalty_curve())
    outputs.report(
        "loss",
        create_small_df(
            spark,
            [sweep.losses[FINAL_PARAMS]],
            "train_loss double, validation_loss double",
        ),
    )
    outputs.model(sweep.model(FINAL_PARAMS))
    outputs.export(
        predictions.filter("is_new").selectExpr(
            f"{KEY} AS PassengerId", "prediction AS Survived"
        )
    )
    return metrics.with_group_metric(
        predictions, "split", "accuracy", metrics.accuracy("survived")
    )


def survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `predict_survival` on the passenger tables in `data_dir`."""
    return predict_survival(
        spark, PASSENGERS.path(data_dir), NEW_PASSENGERS.path(data_dir)
    )


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all valid labelled passengers and predict the survival probability of each valid new passenger."""
    with cached(table.load_valid(spark, data_dir)) as passengers:
        features = table.build_interactions().fit(passengers)
        examples = features.transform(passengers).withColumnRenamed("survived", "label")
        model = fit_logistic(examples, [Penalty(REG_STRENGTH)])[0]
    new_passengers = table.valid(NEW_PASSENGERS.load(spark, data_dir))
    return _score_passengers(new_passengers, features, model).select(
        KEY, "probability", "prediction"
    )


def penalty_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and validation log loss for 25 regularisation strengths."""
    with cached(table.load_valid(spark, data_dir)) as passengers:
        return HyperparameterSweep(
            table.with_split(passengers), PENALTY_CURVE_PARAMS
        ).penalty_curve()


def degree_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and validation log loss for interaction degrees 1 to 9."""
    with cached(table.load_valid(spark, data_dir)) as passengers:
        return HyperparameterSweep(
            table.with_split(passengers), DEGREE_CURVE_PARAMS
        ).degree_curve()


def _score_passengers(
    passengers: DataFrame, features: InteractionFeatures, model: LinearModel
) -> DataFrame:
    scored = features.transform(passengers).withColumn(
        "probability", sigmoid(model.margin())
    )
    return scored.withColumn("prediction", F.expr("int(probability >= 0.5)"))


def _sum_log_loss(block: Block, models: LinearModel) -> tuple:
    signs = 2.0 * block["label"][:, None] - 1
    return len(block), np.logaddexp(0, -signs * models.margins(block["features"])).sum(
        axis=0
    )
