"""Monitor the error of a saved price model on a stream of house sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import metrics
from foldwise.plans.houses import table
from foldwise.plans.houses.jobs import load_price_model, train_model
from foldwise.plans.houses.table import HOUSES
from foldwise.sources.outputs import Outputs
from foldwise.streaming.upserts import (
    UpsertTable,
    append_stream,
    await_all,
    read_stream,
)


def track_monthly_error(
    spark: SparkSession,
    model: str,
    arriving: str,
    output: str,
    keep_running: bool = False,
) -> DataFrame:
    """Score a Parquet file stream of sales with a saved model and upsert the RMSE for each sale month.

    No watermark is used: the state is only one row per month, so late data is always counted. Invalid
    sales are written to `quarantine`. Rerunning with the same output resumes from the last checkpoint.
    """
    sales = read_stream(spark, arriving, HOUSES.schema)
    scored = load_price_model(spark, model).transform(table.valid(sales))
    monthly_error = scored.groupBy("yr_sold", "mo_sold").agg(
        F.count("*").alias("n"), metrics.rmse("sale_price").alias("rmse")
    )
    error_table = UpsertTable(
        spark,
        f"{output}/monthly_error",
        "yr_sold int, mo_sold int, n bigint, rmse double",
        ["yr_sold", "mo_sold"],
    )
    await_all(
        [
            error_table.follow(monthly_error, keep_running),
            append_stream(table.rejected(sales), f"{output}/quarantine", keep_running),
        ]
    )
    return error_table.read()


def stream_monthly_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on the sales in `data_dir`, then stream those sales to track its monthly error.

    A resumed run reuses the saved model, so that all months are evaluated with the same one.
    """
    outputs = Outputs.at(spark, output, "house-monthly-error")
    if not outputs.is_complete("model"):
        train_model(spark, HOUSES.path(data_dir), outputs.folder)
    return track_monthly_error(
        spark, outputs.path("model"), HOUSES.path(data_dir), outputs.folder
    )
