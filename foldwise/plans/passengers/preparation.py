"""Ingestion and feature preparation for raw passenger records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import sql
from foldwise.functions.vectors import with_bias
from foldwise.plans.passengers import table
from foldwise.plans.passengers.table import KEY, NEW_PASSENGERS, PASSENGERS
from foldwise.runtime import cached
from foldwise.sources.outputs import Outputs

FARE_OUTLIER_THRESHOLD = 500


def ingest(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Parse raw passenger records into the `passengers` table and write malformed records to `quarantine`.

    A rerun overwrites both tables. Returns one row per passenger, with null values for rejected records.
    """
    outputs = Outputs.at(spark, output, "passenger-ingest")
    with cached(table.validate_records(PASSENGERS.read(spark, source))) as records:
        parsed = outputs.table(
            "passengers",
            table.parse_records(records.filter("bad_column IS NULL")).drop(
                "bad_column"
            ),
        )
        rejected = outputs.table("quarantine", records.filter("bad_column IS NOT NULL"))
    return parsed.unionByName(
        rejected.select(KEY, "bad_column"), allowMissingColumns=True
    )


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `ingest` on the passengers table in `data_dir`."""
    return ingest(spark, PASSENGERS.path(data_dir))


def fare_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and features for fares below 500, as higher fares dominate the interaction terms."""
    return (
        table.load_valid(spark, data_dir)
        .filter(f"fare < {FARE_OUTLIER_THRESHOLD}")
        .select(KEY, "survived", *table.FEATURE_COLUMNS)
    )


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid passenger to the train, validation or test split."""
    with cached(
        table.load_valid(spark, data_dir).select(KEY, "survived")
    ) as passengers:
        return table.with_split(passengers).select(KEY, "survived", "split")


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bias term and the named, standardised interactions up to degree 3 for each valid new passenger."""
    with cached(table.load_valid(spark, data_dir)) as passengers:
        features = table.build_interactions().fit(passengers)
    encoded = features.transform(table.valid(NEW_PASSENGERS.load(spark, data_dir)))
    exploded = encoded.select(
        KEY, F.posexplode_outer(with_bias("features")).alias("position", "value")
    )
    return exploded.selectExpr(
        KEY,
        f"{sql.typed_literal(['bias', *features.names], 'ARRAY<STRING>')}[position] AS feature",
        "value",
    )
