"""Schema, validation and parsing for raw passenger records."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.features.interactions import Interactions
from foldwise.functions import sql
from foldwise.operators.splits import random_split
from foldwise.runtime import deduplicate_by_key
from foldwise.sources.tables import Table

KEY = "passenger_id"
FIELDS = (
    KEY,
    "survived",
    "pclass",
    "name",
    "sex",
    "age",
    "sib_sp",
    "parch",
    "ticket",
    "fare",
    "cabin",
    "embarked",
)
PASSENGERS = Table("passengers", dict.fromkeys(FIELDS, "string"), raw=True)
NEW_PASSENGERS = PASSENGERS.unlabelled("survived")

# Default values for blank fields, and the numeric code of each port.
DEFAULT_AGE = 40
DEFAULT_FARE = 15
DEFAULT_PORT = 2
PORTS = {"C": 1, "Q": 2, "S": 3}

_INTEGER_PATTERN = " *[+-]?[0-9]{1,9} *"
_OPTIONAL_DECIMAL_PATTERN = r"( *[+-]?[0-9]{1,9}(\.[0-9]+)? *)?"
# Regex that each validated field must match. Order matters: only the first failing field is reported.
FIELD_PATTERNS = {
    "survived": _INTEGER_PATTERN,
    "pclass": _INTEGER_PATTERN,
    "age": _OPTIONAL_DECIMAL_PATTERN,
    "sib_sp": _INTEGER_PATTERN,
    "parch": _INTEGER_PATTERN,
    "fare": _OPTIONAL_DECIMAL_PATTERN,
    "embarked": f"[{''.join(PORTS)}]?",
}
PARSE_EXPRS = {
    "survived": "int(int(survived) != 0)",
    "pclass": "int(pclass)",
    "sex": "IF(sex = 'male', -1, 1)",
    "age": f"IF(age != '', double(age), {DEFAULT_AGE})",
    "sib_sp": "int(sib_sp)",
    "parch": "int(parch)",
    "fare": f"IF(fare != '', double(fare), {DEFAULT_FARE})",
    "embarked": f"IF(embarked != '', int({sql.literal(PORTS)}[embarked]), {DEFAULT_PORT})",
}

FEATURE_COLUMNS = ("sex", "age", "pclass", "fare", "sib_sp", "parch")
DEGREE = 3


def validate_records(records: DataFrame) -> DataFrame:
    """Deduplicate raw records by key and add `bad_column`: the first malformed field, or null if there is none."""
    when_clauses = (
        f"WHEN coalesce({name}, '') NOT RLIKE {sql.literal(sql.anchor_pattern(pattern))} THEN '{name}'"
        for name, pattern in FIELD_PATTERNS.items()
        if name in records.columns
    )
    return deduplicate_by_key(records, KEY).selectExpr(
        "*", f"CASE {' '.join(when_clauses)} END AS bad_column"
    )


def parse_records(validated_records: DataFrame) -> DataFrame:
    """Parse validated records into typed columns, which are all null when `bad_column` is set."""
    select_exprs = (
        f"IF(bad_column IS NULL, {expr}, NULL) AS {name}"
        for name, expr in PARSE_EXPRS.items()
        if name in validated_records.columns
    )
    return validated_records.selectExpr(KEY, *select_exprs, "bad_column")


def valid(records: DataFrame) -> DataFrame:
    """Return the valid records, parsed into typed columns."""
    return (
        parse_records(validate_records(records))
        .filter("bad_column IS NULL")
        .drop("bad_column")
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return the malformed records, unparsed, with their `bad_column`."""
    return validate_records(records).filter("bad_column IS NOT NULL")


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(PASSENGERS.load(spark, data_dir))


def with_split(passengers: DataFrame) -> DataFrame:
    """Add a random 60/20/20 train/validation/test `split` column."""
    return random_split(
        passengers, {"train": 3, "validation": 1, "test": 1}, seed=3, key=KEY
    )


def build_interactions(degree: int = DEGREE) -> Interactions:
    """Build interaction features from sex, age, ticket class, fare and the counts of relatives on board."""
    return Interactions(FEATURE_COLUMNS, degree, categorical=["pclass"])
