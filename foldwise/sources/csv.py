"""Text-preserving reads and writes of CSV files with headers, plus schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import sql
from foldwise.runtime import create_small_df

# Embedded quotes are escaped by doubling, and there is no other escape character. Setting the line
# separator explicitly preserves carriage returns within fields.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null markers and numeric patterns used for type inference.
NULL_VALUES = ("", "NA", "NaN")
INTEGER_PATTERN = sql.anchor_pattern("[+-]?[0-9]+")
NUMBER_PATTERN = sql.anchor_pattern(
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))"
)
# (reported kind, Spark SQL type, predicate a value must satisfy), ordered from narrowest to widest.
TYPE_PRECEDENCE = (
    (
        "integer",
        "bigint",
        f"field RLIKE {sql.literal(INTEGER_PATTERN)} AND try_cast(field AS bigint) IS NOT NULL",
    ),
    (
        "integer",
        "decimal(38, 0)",
        f"field RLIKE {sql.literal(sql.anchor_pattern('[+-]?[0-9]{1,38}'))}",
    ),
    ("integer", "double", f"field RLIKE {sql.literal(INTEGER_PATTERN)}"),
    ("double", "double", f"field RLIKE {sql.literal(NUMBER_PATTERN)}"),
    ("string", "string", "true"),
)


def write_csv(
    df: DataFrame, path: str, null_value: str = "", mode: str = "errorifexists"
) -> None:
    """Write one CSV file with a header per partition, encoding nulls as `null_value`."""
    df.write.mode(mode).options(**CSV_OPTIONS, nullValue=null_value).csv(path)


def read_csv_as_strings(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or directory with headers into string columns. Empty fields become null.

    With `multiline`, fields may span lines, so each file is read by one task. Otherwise, large files are split.
    """
    options = {**CSV_OPTIONS, "multiLine": multiline, "enforceSchema": False}
    raw_df = spark.read.options(**options).csv(path)
    if raw_df.columns and raw_df.columns[-1].endswith("\r"):
        del options["lineSep"]
        raw_df = spark.read.options(**options).csv(path)
    return raw_df


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Infer each string column's narrowest type from all rows, and count its present and missing values."""
    return create_small_df(
        raw_df.sparkSession,
        [
            (name, i, TYPE_PRECEDENCE[rank][0], *counts)
            for i, (name, rank, *counts) in enumerate(_collect_column_stats(raw_df), 1)
        ],
        "column_name string, ordinal int, kind string, n_present bigint, n_missing bigint",
    )


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read CSV files with headers and infer their schema. Integers that overflow 64 bits get a wider type."""
    raw_df = read_csv_as_strings(spark, path, multiline)
    dtypes = {
        sql.quote_identifier(name): TYPE_PRECEDENCE[rank][1]
        for name, rank, *_ in _collect_column_stats(raw_df)
    }
    cast_exprs = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
    )
    return raw_df.replace(list(NULL_VALUES), None).selectExpr(*cast_exprs)


def _collect_column_stats(raw_df: DataFrame) -> list[tuple[str, int, int, int]]:
    """Return each column's name, highest required `TYPE_PRECEDENCE` index, and present and missing value counts."""
    is_missing = f"field IS NULL OR array_contains({sql.literal(NULL_VALUES)}, field)"
    max_rank = len(TYPE_PRECEDENCE) - 1
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {rank}"
        for rank, (*_, predicate) in enumerate(TYPE_PRECEDENCE)
    )
    stats_df = (
        raw_df.selectExpr(
            f"posexplode({sql.array(map(sql.quote_identifier, raw_df.columns))}) AS (position, field)"
        )
        .selectExpr(
            "position", f"CASE WHEN {is_missing} THEN NULL {when_clauses} END AS rung"
        )
        .groupBy("position")
        .agg(
            F.expr(f"coalesce(max(rung), {max_rank})"),
            F.count("rung"),
            F.expr("count_if(rung IS NULL)"),
        )
    )
    stats_by_position = {position: stats for position, *stats in stats_df.collect()}
    return [
        (name, *stats_by_position.get(i, (max_rank, 0, 0)))
        for i, name in enumerate(raw_df.columns)
    ]
