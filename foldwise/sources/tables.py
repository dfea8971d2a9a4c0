"""Input tables with a declared schema, stored as Parquet or as CSV with a header."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from foldwise import files
from foldwise.functions import sql
from foldwise.sources import csv


@dataclass(frozen=True)
class Table:
    """The name and schema of an input table.

    Source columns are matched by name, ignoring case and underscores, so the CSV header `SalePrice` matches
    `sale_price`. Use `aliases` to map headers that differ in other ways. In CSV files, `NA` is read as null
    unless `raw` is set. `multiline` allows fields to span lines; disable it to let Spark split a large CSV
    file across tasks.
    """

    name: str
    columns: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    raw: bool = False
    multiline: bool = True

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{sql.quote_identifier(name)} {dtype}"
            for name, dtype in self.columns.items()
        )

    def unlabelled(self, label_col: str) -> "Table":
        """Return the matching `<name>_new` table of rows to score, without the label column."""
        columns = {
            name: dtype for name, dtype in self.columns.items() if name != label_col
        }
        return replace(self, name=f"{self.name}_new", columns=columns)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path in `data_dir`."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns from a file or directory. A value that cannot be cast to its type is an error."""
        is_csv = _has_csv_files(spark, path)
        source_df = (
            csv.read_csv_as_strings(spark, path, self.multiline)
            if is_csv
            else spark.read.parquet(path)
        )
        if source_df.dtypes == list(self.columns.items()) and not is_csv:
            return source_df
        source_exprs = {
            _normalize_column_name(self.aliases.get(name, name)): sql.quote_identifier(
                name
            )
            for name in source_df.columns
        }
        if missing_cols := [
            name
            for name in self.columns
            if _normalize_column_name(name) not in source_exprs
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
        if is_csv and not self.raw:
            source_exprs = {
                name: sql.present(expr) for name, expr in source_exprs.items()
            }
        return source_df.selectExpr(
            *(
                f"CAST({source_exprs[_normalize_column_name(name)]} AS {dtype}) AS {sql.quote_identifier(name)}"
                for name, dtype in self.columns.items()
            )
        )


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


def _has_csv_files(spark: SparkSession, path: str) -> bool:
    if path.endswith((".csv", ".parquet")):
        return path.endswith(".csv")
    return bool(files.find(spark, path, "*.csv"))


def union_labelled_and_new(labelled_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union the labelled rows with the rows to score, adding an `is_new` flag to distinguish them."""
    flagged_df = labelled_df.selectExpr("false AS is_new", "*")
    return flagged_df.unionByName(
        new_df.selectExpr("true AS is_new", "*"), allowMissingColumns=True
    )


def read_or_materialize(
    spark: SparkSession, cache_dir: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Read a committed copy from `cache_dir`, or materialise one with `build_df` if none exists.

    Each attempt writes to a unique subdirectory that is used only after Spark marks it complete. Partial output
    from interrupted or concurrent attempts is therefore never read, and no cleanup is needed.
    """
    committed_paths = files.find_completed(spark, cache_dir, "copy-*")
    if committed_paths:
        return spark.read.parquet(committed_paths[0])
    df = build_df()
    path = f"{cache_dir}/copy-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
