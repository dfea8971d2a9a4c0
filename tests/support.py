"""Test helpers for reading and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.plans.statements import load_sql


def to_sorted_pandas(df: DataFrame, *key_columns: str) -> pd.DataFrame:
    """Convert to pandas, assert that the key is unique, and sort by it."""
    result = df.toArrow().to_pandas()
    assert not result.duplicated(list(key_columns)).any()
    return result.sort_values(list(key_columns), ignore_index=True)


def read_parquet_output(output_dir: Path | str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(output_dir, name))


def read_csv_export(output_dir: Path | str) -> pd.DataFrame:
    """Assert that a job's CSV export completed and return its rows sorted by the first column."""
    assert Path(output_dir, "export", "_SUCCESS").exists()
    df = pd.concat(
        part
        for part in map(pd.read_csv, Path(output_dir, "export").glob("*.csv"))
        if len(part)
    )
    return df.sort_values(df.columns[0], ignore_index=True)


def make_examples_df(
    spark, x: np.ndarray, labels: np.ndarray, num_partitions: int = 3
) -> DataFrame:
    """Build an `(id, label, features)` DataFrame from vectors and labels, with IDs starting at 0."""
    label_type = "int" if labels.dtype.kind in "iu" else "double"
    rows = list(zip(range(len(x)), labels.tolist(), x.tolist()))
    df = spark.createDataFrame(
        rows, f"id bigint, label {label_type}, features array<double>"
    )
    return df.repartition(num_partitions, "id").sortWithinPartitions("id")


def assert_proportional(strata: pd.Series, sample_mask: pd.Series) -> None:
    """Assert that each stratum's sample size differs from its proportional share by less than one row."""
    counts = sample_mask.groupby(strata, dropna=False).agg(["sum", "size"])
    assert (
        abs(counts["sum"] - counts["size"] * sample_mask.sum() / len(sample_mask)) < 1
    ).all()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
