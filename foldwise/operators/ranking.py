"""Exact ranks and running totals without moving an entire table or group into a single partition.

Rows are range-partitioned. Each partition is numbered or summed independently and then offset by the
totals of the preceding partitions. Spark resamples the range boundaries on every run, so the partitioned
data is checkpointed: a retried task must see the same partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.lookup import lookup
from foldwise.runtime import checkpoint, create_small_df


def running_totals(
    df: DataFrame, order: Sequence[Column | str], exprs: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an inclusive running total for each integer expression. `order` must be a unique sort key.

    Returns the DataFrame and the grand totals.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    sums_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    grand_totals, offsets = dict.fromkeys(exprs, 0), []
    for row in sorted(sums_df.collect()):
        offsets.append((row["_range"], list(grand_totals.values())))
        grand_totals = {name: total + row[name] for name, total in grand_totals.items()}
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets_df = F.broadcast(
        create_small_df(df.sparkSession, offsets, "_range int, _before array<bigint>")
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_cols = {
        name: F.sum(expr).over(window) + F.col("_before")[i]
        for i, (name, expr) in enumerate(exprs.items())
    }
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumns(total_cols)
        .drop("_range", "_before"),
        grand_totals,
    )


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "place"
) -> DataFrame:
    """Add a zero-based global row index. `order` must be a unique sort key."""
    numbered_df, _ = running_totals(df, order, {output_col: F.lit(1)})
    return numbered_df.withColumn(output_col, F.col(output_col) - 1)


def with_group_row_index(
    df: DataFrame, group_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add `place`, the zero-based row index within each group, and `group_size`. Null keys form their own group.

    A large group spans multiple partitions, so it is indexed in parallel.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(group_col, *order)
        .sortWithinPartitions(group_col, *order)
        .withColumn(
            "_piece", F.struct(group_col, F.spark_partition_id().alias("_range"))
        )
        .withColumn("_serial", F.monotonically_increasing_id())
    )
    counts_df = partitioned_df.groupBy("_piece").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    group_window = Window.partitionBy(F.col("_piece")[group_col])
    offsets_df = counts_df.withColumns(
        {
            "_shift": F.sum("_rows").over(group_window.orderBy("_piece._range"))
            - F.expr("_last + 1"),
            "group_size": F.sum("_rows").over(group_window),
        }
    )
    joined_df = lookup(
        partitioned_df,
        checkpoint(offsets_df),
        "_piece",
        uses="_rows",
        entry_bytes="length(string(_piece))",
    )
    return joined_df.select(
        *df.columns, F.expr("_serial + _shift AS place"), "group_size"
    )
