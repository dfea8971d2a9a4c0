"""Skew-aware join of a large DataFrame to a fitted lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
_ENTRY_OVERHEAD = 64


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    uses: str,
    entry_bytes: str,
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Left-join `df` to a materialized lookup table with one entry per join key.

    `uses` and `entry_bytes` are SQL expressions for an entry's key frequency and size. A table that fits
    within `broadcast_limit` bytes is broadcast in full. Otherwise, only hot keys are broadcast: those whose share
    of the total frequency is at least their share of the limit, so their combined size cannot exceed it. The
    remaining keys are all rare, so their shuffle join has no skewed partitions.
    """
    broadcast_limit = broadcast_limit or MAX_BROADCAST_BYTES
    entry_size = F.expr(f"{entry_bytes} + {_ENTRY_OVERHEAD}")
    total_bytes, total_frequency = lookup_df.agg(
        F.sum(entry_size), F.sum(F.expr(uses))
    ).first()
    if (total_bytes or 0) <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    hot_entries_df = lookup_df.filter(
        F.expr(uses) / total_frequency >= entry_size / broadcast_limit
    )
    rare_rows_df = df.join(
        F.broadcast(hot_entries_df.select(join_key)), join_key, "left_anti"
    )
    # Null keys never match, so those rows bypass the shuffle to avoid skewing a single partition.
    return (
        df.join(F.broadcast(hot_entries_df), join_key)
        .unionByName(
            rare_rows_df.filter(F.col(join_key).isNotNull()).join(
                lookup_df.hint("merge"), join_key, "left"
            )
        )
        .unionByName(df.filter(F.col(join_key).isNull()), allowMissingColumns=True)
    )
