"""Exact-size splits, folds and samples that are independent of row order and partitioning.

A split only needs its boundary values along a sort key: either a seeded hash of the key or the key
itself. The boundaries are inlined into a column expression, so the table is never shuffled or sorted.
If there are too many strata to inline, or the sort key is not an integer, the rows are ranked instead.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from foldwise.functions import sql
from foldwise.operators.lookup import lookup
from foldwise.operators.quantiles import ValueRange, values_at_ranks
from foldwise.operators.ranking import with_row_index, with_group_row_index
from foldwise.runtime import SizeLimitError, checkpoint

MAX_INLINE_STRATA = 256
MAX_DRAWS = 5_000_000


def seeded_hash_expr(key: str, seed: int, salt: str) -> str:
    """Return SQL for a seeded 64-bit hash of a column. Different salts give independent hashes for the same seed."""
    return f"xxhash64({sql.literal(f'{salt} {seed}')}, {sql.quote_identifier(key)})"


def random_split(
    df: DataFrame,
    weights: Mapping[str, int],
    seed: int,
    key: str = "id",
    stratify: Sequence[str] = (),
    with_sizes: bool = False,
) -> DataFrame:
    """Add a random `split` column according to integer weights, plus `stratum_rows` if `with_sizes` is set.

    Each split ends after `floor(n * cumulative fraction)` rows, so `{"train": 4, "test": 1}` holds out exactly
    `ceil(n / 5)`. Splits are filled in order, with each stratum contributing in proportion to its unassigned rows;
    the strata with the largest remainders contribute one extra row. The key must be unique.
    """
    keyed_df = _with_stratum_and_sort_key(
        df, seeded_hash_expr(key, seed, "split"), stratify
    )
    ranges = _collect_stratum_ranges(keyed_df)
    if ranges is None:
        assigned_df = _assign_splits_by_rank(
            keyed_df,
            _compute_split_offsets_distributed(keyed_df, list(weights.values())),
        )
    else:
        sizes = {stratum: value_range.size for stratum, value_range in ranges.items()}
        assigned_df = _assign_splits_by_boundaries(
            keyed_df, ranges, _compute_split_offsets(sizes, list(weights.values()))
        )
    # Use `get`: Spark may evaluate a later filter on rows that an earlier one drops, which have no valid `_part`.
    split_expr = F.expr(f"get({sql.literal(list(weights))}, _part) AS split")
    return assigned_df.select(
        *df.columns,
        split_expr,
        *([F.col("_size").alias("stratum_rows")] if with_sizes else []),
    )


def assign_contiguous_folds(
    df: DataFrame, k: int, key: str = "id", stratify: Sequence[str] = ()
) -> DataFrame:
    """Add `fold`, splitting each stratum into k folds in key order. Sizes differ by at most one, largest first."""
    offsets_expr = f"transform(sequence(1, {k - 1}), fold -> fold * (n DIV {k}) + least(fold, n % {k}))"
    return _assign_contiguous_splits(df, key, stratify, offsets_expr)


def assign_cumulative_folds(df: DataFrame, k: int, key: str = "id") -> DataFrame:
    """Add `fold` in key order so that the first i folds contain `ceil(i * n / k)` rows in total."""
    return _assign_contiguous_splits(
        df,
        key,
        (),
        f"transform(sequence(1, {k - 1}), fold -> (fold * n + {k - 1}) DIV {k})",
    )


def draw_subsamples(
    df: DataFrame, n_samples: int, size: int, seed: int, key: str = "id"
) -> DataFrame:
    """Draw independent uniform samples, each without replacement, indexed by `sample_no` and `slot`.

    Samples are drawn as row indices. The index-to-row mapping is itself random, so the m distinct indices
    drawn can be mapped to the first m rows of a random ordering, and only those rows are shuffled.
    """
    if n_samples * size > MAX_DRAWS:
        raise SizeLimitError(
            f"more than {MAX_DRAWS:,} draws; take the samples in several calls with different seeds"
        )
    keyed_df = _with_stratum_and_sort_key(
        df, seeded_hash_expr(key, seed, "subsample"), ()
    )
    ranges = _collect_stratum_ranges(keyed_df)
    n = sum(value_range.size for value_range in ranges.values())
    rng = np.random.default_rng(seed)
    indices = np.array(
        [rng.choice(n, min(size, n), replace=False) for _ in range(n_samples)]
    )
    unique_indices, inverse = np.unique(indices.ravel(), return_inverse=True)
    sample_no, slot = np.indices(indices.shape, dtype=np.int32)
    draws = pa.table(
        {"sample_no": sample_no.ravel(), "slot": slot.ravel(), "place": inverse}
    )
    selected_df = _assign_splits_by_boundaries(
        keyed_df, ranges, dict.fromkeys(ranges, [len(unique_indices)])
    ).filter("_part = 0")
    sampled_df = with_row_index(selected_df, ["_order", key]).join(
        df.sparkSession.createDataFrame(draws), "place"
    )
    return sampled_df.select("sample_no", "slot", *df.columns)


def _with_stratum_and_sort_key(
    df: DataFrame, order: str, stratify: Sequence[str]
) -> DataFrame:
    hash_args = [
        f"{sql.quote_identifier(name)}, {sql.quote_identifier(name)} IS NULL"
        for name in stratify
    ]
    # Even without strata, the expression must depend on the row: a constant join key causes a nested loop join.
    stratum_expr = (
        f"xxhash64({', '.join(hash_args)})"
        if hash_args
        else f"bigint(hash({order}) & 0)"
    )
    return df.selectExpr("*", f"{stratum_expr} AS _stratum", f"{order} AS _order")


def _compute_stratum_stats(keyed_df: DataFrame) -> DataFrame:
    aggregates = ("count(*) AS n", "min(_order) AS low", "max(_order) AS high")
    return keyed_df.groupBy("_stratum").agg(*map(F.expr, aggregates))


def _collect_stratum_ranges(keyed_df: DataFrame) -> dict[int, ValueRange] | None:
    """Return each stratum's row count and sort key range, or None if there are more than `MAX_INLINE_STRATA`."""
    strata = _compute_stratum_stats(keyed_df).take(MAX_INLINE_STRATA + 1)
    return (
        None
        if len(strata) > MAX_INLINE_STRATA
        else {stratum: ValueRange(*stats) for stratum, *stats in strata}
    )


def _assign_contiguous_splits(
    df: DataFrame, key: str, stratify: Sequence[str], offsets_expr: str
) -> DataFrame:
    """Split each stratum in key order. `offsets_expr` maps its size `n` to the start ranks of folds 1 onward."""
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    keyed_df = _with_stratum_and_sort_key(
        df,
        (
            f"bigint({sql.quote_identifier(key)})"
            if is_integral
            else sql.quote_identifier(key)
        ),
        stratify,
    )
    strata_df = _compute_stratum_stats(keyed_df).withColumn(
        "starts", F.expr(offsets_expr)
    )
    strata = strata_df.take(MAX_INLINE_STRATA + 1)
    if is_integral and len(strata) <= MAX_INLINE_STRATA:
        ranges = {
            row["_stratum"]: ValueRange(row.n, row.low, row.high) for row in strata
        }
        assigned_df = _assign_splits_by_boundaries(
            keyed_df, ranges, {row["_stratum"]: row.starts for row in strata}
        )
    else:
        assigned_df = _assign_splits_by_rank(keyed_df, strata_df)
    return assigned_df.select(*df.columns, F.col("_part").alias("fold"))


def _assign_splits_by_boundaries(
    keyed_df: DataFrame,
    ranges: Mapping[int, ValueRange],
    offsets: Mapping[int, Sequence[int]],
) -> DataFrame:
    offsets = {
        stratum: [rank for rank in ranks if rank < ranges[stratum].size]
        for stratum, ranks in offsets.items()
    }
    rank_values = values_at_ranks(
        keyed_df.selectExpr("_stratum AS group", "_order AS value"), ranges, offsets
    )
    boundaries_sql = sql.literal(
        {
            stratum: [rank_values[stratum, rank] for rank in ranks]
            for stratum, ranks in offsets.items()
        }
    )
    sizes_sql = sql.literal(
        {stratum: value_range.size for stratum, value_range in ranges.items()}
    )
    return keyed_df.selectExpr(
        "*",
        f"size(filter(CAST({boundaries_sql} AS MAP<BIGINT, ARRAY<BIGINT>>)[_stratum], cut -> cut <= _order)) AS _part",
        f"CAST({sizes_sql} AS MAP<BIGINT, BIGINT>)[_stratum] AS _size",
    )


def _assign_splits_by_rank(keyed_df: DataFrame, strata_df: DataFrame) -> DataFrame:
    strata_df = checkpoint(
        strata_df.selectExpr("_stratum", "n AS _size", "starts AS _starts")
    )
    ranked_df = with_group_row_index(keyed_df, "_stratum", ["_order"])
    joined_df = lookup(
        ranked_df, strata_df, "_stratum", uses="_size", entry_bytes="8 * size(_starts)"
    )
    return joined_df.withColumn(
        "_part", F.expr("size(filter(_starts, start -> start <= place))")
    )


def _compute_split_sizes(n: int, weights: Sequence[int]) -> list[tuple[int, int]]:
    """Return `(split size, rows unassigned before the split)` for every split except the last."""
    ends = [
        n * cum_weight // sum(weights)
        for cum_weight in accumulate(weights[:-1], initial=0)
    ]
    return [(end - start, n - start) for start, end in pairwise(ends)]


def _compute_split_offsets(
    sizes: Mapping[int, int], weights: Sequence[int]
) -> dict[int, list[int]]:
    """Return the per-stratum start rank of each split after the first, using the largest remainder method."""
    offsets = {stratum: [0] for stratum in sizes}
    for split_size, unassigned in _compute_split_sizes(sum(sizes.values()), weights):
        quotas = {
            s: divmod((size - offsets[s][-1]) * split_size, max(unassigned, 1))
            for s, size in sizes.items()
        }
        shortfall = split_size - sum(quota for quota, _ in quotas.values())
        for i, stratum in enumerate(sorted(sizes, key=lambda s: (-quotas[s][1], s))):
            offsets[stratum].append(
                offsets[stratum][-1] + quotas[stratum][0] + (i < shortfall)
            )
    return {stratum: ranks[1:] for stratum, ranks in offsets.items()}


def _compute_split_offsets_distributed(
    keyed_df: DataFrame, weights: Sequence[int]
) -> DataFrame:
    """Distributed version of `_compute_split_offsets` that supports any number of strata."""
    strata_df = checkpoint(
        _compute_stratum_stats(keyed_df).selectExpr(
            "_stratum", "n", "array(0L) AS starts"
        )
    )
    for split_size, unassigned in _compute_split_sizes(
        strata_df.agg(F.sum("n")).first()[0], weights
    ):
        numerator = f"CAST(n - array_max(starts) AS DECIMAL(19)) * {split_size}"
        quotas_df = strata_df.selectExpr(
            "*",
            f"{numerator} DIV {max(unassigned, 1)} AS quota",
            f"{numerator} % {max(unassigned, 1)} AS rest",
        )
        shortfall = split_size - quotas_df.agg(F.sum("quota")).first()[0]
        strata_df = with_row_index(quotas_df, [F.desc("rest"), "_stratum"]).selectExpr(
            "_stratum",
            "n",
            f"array_append(starts, array_max(starts) + quota + int(place < {shortfall})) AS starts",
        )
    return strata_df.withColumn("starts", F.slice("starts", 2, len(weights)))
