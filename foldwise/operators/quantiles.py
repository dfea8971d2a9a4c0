"""Exact order statistics without sorting.

To find the value at a rank, build an equal-width histogram, select the bin containing the rank and repeat
within that bin. Each pass narrows the range about 1000x and shuffles only bin counts, so ties and
skew add no cost, and a trillion distinct values take about five passes.

Input DataFrames have the schema `(group bigint, value)`. Per-group statistics are held in driver memory, so
groups should be low-cardinality (e.g. columns, folds or strata). The caller must check the group count.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.runtime import create_small_df

BIN_BITS = 10


class ValueRange(NamedTuple):
    """The count, minimum and maximum of a set of values."""

    size: int
    low: float
    high: float


@dataclass(frozen=True)
class Summary:
    """Summary statistics for one group. `n_rows` includes nulls; all other fields ignore them."""

    n_rows: int = 0
    n_present: int = 0
    mean: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None
    quantiles: tuple[float, ...] | None = None


def summarize(df: DataFrame, probabilities: Sequence[float] = ()) -> dict[int, Summary]:
    """Compute counts, mean, population variance, min, max and linearly interpolated exact quantiles per group."""
    aggregates = (
        "count(*)",
        "count(value)",
        "avg(value)",
        "var_pop(value)",
        "min(value)",
        "max(value)",
    )
    stats_rows = df.groupBy("group").agg(*map(F.expr, aggregates)).collect()
    summaries = {group: Summary(*stats) for group, *stats in stats_rows}
    ranges = {
        group: ValueRange(s.n_present, s.low, s.high)
        for group, s in summaries.items()
        if s.n_present
    }
    group_positions = {
        group: [q * (r.size - 1) for q in probabilities] for group, r in ranges.items()
    }
    ranks = {
        group: {round_fn(p) for p in positions for round_fn in (math.floor, math.ceil)}
        for group, positions in group_positions.items()
    }
    rank_values = values_at_ranks(df, ranges, ranks)

    def interpolate(group: int, position: float) -> float:
        lower = rank_values[group, math.floor(position)]
        upper = rank_values[group, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    for group, positions in group_positions.items():
        summaries[group] = replace(
            summaries[group], quantiles=tuple(interpolate(group, p) for p in positions)
        )
    return summaries


def values_at_ranks(
    df: DataFrame,
    ranges: Mapping[int, ValueRange],
    group_ranks: Mapping[int, Iterable[int]],
) -> dict[tuple[int, int], float]:
    """Return the value at each requested zero-based rank per group. Values must be finite doubles or bigints."""
    rank_values = {}
    pending = {
        (group, rank): (ranges[group], rank)
        for group, ranks in group_ranks.items()
        for rank in ranks
    }
    while True:
        for target, (value_range, rank) in list(pending.items()):
            if rank in (0, value_range.size - 1) or value_range.low == value_range.high:
                rank_values[target] = value_range.high if rank else value_range.low
                del pending[target]
        if not pending:
            return rank_values
        searches = sorted(
            {(group, value_range) for (group, _), (value_range, _) in pending.items()}
        )
        histograms = dict(zip(searches, _compute_histograms(df, searches), strict=True))
        for target, (value_range, rank) in pending.items():
            counts, lows, highs = histograms[target[0], value_range]
            cum_counts = np.cumsum(counts)
            bin_idx = np.searchsorted(cum_counts, rank, side="right")
            bin_range = ValueRange(
                counts[bin_idx].item(), lows[bin_idx].item(), highs[bin_idx].item()
            )
            pending[target] = bin_range, rank - int(
                cum_counts[bin_idx] - counts[bin_idx]
            )


def _compute_histograms(
    df: DataFrame, searches: Sequence[tuple[int, ValueRange]]
) -> Iterable[tuple[np.ndarray, ...]]:
    """Return the count, min and max of the non-empty bins, in bin order, for each `(group, range)` search."""
    value_type = dict(df.dtypes)["value"]
    if value_type == "bigint":
        steps = [max((r.high - r.low).bit_length() - BIN_BITS, 0) for _, r in searches]
        bin_expr = "shiftright(value, int(step))"
    else:
        # Halve the bounds to avoid overflow on huge doubles; clamp the step to avoid underflow on tiny ones.
        steps = [
            max((r.high / 2 - r.low / 2) / 2 ** (BIN_BITS - 1), math.ulp(0.0))
            for _, r in searches
        ]
        bin_expr = "floor((value - low) / step)"
    ranges_df = create_small_df(
        df.sparkSession,
        [(i, group, r.low, r.high, steps[i]) for i, (group, r) in enumerate(searches)],
        f"search int, group bigint, low {value_type}, high {value_type}, step {value_type}",
    )
    bins = (
        df.join(F.broadcast(ranges_df), "group")
        .filter("value BETWEEN low AND high")
        .groupBy("search", F.expr(bin_expr).alias("bin"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .sort_by([("search", "ascending"), ("bin", "ascending")])
    )
    starts = np.flatnonzero(np.diff(bins["search"].to_numpy())) + 1
    return zip(
        *(np.split(bins[name].to_numpy(), starts) for name in ("size", "low", "high"))
    )
