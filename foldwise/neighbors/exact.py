"""Exact nearest-neighbour search for low-dimensional points.

Points are partitioned on their first two coordinates into strips, and each strip into tiles with roughly equal
point counts (Leutenegger, Lopez and Edgington, 1997). The neighbours in a query's home tile give an upper bound
on its search radius, and only the other tiles within that radius are then searched.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions import sql
from foldwise.neighbors import cells
from foldwise.operators.lookup import lookup
from foldwise.runtime import checkpoint

TILE_ROWS = 256


def exact_neighbors(
    df: DataFrame, k: int, queries_df: DataFrame | None = None
) -> DataFrame:
    """Find the k nearest rows to each query or, if no queries are given, the k nearest other rows to each row."""
    is_self_join = queries_df is None
    queries_df = cells.as_points(df if is_self_join else queries_df)
    candidates_df = checkpoint(cells.without_surplus_copies(cells.as_points(df), k))
    tiling = _Tiling(candidates_df, max(TILE_ROWS, 8 * k))
    tiled_df = tiling.reached(candidates_df, "0")

    home_matches_df = checkpoint(
        cells.match_in_cells(tiling.reached(queries_df, "0"), tiled_df, k, is_self_join)
    )
    probes_df = tiling.reached(
        cells.with_bounds(queries_df, home_matches_df, k),
        "sqrt(bound) * (1 + 1e-9)",
        home=False,
    )
    return cells.as_neighbors(
        home_matches_df.union(
            cells.match_in_cells(checkpoint(probes_df), tiled_df, k, is_self_join)
        ),
        k,
    )


class _Tiling:
    def __init__(self, points_df: DataFrame, rows_per_tile: int):
        self.side = max(math.ceil(math.sqrt(points_df.count() / rows_per_tile)), 2)
        quantiles = sql.typed_literal(
            [i / self.side for i in range(1, self.side)], "ARRAY<DOUBLE>"
        )
        boundaries_template = (
            f"percentile_approx(double(features[{{}}]), {quantiles}, {10 * self.side})"
        )
        self.x_cuts = sql.typed_literal(
            points_df.selectExpr(boundaries_template.format(0)).first()[0] or [],
            "ARRAY<DOUBLE>",
        )
        by_strip = points_df.groupBy(
            F.expr(self._interval(self.x_cuts, "features[0]")).alias("strip")
        )
        self.strips = checkpoint(
            by_strip.agg(
                F.expr(boundaries_template.format(1)).alias("y_cuts"),
                F.count("*").alias("n"),
            )
        )

    def reached(
        self, points_df: DataFrame, radius: str, home: bool = True
    ) -> DataFrame:
        """Explode each point into one row per `cell` within its radius. `home=False` excludes the point's own cell."""
        strips_df = points_df.withColumn(
            "strip",
            F.explode_outer(F.expr(self._span(self.x_cuts, "features[0]", radius))),
        )
        joined_df = lookup(
            strips_df, self.strips, "strip", uses="n", entry_bytes="8 * size(y_cuts)"
        ).filter("n > 0")
        tiles_df = joined_df.withColumn(
            "tile", F.explode_outer(F.expr(self._span("y_cuts", "features[1]", radius)))
        )
        if not home:
            home_strip = self._interval(self.x_cuts, "features[0]")
            home_tile = self._interval("y_cuts", "features[1]")
            tiles_df = tiles_df.filter(f"strip != {home_strip} OR tile != {home_tile}")
        return tiles_df.selectExpr(
            *points_df.columns, f"strip * {self.side}L + tile AS cell"
        )

    def _span(self, boundaries: str, value: str, radius: str) -> str:
        return f"sequence({self._interval(boundaries, f'{value} - {radius}')}, {self._interval(boundaries, f'{value} + {radius}')})"

    def _interval(self, boundaries: str, value: str) -> str:
        """Build a SQL expression that counts the sorted boundaries at or below `value`, using binary search."""
        steps = sql.array(
            str(2**power) for power in reversed(range(self.side.bit_length()))
        )
        return f"aggregate({steps}, 0, (at, step) -> IF(get({boundaries}, at + step - 1) <= {value}, at + step, at))"
