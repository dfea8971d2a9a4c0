"""Encode DataFrame columns as one feature array: impute, apply ordinal or one-hot encoding, then scale.

The caller declares each column's feature type. Statistics for all columns and all cross-validation
trials are computed in the same few scans. The fitted encoder is a plain projection.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.features.stages import DataclassEstimator, DataclassTransformer
from foldwise.functions import sql
from foldwise.operators.quantiles import Summary, summarize
from foldwise.operators.trials import Trial, explode_by_trial
from foldwise.runtime import collect_at_most, run_concurrently

MOST_FREQUENT = None
MAX_CATEGORIES = 100_000


@dataclass(frozen=True)
class ColumnStats:
    """Fitted statistics for one column: fill value, categories, and mean and standard deviation after imputation."""

    fill: float | str | None
    categories: tuple[str, ...] = ()
    mean: float = 0.0
    deviation: float = 0.0

    @property
    def scale(self) -> float:
        return 1 / self.deviation if self.deviation else 0.0

    @property
    def width(self) -> int:
        return len(self.categories)


@dataclass(frozen=True)
class NumericFeature:
    """A numeric column, standardised after imputing missing values (null, NaN, infinite) with the exact median.

    `source` is an optional SQL expression for the value; it defaults to the column called `name`.
    """

    name: str
    source: str | None = None

    @property
    def value(self) -> str:
        return f"double({self.source or sql.quote_identifier(self.name)})"

    def learn(self, summary: Summary) -> ColumnStats:
        if not summary.n_present:
            return ColumnStats(None)
        (median,) = summary.quantiles
        present_ratio = summary.n_present / summary.n_rows
        mean = median + present_ratio * (summary.mean - median)
        variance = present_ratio * (
            summary.variance + (1 - present_ratio) * (summary.mean - median) ** 2
        )
        return ColumnStats(
            median,
            mean=mean,
            deviation=math.sqrt(variance) if summary.low < summary.high else 0.0,
        )


@dataclass(frozen=True)
class CategoricalFeature:
    """A one-hot encoded string column.

    Missing values (null, empty, `NA`) are imputed with a constant or the `MOST_FREQUENT` value, smallest on ties.
    The categories are the declared `levels`, or else the sorted training values after imputation.
    An unknown value encodes as all zeros, or raises an error if `strict`.
    """

    name: str
    levels: tuple[str, ...] | None = None
    fill: str | None = "NA"
    strict: bool = field(default=False, kw_only=True)

    @property
    def text(self) -> str:
        return f"string({sql.quote_identifier(self.name)})"

    @property
    def needs_counts(self) -> bool:
        return self.levels is None or self.fill is MOST_FREQUENT

    def learn(self, counts: Counter) -> ColumnStats:
        fill_value = self.fill
        if fill_value is MOST_FREQUENT:
            fill_value = min(
                counts.keys() - {None},
                key=lambda value: (-counts[value], value),
                default="NA",
            )
        if self.levels is not None:
            return ColumnStats(fill_value, self.levels)
        return ColumnStats(
            fill_value,
            tuple(sorted({fill_value if value is None else value for value in counts})),
        )


@dataclass(frozen=True)
class OrdinalFeature(CategoricalFeature):
    """A categorical column encoded as a zero-based index into the ordered `levels`.

    An unknown value raises an error if `strict`, and otherwise encodes as 0.
    """

    standardize: bool = True
    strict: bool = field(default=True, kw_only=True)

    @property
    def needs_counts(self) -> bool:
        return self.standardize or super().needs_counts

    def learn(self, counts: Counter) -> ColumnStats:
        stats = super().learn(counts)
        if not self.standardize:
            return ColumnStats(stats.fill, stats.categories, deviation=1.0)
        weights = [
            counts[level] + (counts[None] if level == stats.fill else 0)
            for level in stats.categories
        ]
        total = max(sum(weights), 1)
        mean = sum(code * weight for code, weight in enumerate(weights)) / total
        variance = (
            sum((code - mean) ** 2 * weight for code, weight in enumerate(weights))
            / total
        )
        return ColumnStats(stats.fill, stats.categories, mean, math.sqrt(variance))


@dataclass(eq=False)
class ColumnEncoder(DataclassEstimator):
    """Fits an encoder for the declared columns. A column may be declared twice; undeclared ones are ignored.

    Each category adds a dense feature, so use `Vocabulary` for high-cardinality columns.
    """

    columns: Sequence[NumericFeature | CategoricalFeature]
    output: str = "features"

    def _fit(self, df: DataFrame) -> "FittedEncoder":
        return self._learn(df.selectExpr("*", "0 AS trial"), 1)

    def fit_trials(self, df: DataFrame, trials: Sequence[Trial]) -> "FittedEncoder":
        """Fit separately on each trial's training folds."""
        return self._learn(explode_by_trial(df, trials, held_out=False), len(trials))

    def encode_trials(self, df: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        """Return each row once per trial that uses it, encoded with that trial's training statistics."""
        return self.fit_trials(df, trials).transform(explode_by_trial(df, trials))

    def _learn(self, df: DataFrame, n_trials: int) -> "FittedEncoder":
        numeric_columns = [c for c in self.columns if isinstance(c, NumericFeature)]
        columns_to_count = [
            c
            for c in self.columns
            if isinstance(c, CategoricalFeature) and c.needs_counts
        ]
        summaries, counts = run_concurrently(
            df.sparkSession,
            [
                lambda: _summarize_numeric_columns(df, numeric_columns),
                lambda: _count_categories(df, columns_to_count, n_trials),
            ],
        )
        aggregates = {
            NumericFeature: summaries,
            CategoricalFeature: counts,
            OrdinalFeature: counts,
        }
        stats = {
            c: tuple(
                c.learn(aggregates[type(c)][trial, c]) for trial in range(n_trials)
            )
            for c in self.columns
        }
        return FittedEncoder(stats, self.output)


def _summarize_numeric_columns(
    df: DataFrame, columns: Sequence[NumericFeature]
) -> dict[tuple[int, NumericFeature], Summary]:
    summaries = defaultdict(Summary)
    if columns:
        exploded_df = df.selectExpr(
            "trial",
            f"posexplode({sql.array(c.value for c in columns)}) AS (position, cell)",
        )
        values_df = exploded_df.selectExpr(
            f"trial * {len(columns)}L + position AS group",
            f"{sql.finite_or_null('cell')} AS value",
        )
        for group, summary in summarize(values_df, [0.5]).items():
            trial, position = divmod(group, len(columns))
            summaries[trial, columns[position]] = summary
    return summaries


def _count_categories(
    df: DataFrame, columns: Sequence[CategoricalFeature], n_trials: int
) -> dict[tuple[int, CategoricalFeature], Counter]:
    counts = defaultdict(Counter)
    if columns:
        exploded_df = df.selectExpr(
            "trial",
            f"posexplode({sql.array(c.text for c in columns)}) AS (position, cell)",
        )
        values_df = exploded_df.selectExpr(
            "trial", "position", f"{sql.present('cell')} AS value"
        )
        counts_df = values_df.groupBy(*values_df.columns).count()
        for trial, position, value, count in collect_at_most(
            counts_df, n_trials * MAX_CATEGORIES, "dense categories"
        ):
            counts[trial, columns[position]][value] = count
    return counts


@dataclass(eq=False)
class FittedEncoder(DataclassTransformer):
    """Adds the feature array: numeric features, then ordinal features, then one-hot indicators.

    A standardised feature that was constant or entirely missing in training is 0. An encoder fitted
    on multiple trials selects its statistics using each row's `trial` column.
    """

    learned: dict[NumericFeature | CategoricalFeature, tuple[ColumnStats, ...]]
    output: str = "features"

    def of_trial(self, trial: int) -> "FittedEncoder":
        return FittedEncoder(
            {column: (stats[trial],) for column, stats in self.learned.items()},
            self.output,
        )

    def names(self, trial: int = 0) -> list[str]:
        """Return the feature names; one-hot indicators are named like `colour=red`."""
        indicators = [
            f"{c.name}={value}"
            for c in self._of(CategoricalFeature)
            for value in self.learned[c][trial].categories
        ]
        return [
            c.name for c in self._of(NumericFeature) + self._of(OrdinalFeature)
        ] + indicators

    def fills(self, trial: int = 0) -> dict[str, float | str | None]:
        """Return the imputation value for each column."""
        return {
            column.name: stats[trial].fill for column, stats in self.learned.items()
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        value_exprs = {
            c: f"coalesce({sql.finite_or_null(c.value)}, {self._state(c, 'fill', 'DOUBLE')})"
            for c in self._of(NumericFeature)
        }
        value_exprs |= {c: self._code(c) for c in self._of(OrdinalFeature)}
        scaled_exprs = (
            f"({expr} - {self._state(c, 'mean', 'DOUBLE')}) * {self._state(c, 'scale', 'DOUBLE')}"
            for c, expr in value_exprs.items()
        )
        # Adding zero turns the -0.0 of a constant column into 0.0.
        features_expr = sql.wide_array(
            (f"coalesce({expr} + 0, 0)" for expr in scaled_exprs),
            map(self._indicators, self._of(CategoricalFeature)),
        )
        return df.withColumn(self.output, F.expr(features_expr))

    def number_cells(self, df: DataFrame, key: str = "id") -> DataFrame:
        """Unpivot to one row per key and numeric column, with the imputed, unscaled `value` and `was_missing`."""
        columns = self._of(NumericFeature)
        fills_expr = sql.array(self._state(c, "fill", "DOUBLE") for c in columns)
        return _unpivot_columns(
            df, key, columns, [c.value for c in columns]
        ).selectExpr(
            key,
            "column_name",
            f"coalesce({sql.finite_or_null('cell')}, {fills_expr}[position]) AS value",
            f"{sql.finite_or_null('cell')} IS NULL AS was_missing",
        )

    def category_cells(self, df: DataFrame, key: str = "id") -> DataFrame:
        """Unpivot to one row per key and categorical column.

        Each row has the imputed `value`, its category index (`slot`) and the number of categories (`width`).
        """
        columns = self._of(OrdinalFeature) + self._of(CategoricalFeature)
        fills_expr = sql.array(self._state(c, "fill", "STRING") for c in columns)
        categories_expr = sql.array(
            self._state(c, "categories", "ARRAY<STRING>") for c in columns
        )
        imputed_expr = f"coalesce({sql.present('cell')}, {fills_expr}[position])"
        return _unpivot_columns(df, key, columns, [c.text for c in columns]).selectExpr(
            key,
            "column_name",
            f"{imputed_expr} AS value",
            f"{sql.present('cell')} IS NULL AS was_missing",
            f"size({categories_expr}[position]) AS width",
            f"int(nullif(array_position({categories_expr}[position], {imputed_expr}), 0) - 1) AS slot",
        )

    def _of(self, feature_type: type) -> list:
        return [column for column in self.learned if type(column) is feature_type]

    def _state(
        self, column: NumericFeature | CategoricalFeature, attribute: str, sql_type: str
    ) -> str:
        """Build SQL that looks up one of a column's fitted statistics for the row's trial."""
        by_trial = [getattr(stats, attribute) for stats in self.learned[column]]
        if len(set(by_trial)) == 1:
            return f"{sql.typed_literal(by_trial[:1], f'ARRAY<{sql_type}>')}[0]"
        return f"{sql.typed_literal(by_trial, f'ARRAY<{sql_type}>')}[trial]"

    def _place(self, column: CategoricalFeature) -> str:
        """Build SQL for the imputed value's one-based category index. Unknown values give 0, or raise if `strict`."""
        imputed_expr = f"coalesce({sql.present(column.text)}, {self._state(column, 'fill', 'STRING')})"
        index_expr = f"int(array_position({self._state(column, 'categories', 'ARRAY<STRING>')}, {imputed_expr}))"
        error_expr = f"raise_error({sql.literal(f'unknown category in {column.name}')})"
        return (
            f"IF({index_expr} = 0, {error_expr}, {index_expr})"
            if column.strict
            else index_expr
        )

    def _code(self, column: OrdinalFeature) -> str:
        codes = [None, *range(max(stats.width for stats in self.learned[column]))]
        return f"{sql.typed_literal(codes, 'ARRAY<DOUBLE>')}[{self._place(column)}]"

    def _indicators(self, column: CategoricalFeature) -> str:
        """Build SQL for a one-hot array by slicing a zero-padded constant so its single 1 is at the category index."""
        zeros = [0] * max(stats.width for stats in self.learned[column])
        padded_expr = sql.typed_literal([*zeros, 1, *zeros], "ARRAY<DOUBLE>")
        return f"slice({padded_expr}, {len(zeros) + 2} - {self._place(column)}, {self._state(column, 'width', 'INT')})"


def _unpivot_columns(
    df: DataFrame, key: str, columns: Sequence, value_exprs: Sequence[str]
) -> DataFrame:
    exploded_df = df.selectExpr(
        key, f"posexplode({sql.array(value_exprs)}) AS (position, cell)"
    )
    return exploded_df.selectExpr(
        "*", f"{sql.literal([c.name for c in columns])}[position] AS column_name"
    )
