"""Count tokens against a fitted vocabulary.

The vocabulary is a DataFrame applied with a join, so it needs no stop words, frequency threshold or size limit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.features.stages import DataclassEstimator, DataclassTransformer
from foldwise.functions import sql
from foldwise.operators.lookup import lookup
from foldwise.operators.ranking import running_totals
from foldwise.operators.trials import Trial, explode_by_trial
from foldwise.runtime import checkpoint
from foldwise.sources.models import load_model, save_model


def token_frequencies(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Compute the document frequency (`n_rows`) and total count (`n_occurrences`) of each `token` in an array column.

    Sorting each array identifies a token's first occurrence in the row, so this needs only one aggregation
    and also works on streaming DataFrames.
    """
    sorted_df = df.withColumn(column, F.sort_array(column))
    tokens_df = sorted_df.selectExpr(
        "*", f"posexplode_outer({sql.quote_identifier(column)}) AS (_at, token)"
    )
    doc_frequency = F.expr(
        f"count_if(NOT token <=> get({sql.quote_identifier(column)}, _at - 1)) AS n_rows"
    )
    return (
        tokens_df.filter("token IS NOT NULL")
        .groupBy("token")
        .agg(doc_frequency, F.expr("count(*) AS n_occurrences"), *extra_aggs)
    )


@dataclass(eq=False)
class Vocabulary(DataclassEstimator):
    """Assigns a unique index to each distinct token in an array column, in code point order."""

    column: str = "tokens"
    output: str = "features"

    def _fit(self, df: DataFrame) -> "TokenCounter":
        indexed_df, totals = running_totals(
            token_frequencies(df, self.column), ["token"], {"token_index": F.lit(1)}
        )
        vocab_df = checkpoint(
            indexed_df.withColumn("token_index", F.expr("token_index - 1"))
        )
        return TokenCounter(
            vocab_df, max(totals["token_index"], 1), self.column, self.output
        )

    def encode_trials(self, df: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        """Return each row once per trial that uses it, vectorised with that trial's training vocabulary.

        One table holds each token's index for every trial that trains on it, so the tokens are joined only once.
        """
        frequencies_df = token_frequencies(
            df, self.column, F.expr("bit_or(shiftleft(1L, fold)) AS folds")
        )
        in_training_exprs = [
            f"folds & {sum(1 << fold for fold in trial.learn)} != 0" for trial in trials
        ]
        indicators = {
            f"_trial_{i}": F.expr(f"int({condition})")
            for i, condition in enumerate(in_training_exprs)
        }
        indexed_df, vocab_sizes = running_totals(frequencies_df, ["token"], indicators)
        positions_expr = sql.array(
            f"IF({condition}, int({name} - 1), NULL)"
            for condition, name in zip(in_training_exprs, indicators)
        )
        vocab_df = checkpoint(
            indexed_df.selectExpr(
                "token", "n_occurrences", f"{positions_expr} AS positions"
            )
        )
        entries_df = checkpoint(_entries(df, self.column, vocab_df, F.col("positions")))
        trial_entries_expr = "transform(_entries, entry -> struct(entry.position[trial] AS position, entry.count AS count))"
        known_entries = F.expr(
            f"sort_array(filter({trial_entries_expr}, entry -> entry.position IS NOT NULL))"
        )
        size_expr = f"int({sql.literal([max(size, 1) for size in vocab_sizes.values()])}[trial])"
        return _as_vectors(
            explode_by_trial(entries_df, trials).withColumn("_entries", known_entries),
            size_expr,
            self.output,
        )


@dataclass(eq=False)
class TokenCounter(DataclassTransformer):
    """Replaces the tokens with sparse counts: a struct of `size`, `indices` and `values`.

    Out-of-vocabulary tokens are ignored. The other columns form the grouping key, so they must uniquely
    identify the row and should be few and narrow.
    """

    table: DataFrame
    width: int
    column: str = "tokens"
    output: str = "features"

    def _transform(self, df: DataFrame) -> DataFrame:
        return _as_vectors(
            _entries(df, self.column, self.table, F.expr("int(token_index)")),
            self.width,
            self.output,
        )

    def save(self, path: str, mode: str = "errorifexists") -> None:
        self.table.write.mode(mode).parquet(f"{path}/tokens")
        save_model(
            self.table.sparkSession,
            (self.width, self.column, self.output),
            f"{path}/settings",
            mode,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenCounter":
        return cls(
            spark.read.parquet(f"{path}/tokens"), *load_model(spark, f"{path}/settings")
        )

    def counts(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and in-vocabulary token, with its `token_index` and `count`."""
        matched_df = match_tokens(df, self.column, self.table).filter(
            "token_index IS NOT NULL"
        )
        return matched_df.groupBy(
            *df.drop(self.column).columns, "token", "token_index"
        ).count()


def match_tokens(df: DataFrame, column: str, vocab_df: DataFrame) -> DataFrame:
    """Explode the tokens and join them to the vocabulary. Rows without tokens are retained with nulls."""
    tokens_df = df.withColumn("token", F.explode_outer(column)).drop(column)
    return lookup(
        tokens_df,
        vocab_df,
        "token",
        uses="n_occurrences",
        entry_bytes="octet_length(token)",
    )


def _entries(
    df: DataFrame, column: str, vocab_df: DataFrame, position: Column
) -> DataFrame:
    """Replace the token column with `_entries`, the sorted `position` and `count` of each in-vocabulary token."""
    group_keys = df.drop(column).columns
    positions_df = (
        match_tokens(df, column, vocab_df)
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list(position)).alias("_found"))
    )
    # Count repeats by run-length encoding the positions within each row, to shuffle rows rather than single tokens.
    boundaries_expr = "filter(sequence(0, size(_found)), at -> NOT get(_found, at) <=> get(_found, at - 1))"
    entry_expr = (
        "struct(_found[stop - 1] AS position, double(stop - _edges[run]) AS count)"
    )
    entries = F.expr(
        f"transform(slice(_edges, 2, size(_edges)), (stop, run) -> {entry_expr})"
    )
    return positions_df.withColumn("_edges", F.expr(boundaries_expr)).select(
        *group_keys, entries.alias("_entries")
    )


def _as_vectors(entries_df: DataFrame, size: int | str, output: str) -> DataFrame:
    vector_expr = f"struct({size} AS size, _entries.position AS indices, _entries.count AS `values`)"
    return entries_df.withColumn(output, F.expr(vector_expr)).drop("_entries")
