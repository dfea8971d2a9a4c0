"""Column expressions and joins shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.lookup import lookup
from foldwise.runtime import checkpoint

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_BYTES = 16 * 2**20
_KEY_BYTES = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element re-evaluation in an array function's lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def wrap_with_key(df: DataFrame, key: Column) -> DataFrame:
    """Return `(row, key)`, nesting the input in the `row` struct to avoid name collisions with added columns."""
    return df.select(F.struct("*").alias("row"), key.alias("key"))


def skew_left_join(
    df: DataFrame, table: DataFrame, key: str, uses: str, entry_bytes: str = "16"
) -> DataFrame:
    """Left-join a materialized lookup table with unique keys, broadcasting hot keys and shuffling the rest."""
    return lookup(df, table, key, uses, entry_bytes, MAX_BROADCAST_BYTES)


def split_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into `(matched, unmatched)` against `keys_df`, a materialized DataFrame of fixed-width keys."""
    n_keys = keys_df.count()
    if not n_keys:
        return df.filter(F.lit(False)), df
    lookup_df = keys_df.toDF("key")
    if n_keys * _KEY_BYTES <= MAX_BROADCAST_BYTES:
        lookup_df = F.broadcast(lookup_df)
    matched_df, unmatched_df = (
        wrap_with_key(df, key).join(lookup_df, "key", how).select("row.*")
        for how in ("left_semi", "left_anti")
    )
    return matched_df, unmatched_df


def split_duplicate_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a duplicate `doc_id` (including repeated nulls) and those with a unique one.

    Only the ids are aggregated, so callers can merge duplicates without shuffling every text.
    """
    key = F.struct("doc_id")
    duplicate_keys = (
        docs.select(key.alias("key"))
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    return split_by_keys(docs, key, checkpoint(duplicate_keys))
