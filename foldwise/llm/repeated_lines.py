"""Remove lines repeated across documents, such as menus and licence notices, using only DataFrame functions.

Lines are shuffled as fixed-width hashes. They are range-partitioned by hash and document, with a secondary sort by
position, so a hot key, such as a line found in a third of the corpus, can span multiple partitions. A streaming pass
picks each hash's first occurrence per document, and the results are joined back as compressed keep bitmaps.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.frames import (
    ASCII_WHITESPACE,
    ascii_lower,
    skew_left_join,
    wrap_with_key,
    let,
)
from foldwise.runtime import checkpoint


@dataclass(frozen=True)
class LineRule:
    """Drop lines whose key has at least `min_length` code points and appears in at least `min_documents` documents.

    A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. With `keep_first`, the
    first occurrence in the corpus, ordered by id and position, is retained.
    """

    min_documents: int = 10
    min_length: int = 1
    keep_first: bool = False


def build_keep_bitmaps(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return `(key, keep)` for each document with dropped lines; `key` holds its `doc_id` and `text_hash`.

    `keep` maps the index of each 64-line block to a bitmask whose bit i is set if the block's line i is kept. Blocks
    with no dropped lines are omitted.
    """
    return _build_bitmaps(docs, rule).drop("rows")


def clean_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return `(doc_id, n_lines, n_dropped, text)` for each input row, with repeated lines removed from `text`.

    Texts are split on line feeds and never truncated. A null or empty text counts as one empty line, and a text with
    no dropped lines is returned unchanged. A document is a distinct pair of nullable id and text: duplicate rows
    count once and are cleaned identically. Empty input returns no rows.
    """
    return _apply_line_rule(docs, rule).select(
        "row.doc_id", "n_lines", "n_dropped", "text"
    )


def drop_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Clean `text` as in `clean_lines`, preserving all rows and columns. It is empty if every line is dropped."""
    return (
        _apply_line_rule(docs, rule)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def _build_bitmaps(docs: DataFrame, rule: LineRule) -> DataFrame:
    """Build the bitmaps for `build_keep_bitmaps`, with each document's input row count in `rows`."""
    split_docs = docs.select(
        _document_key().alias("key"), _split_lines(F.col("text")).alias("lines")
    )
    lines = split_docs.select(
        "key", F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(ASCII_WHITESPACE)))
    line_hash = F.when(
        F.length("line") >= rule.min_length, F.unhex(F.md5(ascii_lower(F.col("line"))))
    )
    occurrences = checkpoint(
        trimmed.select(line_hash.alias("hash"), "key", "position")
    ).filter("hash IS NOT NULL")

    partitioned = occurrences.repartitionByRange("hash", "key").sortWithinPartitions(
        "hash", "key", "position"
    )
    row_number = F.row_number().over(
        Window.partitionBy("hash", "key").orderBy("position")
    )
    location = F.struct("key", "position")
    doc_counts = (
        partitioned.withColumn("turn", row_number)
        .filter("turn = 1")
        .groupBy("hash")
        .agg(F.count("*").alias("documents"), F.min(location).alias("first"))
    )
    frequent = doc_counts.filter(F.col("documents") >= rule.min_documents)
    frequent = checkpoint(frequent if rule.keep_first else frequent.drop("first"))

    dropped = skew_left_join(
        occurrences, frequent, "hash", uses="documents", entry_bytes="80"
    ).filter("documents IS NOT NULL")
    if rule.keep_first:
        dropped = dropped.filter(location != F.col("first"))
    blocks = dropped.groupBy("key", F.shiftright("position", 6).alias("block")).agg(
        F.expr("bit_or(shiftleft(1L, position % 64)) AS gone"),
        F.count("*").alias("lines"),
    )
    bitmap = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("block", F.bitwise_not("gone"))))
    )
    return blocks.groupBy("key").agg(
        bitmap.alias("keep"), F.expr("sum(lines) DIV sum(bit_count(gone)) AS rows")
    )


def _apply_line_rule(docs: DataFrame, rule: LineRule) -> DataFrame:
    bitmaps = checkpoint(_build_bitmaps(docs, rule))
    joined = skew_left_join(
        wrap_with_key(docs, _document_key()),
        bitmaps,
        "key",
        uses="rows",
        entry_bytes="64 + 12 * size(keep)",
    )
    lines = F.col("lines")
    blocks = F.sequence(F.lit(0), F.shiftright(F.size(lines), 6))
    kept_lines = let(
        F.transform(
            blocks, lambda block: F.coalesce(F.try_element_at("keep", block), F.lit(-1))
        ),
        lambda masks: F.filter(
            lines, lambda _, i: F.bit_get(masks[F.shiftright(i, 6)], i % 64) == 1
        ),
    )
    return (
        joined.withColumn("lines", _split_lines(F.col("row.text")))
        .withColumn("staying", kept_lines)
        .select(
            "row",
            F.size(lines).cast("bigint").alias("n_lines"),
            (F.size(lines) - F.size("staying")).cast("bigint").alias("n_dropped"),
            F.when(F.isnull("keep"), F.col("row.text"))
            .otherwise(F.array_join("staying", "\n"))
            .alias("text"),
        )
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")
