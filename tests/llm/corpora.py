"""Small test corpora. All texts here are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.queries import get_reference_sql
from foldwise.runtime import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key count hash lines keep copy rate words stratum kept score partner shuffle_key position".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE \n",
    "Ünï ÇÖDÉ\u00a0ß İ \U0001f600 漢字\u2028end",
    "nul\x00 inside\x1c\x85",
    "12 345 ...",
    "x" * 3000,
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(spark, texts, ids=None, langs=None, sources=None) -> DataFrame:
    """Create a documents DataFrame with three partitions, numbered from 0 unless `ids` is given."""
    count = len(texts)
    columns = (
        ids or range(count),
        texts,
        langs or ["en"] * count,
        sources or ["web"] * count,
    )
    rows = [
        (*row, None if row[1] is None else len(row[1]))
        for row in zip(*columns, strict=True)
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def make_edge_case_df(spark, texts) -> DataFrame:
    """Create a documents DataFrame with a duplicate of the first row, a null row and conflicting extra columns."""
    metadata = {
        "langs": ["en"] * (len(texts) + 1) + [None],
        "sources": ["web"] * (len(texts) + 1) + [None],
    }
    docs = documents(
        spark, [*texts, texts[0], None], [*range(len(texts)), 0, None], **metadata
    )
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_nulls_first(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
