"""Working through whole texts inside a task, a few megabytes at a time."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.operators.blocks import sum_blocks
from foldwise.runtime import ship_package

CHUNK_BYTES = 2**21


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Turn each chunk of rows into the columns of `schema`.

    A chunk holds up to `CHUNK_BYTES` of `text`, or one longer text, which is never cut. A null text arrives empty
    and bytes that are not UTF-8 arrive as replacement characters.
    """
    ship_package(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))
    limit = CHUNK_BYTES

    def work_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, limit):
                yield pa.RecordBatch.from_pydict(work(chunk), fields)

    return _sanitize_text(rows).mapInArrow(work_through, schema)


def sum_texts(rows: DataFrame, summarize: Callable[[pa.RecordBatch], object]) -> object:
    """The sum of the bounded summaries of the chunks that `map_texts` would see, or None without rows."""
    limit = CHUNK_BYTES
    texts = _sanitize_text(rows.select("text"))
    return sum_blocks(
        texts,
        lambda block, _: reduce(add, map(summarize, _split_batch(block.batch, limit))),
    ).get(0)


def _sanitize_text(rows: DataFrame) -> DataFrame:
    return rows.withColumn("text", F.make_valid_utf8(F.coalesce("text", F.lit(""))))


def _split_batch(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    return (
        batch[run]
        for run in slice_by_weight(pc.binary_length(batch["text"]).to_numpy(), limit)
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into consecutive runs that weigh at most `limit` or hold a single item."""
    before, start = span_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(before, before[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def span_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive spans starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of some consecutive spans, the number of its span."""
    return np.repeat(np.arange(len(lengths)), lengths)


def span_positions(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All positions that the spans cover, span by span."""
    bounds = span_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values laid end to end, and their bounds."""
    wide = values.cast(pa.large_binary())
    _, offsets, content = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    content: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.large_binary()
) -> pa.Array:
    """The inverse of `bytes_of`, for a `kind` with 64-bit offsets."""
    return pa.Array.from_buffers(
        kind, len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(content)]
    )


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of the lower-cased texts, with a space for every ASCII character that is no letter."""
    content, bounds = flatten_bytes(pc.utf8_lower(texts))
    is_kept = (content >= 0x80) | ((content >= ord("a")) & (content <= ord("z")))
    return np.where(is_kept, content, np.uint8(ord(" "))), bounds


@dataclass(frozen=True)
class Words:
    """The words of some texts: text `i` reads `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at runs of ASCII white space."""
        parts = pc.ascii_split_whitespace(texts)
        encoded = parts.flatten().dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        bounds = span_offsets(pc.list_value_length(parts).to_numpy())
        # White space at either end of a text leaves an empty part, which is no word.
        empty = np.flatnonzero(codes == pc.index(distinct, "").as_py())
        return cls(
            distinct, np.delete(codes, empty), bounds - np.searchsorted(empty, bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.bounds)

    def spellings(self) -> list[str]:
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum a whole number that is given per distinct word over the words of each text."""
        return np.diff(span_offsets(values[self.codes])[self.bounds])
