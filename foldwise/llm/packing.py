"""Pack tokenized documents into full, cost-balanced training sequences.

Attention is limited to a piece, so a piece of n tokens costs n for the dense layers plus a multiple of n squared.
Pieces are hash-partitioned into groups of a few megabytes. Each group allocates the minimum number of sequences and
assigns its pieces, longest first, to the lowest-cost sequence with enough space. A piece that fits nowhere is split
to fill the sequence with the most free space, so each group has less than one sequence of padding in total.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.encoding import Encoder
from foldwise.llm.frames import split_duplicate_ids
from foldwise.llm.texts import (
    span_offsets,
    flatten_bytes,
    from_bytes,
    select_id_and_text,
    map_texts,
    span_ids,
    span_positions,
)
from foldwise.runtime import broadcast_model

_PIECES_SCHEMA = (
    "doc_id bigint, copies bigint, start bigint, doc_tokens bigint, ids binary"
)
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, cost double, ids binary, pieces array<struct<"
    "doc_id: bigint, copy: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequences hold `capacity` tokens, documents end with `end_id`, and padding uses `pad_id`.

    `break_even` is the piece length at which attention costs as much as everything else, about six times the model's
    hidden size. Each task packs the tokens of about `group_bytes` of text at a time.
    """

    capacity: int = 4096
    end_id: int = 2
    pad_id: int = 0
    break_even: float = 6144
    group_bytes: int = 2**22

    def cost(self, length):
        return length + length * length / self.break_even


def pack_sequences(
    docs: DataFrame, encoder: Encoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence: `(sequence_id, n_tokens, cost, ids, pieces)`.

    `ids` holds little-endian uint32 token ids, padded to the capacity unless `n_tokens` is a power of two. `pieces`
    lists its contiguous segments: each holds `length` tokens from position `start` of a document with `doc_tokens`
    tokens, stored at `offset`. Every token is in exactly one piece, and the layout depends only on the input rows.

    A null or empty text yields only the end token, and a long one spans as many sequences as needed. Duplicate rows
    are all packed and distinguished by `copy`; a null id stays null. Ties are broken by the smaller id and the
    earlier sequence. Empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    duplicates, unique_docs = split_duplicate_ids(texts)
    counted = unique_docs.withColumn("count", F.lit(1).cast("bigint")).union(
        duplicates.groupBy("doc_id", "text").count()
    )
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)
    # Each task gets its own copy of `cache`, which is released when the task ends.
    cache = {}
    pieces = map_texts(
        counted,
        lambda chunk: _split_documents(
            chunk, *broadcast_encoder.value.encode(chunk["text"], cache), config
        ),
        _PIECES_SCHEMA,
    )

    total_bytes = texts.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    ).first()[0]
    n_groups = math.ceil((total_bytes or 1) / config.group_bytes)
    id_type = encoder.id_type
    copies = pieces.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    ).drop("copies")
    partitioned = copies.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "copy", "start", "ids"), n_groups)
    )

    def pack(key, group):
        sequences = _pack_group(group, id_type, config)
        return pa.table(
            {
                "sequence_id": np.arange(len(sequences["ids"])) * n_groups
                + key[0].as_py(),
                **sequences,
            }
        )

    return partitioned.groupBy("group").applyInArrow(pack, _SEQUENCES_SCHEMA)


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, in order, with the piece's token `ids` and their CRC-32."""
    piece_tokens = F.substring(
        "ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int")
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", piece_tokens
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "`offset`",
        "copy",
        "ids",
    )


def assign_pieces(
    lengths: Sequence[int], config: PackingConfig
) -> list[tuple[int, int, int, int]]:
    """Bin-pack pieces of at most the capacity into the fewest sequences, as `(sequence, piece, piece_offset, length)`."""
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(pending)
    # `cost_heap` holds the sequences that fit the current piece, by cost, and `space_heap` the rest, by free space.
    # Pieces only get shorter, so a sequence stays in `cost_heap` until it is assigned one.
    cost_heap = []
    space_heap = [
        (-config.capacity, 0.0, i)
        for i in range(math.ceil(sum(lengths) / config.capacity))
    ]
    assignments = []
    while pending:
        negative_length, piece, piece_offset = heapq.heappop(pending)
        while space_heap and (space_heap[0][0] <= negative_length or not cost_heap):
            negative_space, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -negative_space))
        cost, sequence, free_space = heapq.heappop(cost_heap)
        length = min(-negative_length, free_space)
        assignments.append((sequence, piece, piece_offset, length))
        if length < free_space:
            heapq.heappush(
                space_heap, (length - free_space, cost + config.cost(length), sequence)
            )
        if length < -negative_length:
            heapq.heappush(
                pending, (negative_length + length, piece, piece_offset + length)
            )
    return assignments


def _split_documents(
    chunk: pa.RecordBatch, ids: np.ndarray, bounds: np.ndarray, config: PackingConfig
) -> dict:
    """Append the end token to each document and split those that exceed the sequence capacity."""
    ids = np.insert(ids, bounds[1:], config.end_id)
    token_counts = np.diff(bounds) + 1
    n_pieces = -(-token_counts // config.capacity)
    doc_indices = span_ids(n_pieces)
    starts = span_positions(0, n_pieces) * config.capacity
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "copies": chunk["count"].take(doc_indices),
        "start": starts,
        "doc_tokens": token_counts[doc_indices],
        "ids": from_bytes(
            ids,
            np.append(span_offsets(token_counts)[doc_indices] + starts, len(ids))
            * ids.itemsize,
        ),
    }


def _pack_group(group: pa.Table, id_type: np.dtype, config: PackingConfig) -> dict:
    group = group.sort_by(
        [
            (name, "ascending")
            for name in ("doc_id", "copy", "start", "doc_tokens", "ids")
        ]
    )
    buffer, bounds = flatten_bytes(group["ids"].combine_chunks())
    ids = buffer.view(id_type)
    bounds = bounds // id_type.itemsize
    assignments = np.array(assign_pieces(np.diff(bounds).tolist(), config))
    sequence, piece, piece_offset, length = assignments[
        np.argsort(assignments[:, 0], kind="stable")
    ].T

    n_tokens = np.bincount(sequence, length).astype(np.int64)
    offset = span_offsets(length)[:-1] - span_offsets(n_tokens)[sequence]
    padded_offsets = span_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, config.capacity)
    )
    packed = np.full(padded_offsets[-1], config.pad_id, "<u4")
    for target, source, size in zip(
        padded_offsets[sequence] + offset, bounds[piece] + piece_offset, length
    ):
        packed[target : target + size] = ids[source : source + size]

    metadata = group.drop_columns("ids").take(piece)
    fields = {
        "doc_id": metadata["doc_id"],
        "copy": metadata["copy"],
        "start": pc.add(metadata["start"], piece_offset),
        "length": length,
        "doc_tokens": metadata["doc_tokens"],
        "offset": offset,
    }
    piece_structs = pa.table(fields).to_struct_array().combine_chunks()
    return {
        "n_tokens": n_tokens,
        "cost": np.bincount(sequence, config.cost(length)),
        "ids": from_bytes(packed, padded_offsets * packed.itemsize).cast(pa.binary()),
        "pieces": pa.ListArray.from_arrays(
            span_offsets(np.bincount(sequence)), piece_structs
        ),
    }
