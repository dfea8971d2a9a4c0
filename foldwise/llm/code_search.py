"""Exact nearest neighbours of binary codes by incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into m 16-bit segments, each with its own hash table. Once segments 0 through j have been probed
to radius r, and the rest to r - 1, any unseen code differs in more than m * r + j bits. The radius grows until that
bound covers the kth verified distance, so the result is exact.

Codes are hash-partitioned by id into shards and cogrouped with blocks of queries, so frequent code values cannot
cause skew. Shard results are merged between rounds, and only queries whose kth distance is not yet covered continue.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.texts import (
    span_offsets,
    flatten_bytes,
    span_positions,
    slice_by_weight,
)
from foldwise.runtime import (
    checkpoint,
    default_parallelism,
    ship_package,
    create_small_df,
)

SEGMENT_BITS = 16
RADII_BY_ROUND = (range(0, 2), range(2, 4), range(4, 8), range(8, SEGMENT_BITS + 1))
_SEARCH_BATCH_SIZE = 2**19
_NEIGHBORS_SCHEMA = "query_id bigint, neighbor_id bigint, distance int"
_NO_ROW = 2**32 - 1


def sign_code(vector: Column) -> Column:
    """Encode each element as one bit, set if positive. Null and NaN map to 0; a null or empty vector returns null."""

    def get_bit(index: Column) -> Column:
        value = F.get(vector, index)
        return F.when((value > 0) & ~F.isnan(value), 1).otherwise(0)

    def get_hex_digit(start: Column) -> Column:
        return F.hex(
            sum(get_bit(start + offset) * (8 >> offset) for offset in range(4))
        )

    starts = F.sequence(F.lit(0), (F.size(vector) - 1).bitwiseOR(7), F.lit(4))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(starts, get_hex_digit), "")),
    )


def find_nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, task_rows: int = 2**18
) -> DataFrame:
    """Return the k nearest codes for each query as `(query_id, neighbor_id, distance, rank)`.

    Both inputs have the schema `(id, code)` with a binary code. `distance` is the Hamming distance; `rank` starts
    at 1, with ties broken by the smaller id. A query that also appears in `codes` matches itself. Each task
    processes about `task_rows` codes and as many queries.

    Rows with a null id or a null or empty code are dropped from both inputs. Rows are deduplicated by id, keeping
    the smallest code. Shorter codes are zero-padded. If there are fewer than k codes, all are returned. If either
    input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = codes.sparkSession
    ship_package(spark)
    (codes, n_codes, code_bytes), (queries, n_pending, query_bytes) = _prepare_codes(
        codes
    ), _prepare_codes(queries)
    n_segments = math.ceil(8 * max(code_bytes, query_bytes) / SEGMENT_BITS)
    n_shards = max(math.ceil(n_codes / task_rows), default_parallelism(spark))

    def search(query_df: DataFrame, n_blocks: int, radii: range) -> DataFrame:
        keyed_codes = codes.select(
            "*",
            _hash_partition_id(n_shards).alias("shard"),
            _explode_partition_ids(n_blocks).alias("block"),
        )
        keyed_queries = query_df.select(
            "*",
            _explode_partition_ids(n_shards).alias("shard"),
            _hash_partition_id(n_blocks).alias("block"),
        )
        cogrouped = keyed_codes.groupBy("shard", "block").cogroup(
            keyed_queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, n_segments, radii, k),
            _NEIGHBORS_SCHEMA,
        )

    max_distance = F.lit(n_segments * SEGMENT_BITS)
    top_k = create_small_df(spark, [], f"{_NEIGHBORS_SCHEMA}, rank int")
    pending_queries = queries.withColumn("bound", max_distance)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    for radii in RADII_BY_ROUND:
        if not n_pending or not n_codes:
            break
        candidates = search(pending_queries, math.ceil(n_pending / task_rows), radii)
        top_k = checkpoint(
            top_k.drop("rank")
            .union(candidates)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )
        kth = top_k.filter(F.col("rank") == k).selectExpr("query_id AS id", "distance")
        bounded = queries.join(kth, "id", "left").select(
            "id", "code", F.coalesce("distance", max_distance).alias("bound")
        )
        pending_queries = bounded.filter(F.col("bound") >= n_segments * radii.stop)
        n_pending = pending_queries.count()
    return top_k


def _prepare_codes(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Deduplicate valid codes by id. Return the checkpointed codes, their count and their maximum length in bytes."""
    valid_df = df.select(F.col("id").cast("bigint"), "code").filter(
        "id IS NOT NULL AND length(code) > 0"
    )
    deduped_df = checkpoint(valid_df.groupBy("id").agg(F.min("code").alias("code")))
    count, max_bytes = deduped_df.agg(F.count("*"), F.max(F.length("code"))).first()
    return deduped_df, count, max_bytes or 0


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), n_partitions).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _split_segments(table: pa.Table, n_segments: int) -> np.ndarray:
    data, offsets = flatten_bytes(table["code"].combine_chunks())
    padded = np.zeros((len(table), 2 * n_segments), np.uint8)
    padded[np.arange(2 * n_segments) < np.diff(offsets)[:, None]] = data
    return padded.view(np.uint16)


def _search_shard(
    shard: pa.Table, block: pa.Table, n_segments: int, radii: range, k: int
) -> pa.Table:
    """Return each query's k nearest neighbours among the shard's codes that are first found at these radii."""
    shard = shard.sort_by("id")
    codes = _split_segments(shard, n_segments)
    # Among duplicate codes, only the k smallest ids can appear in a result.
    _, inverse, counts = np.unique(
        codes, axis=0, return_inverse=True, return_counts=True
    )
    candidate_rows = np.sort(
        np.argsort(inverse, kind="stable")[span_positions(0, counts) < k]
    )
    search = _ShardSearch(
        codes[candidate_rows],
        _split_segments(block, n_segments),
        block["bound"].to_numpy(),
        k,
    )
    for radius in radii:
        for segment in range(n_segments):
            search.probe(segment, radius)
    query_idx, rank_idx = np.nonzero((search.best & _NO_ROW) != _NO_ROW)
    matches = search.best[query_idx, rank_idx]
    return pa.table(
        {
            "query_id": block["id"].take(query_idx),
            "neighbor_id": shard["id"].take(candidate_rows[matches & _NO_ROW]),
            "distance": (matches >> 32).astype(np.int32),
        }
    )


class _ShardSearch:
    """Multi-index hash search over one shard. `best` tracks each query's k smallest `distance << 32 | row` values."""

    def __init__(
        self, codes: np.ndarray, queries: np.ndarray, max_distances: np.ndarray, k: int
    ):
        self.codes, self.queries = codes, queries
        self.rows = [np.argsort(values, kind="stable") for values in codes.T]
        self.buckets = [
            span_offsets(np.bincount(values, minlength=2**SEGMENT_BITS))
            for values in codes.T
        ]
        self.best = np.repeat(
            max_distances.astype(np.int64)[:, None] << 32 | _NO_ROW, k, axis=1
        )

    def probe(self, segment: int, radius: int) -> None:
        """Probe the buckets at exactly this radius for queries whose kth distance is not yet covered."""
        pending = np.flatnonzero(
            self.best[:, -1] >> 32 >= self.codes.shape[1] * radius + segment
        )
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(2**SEGMENT_BITS)) == radius
        )
        starts = self.buckets[segment]
        sizes = np.diff(self.buckets[segment])
        for query_slice in slice_by_weight(
            np.full(len(pending), len(flip_masks)), _SEARCH_BATCH_SIZE
        ):
            probe_keys = self.queries[pending[query_slice], segment, None] ^ flip_masks
            local_idx, mask_idx = np.nonzero(sizes[probe_keys])
            query_idx = pending[query_slice][local_idx]
            bucket_idx = probe_keys[local_idx, mask_idx]
            for bucket_slice in slice_by_weight(sizes[bucket_idx], _SEARCH_BATCH_SIZE):
                row_counts = sizes[bucket_idx[bucket_slice]]
                row_idx = self.rows[segment][
                    span_positions(starts[bucket_idx[bucket_slice]], row_counts)
                ]
                self._verify(
                    np.repeat(query_idx[bucket_slice], row_counts), row_idx, segment
                )

    def _verify(self, query_idx: np.ndarray, row_idx: np.ndarray, segment: int) -> None:
        segment_distances = np.bitwise_count(
            self.queries[query_idx] ^ self.codes[row_idx]
        )
        candidates = segment_distances.sum(axis=1, dtype=np.int64) << 32 | row_idx
        # A code is found once per segment. Deduplicate by keeping the first hit, which is in its closest segment.
        is_better = (candidates < self.best[query_idx, -1]) & (
            segment_distances.argmin(axis=1) == segment
        )
        updated = np.unique(query_idx[is_better])
        k = self.best.shape[1]
        entry_queries = np.concatenate([query_idx[is_better], np.repeat(updated, k)])
        entries = np.concatenate([candidates[is_better], self.best[updated].ravel()])
        order = np.lexsort((entries, entry_queries))
        self.best[updated] = entries[order][
            np.searchsorted(entry_queries[order], updated)[:, None] + np.arange(k)
        ]
