"""Linear algebra over a DataFrame, processed in bounded blocks of rows with `mapInArrow`.

`map_blocks` appends columns and `sum_blocks` aggregates statistics such as gradients or moments. A block never
mixes trials, so a single pass covers every training set in a cross-validation.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.taskcontext import TaskContext

from foldwise.functions import sql
from foldwise.operators.matrices import Matrix, SparseRows, from_arrow, to_arrow
from foldwise.operators.parcels import serialize, deserialize
from foldwise.operators.splits import seeded_hash_expr
from foldwise.runtime import (
    MAX_MODEL_BYTES,
    EmptyDatasetError,
    broadcast_model,
    cached,
    check_model_bytes,
    default_parallelism,
    partition_count,
    ship_package,
    truncate_plan,
)

BLOCK_ROWS = 2048
CHUNK_BYTES = 32 * 2**20
ROWS_PER_TASK = 100_000
# Limits on the count and total size of partial sums collected to the driver. Above them, executors merge the sums.
FAN_IN = 32
MAX_PARTIAL_BYTES = 128 * 2**20
# Iterative training collects partial sums on every pass, so it switches to merging at a much lower threshold.
REPEATED_PARTIAL_BYTES = 8 * 2**20
_PARTIALS_SCHEMA = "part int, content binary"


class Block:
    """A batch of rows from one trial. `block[name]` returns a column as a NumPy vector or matrix."""

    def __init__(
        self,
        batch: pa.RecordBatch,
        trial: int = 0,
        view: Callable[[Matrix], Matrix] | None = None,
    ):
        self.batch = batch
        self.trial = trial
        self._view = view
        self._columns = {}

    def __len__(self) -> int:
        return self.batch.num_rows

    def __getitem__(self, name: str) -> Matrix:
        if name not in self._columns:
            values = from_arrow(self.batch.column(name))
            self._columns[name] = (
                self._view(values) if self._view and name == "features" else values
            )
        return self._columns[name]


# One function per trial that derives the trial's features from the stored ones. Views replace the
# `trial` column when there are too many feature sets to be worth materializing.
Views = Sequence[Callable[[Matrix], Matrix]]


def map_blocks(
    rows: DataFrame,
    compute: Callable[[Block, object], Sequence[np.ndarray]],
    model: object,
    added_ddl: str,
    drop: Sequence[str] = ("features",),
) -> DataFrame:
    """Append the arrays returned by `compute(block, model)` as the columns declared in `added_ddl`."""
    model_broadcast = broadcast_model(rows.sparkSession, model)
    passthrough_schema = StructType(
        [column for column in rows.schema if column.name not in drop]
    )
    added_schema = StructType.fromDDL(added_ddl)
    arrow_fields = to_arrow_schema(added_schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            batch = block.batch.select(passthrough_schema.names)
            for column, values in zip(
                arrow_fields, compute(block, model_broadcast.value), strict=True
            ):
                batch = batch.append_column(column, to_arrow(values, column.type))
            yield batch

    return rows.mapInArrow(
        append_columns, StructType(passthrough_schema.fields + added_schema.fields)
    )


def sum_blocks(
    rows: DataFrame,
    summarize: Callable[[Block, object], object],
    model: object = None,
    views: Views | None = None,
    partitions: int | None = None,
) -> dict:
    """Sum `summarize(block, model)` over the blocks of each trial.

    Summaries can be numbers, arrays, objects that support `+`, or tuples and dictionaries of those. None is ignored.
    """
    return TrainingSet(rows, partitions, views).sum_blocks(summarize, model)


def sample_distinct(
    rows: DataFrame, sample_size: int, seed: int, views: Views | None = None
) -> dict[int, Block]:
    """Sample up to `sample_size` rows with distinct `features` per trial, in random order, as landmarks or seeds.

    Sampling uses a hash of the features, so it is deterministic and duplicate vectors count only once.
    """
    hashed_df = with_trial(rows).withColumn(
        "_draw", F.expr(f"{seeded_hash_expr('features', seed, 'sample')} / {2**64}D")
    )
    distinct_counts = (
        hashed_df.groupBy("trial").agg(F.approx_count_distinct("_draw")).collect()
    )
    if not distinct_counts:
        raise EmptyDatasetError
    # Oversample to allow for error in the approximate counts and for sampling variance.
    thresholds = {
        trial: (1.25 * sample_size + 6 * math.sqrt(sample_size)) / count - 0.5
        for trial, count in distinct_counts
    }
    sampled_df = hashed_df.where(
        f"_draw < {sql.literal(thresholds)}[trial]"
    ).dropDuplicates(["trial", "_draw"])
    table = sampled_df.toArrow().sort_by("_draw").combine_chunks()
    return {
        trial: Block(trial_batch[:sample_size], trial, view)
        for trial, trial_batch, view in _split_with_views(table.to_batches()[0], views)
    }


def with_trial(rows: DataFrame) -> DataFrame:
    """Add a `trial` column set to 0 if the DataFrame does not already have one."""
    return rows if "trial" in rows.columns else rows.withColumn("trial", F.lit(0))


@dataclass
class TrainingSet:
    """Training data scanned over multiple passes. If `partitions` is None, sums are merged at default parallelism."""

    rows: DataFrame
    partitions: int | None
    views: Views | None = None
    # The same rows as serialized blocks, used when rebuilding the blocks on every pass would cost more than the sums.
    packed: DataFrame | None = None
    has_large_sums: bool = field(default=False, init=False)

    def sum_blocks(
        self, summarize: Callable[[Block, object], object], model: object = None
    ) -> dict:
        def summarize_partition(blocks: Iterator[Block], model_state: object) -> dict:
            return reduce(
                merge_summaries,
                ({block.trial: summarize(block, model_state)} for block in blocks),
                {},
            )

        return self.sum_partitions(summarize_partition, model)

    def sum_partitions(
        self, summarize: Callable[[Iterator[Block], object], dict], model: object
    ) -> dict:
        """Sum `summarize(blocks, model)` over the partitions, merging in a fixed order for reproducibility.

        Partial sums that exceed the size limit are not collected. The pass is then rerun with the executors
        reducing them to a single sum, and later passes do this from the start.
        """
        spark = self.rows.sparkSession
        views = self.views
        is_packed = self.packed is not None
        model_broadcast = broadcast_model(spark, model)

        def compute_partial_sum(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                _unpack_blocks(batches) if is_packed else _iter_blocks(batches, views)
            )
            yield _serialize_partial(
                TaskContext.get().partitionId(),
                summarize(blocks, model_broadcast.value),
            )

        def collect_partials() -> pa.Table:
            source_df = self.packed if is_packed else self.rows
            partials_df = source_df.mapInArrow(compute_partial_sum, _PARTIALS_SCHEMA)
            n_partials = self.partitions
            if n_partials is None:
                partials_df = _merge_partials(partials_df, default_parallelism(spark))
                n_partials = default_parallelism(spark)
            while n_partials > (1 if self.has_large_sums else FAN_IN):
                n_partials = math.ceil(n_partials / FAN_IN)
                partials_df = _merge_partials(partials_df, n_partials)
            payload_bytes = F.length("content")
            max_bytes = (
                MAX_MODEL_BYTES if n_partials == 1 else MAX_PARTIAL_BYTES // n_partials
            )
            return partials_df.select(
                "part",
                payload_bytes,
                F.when(payload_bytes <= max_bytes, F.col("content")),
            ).toArrow()

        try:
            partition_ids, sizes, payloads = collect_partials().columns
            if payloads.null_count and not self.has_large_sums:
                self.has_large_sums = True
                partition_ids, sizes, payloads = collect_partials().columns
        finally:
            model_broadcast.destroy()
        check_model_bytes(sum(sizes.to_pylist()), "sums over the rows")
        self.has_large_sums |= sum(sizes.to_pylist()) > REPEATED_PARTIAL_BYTES
        totals = reduce(
            merge_summaries,
            (
                pickle.loads(payloads[i].as_buffer())
                for i in np.argsort(partition_ids.to_numpy())
            ),
            {},
        )
        return {key: totals[key] for key in sorted(totals) if totals[key] is not None}

    def sample(self, sample_size: int, seed: int) -> dict[int, Block]:
        return sample_distinct(self.rows, sample_size, seed, self.views)


@contextmanager
def training_set(
    rows: DataFrame,
    views: Views | None = None,
    many_passes: bool = False,
    is_stored: bool = False,
) -> Iterator[TrainingSet]:
    """Cache the `id`, `trial`, `label` and `features` columns for the duration of a `with` block.

    Sparse rows are also cached as serialized blocks, as are dense rows if `many_passes` is set. If `is_stored` is
    set, the input is already materialized (e.g. a checkpoint), so it is read directly and only its blocks are cached.
    """
    columns = [
        name for name in ("id", "trial", "label", "features") if name in rows.columns
    ]
    with (nullcontext if is_stored else cached)(rows.select(*columns)) as selected_df:
        partitions = n_tasks = max(partition_count(selected_df), 1)
        if partitions > 2 * default_parallelism(rows.sparkSession):
            # Each task returns a model-sized sum on every pass, so it needs enough rows to amortize that cost.
            n_tasks = min(
                partitions,
                max(
                    default_parallelism(rows.sparkSession),
                    selected_df.count() // ROWS_PER_TASK,
                ),
            )
        coalesced_df = (
            selected_df if n_tasks == partitions else selected_df.coalesce(n_tasks)
        )
        if views or not (
            many_passes
            or dict(selected_df.dtypes).get("features", "").startswith("struct")
        ):
            yield TrainingSet(coalesced_df, n_tasks, views)
        else:
            ship_package(rows.sparkSession)
            with cached(
                coalesced_df.mapInArrow(_pack_blocks, "block binary")
            ) as packed_df:
                yield TrainingSet(
                    coalesced_df, n_tasks, packed=truncate_plan(packed_df)
                )


def split_by_trial(batch: pa.RecordBatch) -> dict[int, pa.RecordBatch]:
    if "trial" not in batch.schema.names:
        return {0: batch}
    trials = sorted(pc.unique(batch["trial"]).to_pylist())
    return {
        trial: (
            batch if len(trials) == 1 else batch.filter(pc.equal(batch["trial"], trial))
        )
        for trial in trials
    }


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[dict[int, pa.RecordBatch]]:
    """Concatenate batches into chunks of about `target_bytes` and split each chunk by trial."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            yield split_by_trial(pa.concat_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield split_by_trial(pa.concat_batches(buffer))


def _split_with_views(batch: pa.RecordBatch, views: Views | None) -> list[tuple]:
    """Return a `(trial, trial_batch, view)` tuple for each trial in the batch."""
    if views:
        return [(trial, batch, view) for trial, view in enumerate(views)]
    return [
        (trial, trial_batch, None)
        for trial, trial_batch in split_by_trial(batch).items()
    ]


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], views: Views | None = None
) -> Iterator[Block]:
    for batch in batches:
        for trial, trial_batch, view in _split_with_views(batch, views):
            for start in range(0, len(trial_batch), BLOCK_ROWS):
                yield Block(trial_batch.slice(start, BLOCK_ROWS), trial, view)


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block to one value: sparse rows with precomputed distinct columns, dense as uint8 if lossless."""
    for block in _iter_blocks(batches):
        x = block["features"]
        passthrough = block.batch.drop_columns("features")
        passthrough = (
            passthrough.take(np.arange(len(block)))
            if passthrough.num_columns
            else pa.record_batch({"row": np.arange(len(block))})
        )
        if isinstance(x, SparseRows):
            distinct_columns, inverse_indices = x.columns
            packed_features = (
                x.offsets,
                distinct_columns,
                inverse_indices.astype(np.int32),
                x.values,
                x.width,
            )
        else:
            downcast = np.nan_to_num(x).clip(0, 255).astype(np.uint8)
            packed_features = downcast if (downcast == x).all() else x
        yield pa.record_batch(
            {"block": [serialize((block.trial, passthrough, packed_features))]}
        )


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for trial, passthrough, packed_features in (
        deserialize(payload) for batch in batches for payload in batch["block"]
    ):
        block = Block(passthrough, trial)
        if isinstance(packed_features, tuple):
            offsets, distinct_columns, inverse_indices, values, width = packed_features
            block._columns["features"] = SparseRows.of_columns(
                offsets, distinct_columns, inverse_indices.astype(int), values, width
            )
        else:
            block._columns["features"] = packed_features.astype(float, copy=False)
        yield block


def merge_summaries(left, right):
    """Add two summaries, recursing into dictionaries and tuples."""
    if left is None or right is None:
        return right if left is None else left
    if isinstance(left, dict):
        return left | {
            key: merge_summaries(left.get(key), value) for key, value in right.items()
        }
    if isinstance(left, tuple):
        return tuple(map(merge_summaries, left, right))
    return left + right


def _merge_partials(partials_df: DataFrame, n_groups: int) -> DataFrame:
    repartitioned_df = partials_df.withColumn(
        "group", F.col("part") % n_groups
    ).repartitionById(n_groups, "group")
    return repartitioned_df.sortWithinPartitions("group", "part").mapInArrow(
        _merge_groups, _PARTIALS_SCHEMA
    )


def _serialize_partial(partition_id: int, summary: dict) -> pa.RecordBatch:
    payload = pickle.dumps(summary, pickle.HIGHEST_PROTOCOL)
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "content": pa.array([payload], pa.binary()),
        }
    )


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for group, payload in zip(batch["group"].to_pylist(), batch["content"]):
            totals[group] = merge_summaries(
                totals.get(group), pickle.loads(payload.as_buffer())
            )
    for group, total in totals.items():
        yield _serialize_partial(group, total)
