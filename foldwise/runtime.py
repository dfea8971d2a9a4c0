"""Session-level helpers for shared storage, caching, size-checked collects and broadcasts, and concurrency."""

import gc
import io
import math
import pickle
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise import files

MAX_MODEL_BYTES = 512 * 2**20
# Maximum combined parameter size of the models batched into one pass over the data.
BATCH_BYTES = 64 * 2**20
BATCH_VALUES = 2**22
# Up to this row count, job scheduling overhead dominates a search, so several can run concurrently.
FEW_ROWS = 2**16
_BATCH_ROWS = (
    "spark.sql.parquet.columnarReaderBatchSize",
    "spark.sql.execution.arrow.maxRecordsPerBatch",
)

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


class SizeLimitError(ValueError):
    """Raised when data that must fit on one machine, such as a model or a class list, exceeds its size limit."""


class EmptyDatasetError(ValueError):
    """Raised when there are no valid rows to fit a model on."""

    def __init__(self):
        super().__init__("there are no valid rows to learn from")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="foldwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/foldwise/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint the DataFrame as a Parquet table, for algorithms with many iterations.

    A regular checkpoint retains its plan's size estimate. Joins multiply estimates, so the number of digits
    doubles each iteration until query planning stalls. Reading from Parquet resets the estimate to the actual size.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Run Python and JVM garbage collection, since Spark only removes unreferenced shuffle files after a GC."""
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a `with` block, unless it is already cached.

    Lost partitions are recomputed from their lineage.
    """
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def truncate_plan(rows: DataFrame) -> DataFrame:
    """Replace the query plan with a single RDD scan, preserving lineage. Intended for a few large rows.

    The driver retains the full plans of its last 1,000 queries, and every training pass runs a query.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


@contextmanager
def limit_batch_size(spark: SparkSession, width: int) -> Iterator[None]:
    """Temporarily cap Parquet and Arrow batches at `BATCH_VALUES` values.

    Spark sizes batches by row count, so the cap is converted using `width`, the number of values per row.
    """
    max_rows = max(BATCH_VALUES // width, 1)
    original_conf = {name: spark.conf.get(name) for name in _BATCH_ROWS}
    keys_to_override = [
        name for name, value in original_conf.items() if not 0 < int(value) <= max_rows
    ]
    try:
        for name in keys_to_override:
            spark.conf.set(name, max_rows)
        yield
    finally:
        for name in keys_to_override:
            spark.conf.set(name, original_conf[name])


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def partition_count(rows: DataFrame) -> int:
    """Return the number of partitions of a scan or a cached DataFrame."""
    return rows.rdd.getNumPartitions()


def ensure_parallelism(rows: DataFrame, key: str = "id") -> DataFrame:
    """Deterministically repartition a scan that has too few partitions to use all cores. Other scans are unchanged."""
    num_partitions = default_parallelism(rows.sparkSession)
    if partition_count(rows) >= num_partitions:
        return rows
    return rows.repartition(num_partitions, key).sortWithinPartitions(key)


def repartition_by_row_count(
    rows: DataFrame, rows_per_task: int, key: str = "id"
) -> DataFrame:
    """Deterministically repartition a scan if its partitions average more than `rows_per_task` rows.

    Spark splits files by on-disk size, which underestimates rows that are much larger once read or encoded.
    """
    num_partitions = math.ceil(rows.count() / rows_per_task)
    if num_partitions <= 1 or partition_count(rows) >= num_partitions:
        return rows
    return rows.repartition(num_partitions, key).sortWithinPartitions(key)


def deduplicate_by_key(rows: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate a scan by key and distribute it across all cores in a deterministic order.

    Rows with the same key are assumed to be identical. Duplicates are dropped map-side before the shuffle,
    so a heavily repeated row does not cause skew.
    """
    deduplicated_df = rows.dropDuplicates([key])
    num_partitions = default_parallelism(rows.sparkSession)
    if partition_count(rows) < num_partitions:
        deduplicated_df = deduplicated_df.repartition(num_partitions, key)
    return deduplicated_df.sortWithinPartitions(key)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising `SizeLimitError` if there are more than `limit`. Fetches at most `limit + 1` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise SizeLimitError(f"more than {limit:,} {description}")
    return collected


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of driver-side rows, such as grid search scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def estimate_model_bytes(model: object) -> int:
    """Estimate the model's serialised size in bytes without copying its arrays."""
    buffers = []
    return len(pickle.dumps(model, protocol=5, buffer_callback=buffers.append)) + sum(
        b.raw().nbytes for b in buffers
    )


def check_model_bytes(size: int, description: str) -> None:
    if size > MAX_MODEL_BYTES:
        raise SizeLimitError(f"{size:,} bytes of {description}")


def batch_by_size(entries: Mapping) -> list[dict]:
    """Split the entries, in order, into batches of at most `BATCH_BYTES`. An oversized entry gets its own batch."""
    batches, remaining_bytes = [], 0
    for key, value in entries.items():
        size = estimate_model_bytes(value)
        if size > remaining_bytes:
            batches = [*batches, {}]
            remaining_bytes = BATCH_BYTES
        batches[-1][key] = value
        remaining_bytes -= size
    return batches


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast model parameters after checking their size."""
    ship_package(spark)
    check_model_bytes(estimate_model_bytes(model), "model parameters")
    return spark.sparkContext.broadcast(model)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per Spark context."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive was already distributed with --py-files.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = f"{new_scratch_path(spark, 'code')}/foldwise-code.zip"
            sc.addPyFile(files.write_new(spark, path, buffer.getvalue()))
        _shipped_contexts.add(sc)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]], at_once: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_searches(rows: DataFrame, searches: Iterable[Callable[[], object]]) -> list:
    """Run independent searches, concurrently on a small dataset and sequentially otherwise, and return the results.

    On a large dataset one search already saturates all cores, so concurrency would only add memory and disk usage.
    """
    if rows.count() <= FEW_ROWS:
        return run_concurrently(rows.sparkSession, searches)
    results = []
    for search in searches:
        results.append(search())
        trigger_shuffle_cleanup(rows.sparkSession)
    return results
