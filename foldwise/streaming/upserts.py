"""Streaming upserts into a keyed Parquet table."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldwise import files
from foldwise.runtime import create_small_df
from foldwise.sources.outputs import Outputs

# Cap the files per micro-batch so that little work is lost if a query stops while processing a backlog.
FILES_PER_BATCH = 5000
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this `with` block, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


def read_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory as a stream with the given schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob pattern.
        parent_dir, sep, filename = files.glob_escape(path).rpartition("/")
        path = f"{parent_dir}{sep}{{{filename}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each micro-batch writes its changed rows, and reads return the latest row per key.

    A batch's write cost depends on its changes rather than the table size. A replayed batch overwrites its
    previous attempt and uncommitted batches are ignored, which gives exactly-once semantics.
    The full table is snapshotted periodically, after which older batches are no longer read.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    batches_per_snapshot: int = 100

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        Outputs(self.spark, f"{self.folder}/changes").table(
            str(batch_id), changes_df.withColumn("_batch", _batch_id_literal(batch_id))
        )
        if (
            batch_id
            and batch_id % self.batches_per_snapshot == 0
            and batch_id not in self._stored("snapshots")
        ):
            snapshot_df = self.read().withColumn("_batch", _batch_id_literal(batch_id))
            Outputs(self.spark, f"{self.folder}/snapshots").table(
                str(batch_id), snapshot_df
            )

    def read(self) -> DataFrame:
        snapshots = self._stored("snapshots")
        latest_snapshot_id = max(snapshots, default=-1)
        paths = [
            path
            for batch_id, path in self._stored("changes").items()
            if batch_id > latest_snapshot_id
        ]
        paths += [snapshots[latest_snapshot_id]] if snapshots else []
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        versions_df = self.spark.read.schema(f"{self.schema}, _batch bigint").parquet(
            *paths
        )
        columns = versions_df.columns[:-1]
        latest_values = [
            F.max_by(name, "_batch").alias(name)
            for name in columns
            if name not in self.keys
        ]
        return versions_df.groupBy(*self.keys).agg(*latest_values).select(*columns)

    def _stored(self, subdir: str) -> dict[int, str]:
        """Return the committed change or snapshot directories, keyed by batch id."""
        return {
            int(path.rpartition("/")[2]): path
            for path in files.find_completed(self.spark, self.folder, f"{subdir}/*")
        }

    def follow(
        self,
        stream: DataFrame,
        keep_running: bool = False,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start a query that upserts the stream's updates, resuming from this table's checkpoint.

        The query stops after processing all available data unless `keep_running` is set. The optional `transform`
        runs on each micro-batch before the upsert and can use operations unsupported on streaming DataFrames.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.upsert(transform(batch_df) if transform else batch_df, batch_id)

        return (
            _create_stream_writer(stream, self.folder, keep_running)
            .outputMode("update")
            .foreachBatch(upsert_batch)
            .start()
        )


def append_stream(
    stream: DataFrame, output_dir: str, keep_running: bool = False
) -> StreamingQuery:
    """Append the stream to the `rows` Parquet table under `output_dir` with exactly-once semantics."""
    return _create_stream_writer(stream, output_dir, keep_running).start(
        f"{output_dir}/rows", format="parquet"
    )


def _batch_id_literal(batch_id: int) -> Column:
    return F.lit(batch_id).cast("bigint")


def _create_stream_writer(
    stream: DataFrame, output_dir: str, keep_running: bool
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/progress")
    return writer if keep_running else writer.trigger(availableNow=True)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
