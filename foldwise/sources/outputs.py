"""Management of a job's output directory."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldwise import files
from foldwise.runtime import new_scratch_path
from foldwise.sources.csv import write_csv
from foldwise.sources.models import save_model

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """Writes each job output to its own named subdirectory.

    Spark's commit protocol publishes an output's files and `_SUCCESS` marker only after the write completes.
    A rerun overwrites an output only if an ownership marker shows that a job wrote it, so a misconfigured
    output directory cannot destroy unrelated data.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None, purpose: str) -> "Outputs":
        """Create an `Outputs` for `folder`, defaulting to a new scratch path under the shared directory."""
        outputs = cls(spark, folder or new_scratch_path(spark, purpose))
        log.info("%s writes to %s", purpose, outputs.folder)
        return outputs

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def is_complete(self, name: str) -> bool:
        return files.exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def claim(self, name: str) -> str:
        """Reserve an output path with an ownership marker and return the path.

        Raises `FileExistsError` if the path already exists without a marker.
        """
        marker_path = self.path(f"_{name}.foldwise")
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} exists and is not the result of an earlier run"
                )
            files.write_new(self.spark, marker_path, b"")
        return self.path(name)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back so that downstream steps do not recompute it."""
        df.write.mode("overwrite").parquet(self.claim(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, df: DataFrame) -> None:
        """Write a table whose size does not grow with the data, such as scores, as a single Parquet file."""
        df.coalesce(1).write.mode("overwrite").parquet(self.claim(name))

    def export(self, df: DataFrame, missing: str = "") -> str:
        """Write CSV files with headers to `export` for use by other tools, and return the path."""
        write_csv(df, self.claim("export"), missing, mode="overwrite")
        return self.path("export")

    def model(self, model: object, name: str = "model") -> None:
        save_model(self.spark, model, self.claim(name), mode="overwrite")
