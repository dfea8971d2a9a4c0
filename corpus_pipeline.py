"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.mixing import mix_sources
from foldwise.llm.near_duplicates import drop_near_duplicates
from foldwise.llm.packing import list_pieces, pack_sequences
from foldwise.llm.quality import drop_low_quality
from foldwise.llm.queries import read_documents, read_labels, load_word_encoder
from foldwise.llm.repeated_lines import drop_repeated_lines
from foldwise.runtime import new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (e.g. null or empty text) or a threshold validated on the labels."""
    return drop_low_quality(docs, read_labels(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`.

    All rows are preserved, even if their text becomes empty.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate cluster, keeping a single row with the smallest ID.

    Rows with no words or a null ID are not clustered.
    """
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Oversampled rows keep their original `doc_id`.
    """
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment with its IDs.

    All rows are packed, including duplicates and rows with empty text.
    """
    return list_pieces(pack_sequences(docs, load_word_encoder()))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet to a subdirectory of `output_dir` and read back by the next stage.
    These subdirectories must not already exist. `output_dir` defaults to a new path in the shared scratch directory.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    path = f"{sf_dir}/documents.parquet"
    for stage_name, stage_fn in STAGES:
        result_df = stage_fn(spark, read_documents(spark, path), sf_dir)
        path = f"{base_dir}/{stage_name}"
        result_df.write.parquet(path)
    return spark.read.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per stage"
    )
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
        options.data_dir,
        options.output,
    )
