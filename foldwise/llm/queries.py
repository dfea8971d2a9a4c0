"""Queries that run each corpus operator over a full table in a data directory, with production settings."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.files import total_bytes
from foldwise.llm.code_search import find_nearest_codes, sign_code
from foldwise.llm.encoding import WordEncoder
from foldwise.llm.languages import fit_languages, identify_languages
from foldwise.llm.mixing import sample_mixture
from foldwise.llm.near_duplicates import group_near_duplicates
from foldwise.llm.packing import list_pieces, pack_sequences
from foldwise.llm.quality import evaluate_quality
from foldwise.llm.repeated_lines import clean_lines
from foldwise.llm.token_counts import UnigramModel, count_tokens
from foldwise.llm.toxicity import fit_toxicity, score_toxicity
from foldwise.llm.url_filters import (
    ALLOW,
    BLOCK,
    PrefixRule,
    classify_urls,
    mine_rules,
    url_path,
)
from foldwise.runtime import default_parallelism

LISTED_URLS = (
    PrefixRule(ALLOW, "com"),
    PrefixRule(BLOCK, "example.com", "/en/"),
    PrefixRule(ALLOW, "www.example.com", "/en/"),
    PrefixRule(BLOCK, "net", "/es/"),
    PrefixRule(BLOCK, "net", "/fr/"),
)
_MIN_SPLIT_BYTES = 4 * 2**20


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference implementation of the named query."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a documents table, repartitioning by id if it is too small to give every core an input split."""
    docs = spark.read.parquet(path)
    is_small = total_bytes(spark, path) < default_parallelism(spark) * _MIN_SPLIT_BYTES
    return docs.repartition(default_parallelism(spark), "doc_id") if is_small else docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def load_word_encoder(tokenizer_dir: str | None = None) -> WordEncoder:
    return WordEncoder(_tokenizer_file(tokenizer_dir, "word_bpe_49k.json"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by Hamming distance between sign codes."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, codes.filter("id % 100 = 0"), k=10)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return group_near_duplicates(_load_documents(spark, data_dir))


def line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents; return each document's removed count and cleaned-text SHA-256."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return (
        clean_lines(_load_documents(spark, data_dir))
        .withColumn("kept_sha256", digest)
        .drop("text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained without the labels of the 20% holdout."""
    docs = _load_documents(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_labels(spark, data_dir).filter(~_is_held_out()))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "window_start"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its document count."""
    docs = _load_documents(spark, data_dir).select(
        "doc_id", "text", "lang", "source", "n_chars"
    )
    return sample_mixture(docs).select(
        "row.*", "target_weight", "rate", "copy", "shuffle_key"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and quality filter result, using cutoffs calibrated per language."""
    return evaluate_quality(
        _load_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the listed URL prefixes, falling back to rules mined from the labelled pages.

    Pages are joined to labels on the document id in their URL path. A page is labelled as blocked if that document
    is toxic or of low quality.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    doc_id = F.regexp_extract(url_path(F.col("url")), r"/([0-9]+)", 1).try_cast(
        "bigint"
    )
    should_block = F.expr("quality = 0 OR toxic = 1")
    verdict = F.when(should_block, BLOCK).when(~should_block, ALLOW).alias("verdict")
    labelled = pages.withColumn("doc_id", doc_id).join(
        read_labels(spark, data_dir).select("doc_id", verdict), "doc_id"
    )
    return classify_urls(pages, mine_rules(labelled), LISTED_URLS)


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under a public 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(
        _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    )
    return count_tokens(_load_documents(spark, data_dir), model)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into cost-balanced 4,096-token sequences and return the position of each piece."""
    return list_pieces(
        pack_sequences(
            _load_documents(spark, data_dir), load_word_encoder(tokenizer_dir)
        )
    ).drop("ids")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language under context trees that never saw the held-out fifth."""
    docs = _load_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_languages(docs.filter(~_is_held_out())))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "bits"
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, f"{data_dir}/documents.parquet")


def _is_held_out() -> Column:
    """Return a predicate for a deterministic 20% holdout. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
