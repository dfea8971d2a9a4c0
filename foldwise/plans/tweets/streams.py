"""Streaming jobs that score posts and count terms. A rerun with the same output resumes from its checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldwise.features.vocabulary import token_frequencies
from foldwise.functions.text import terms
from foldwise.plans.tweets import table
from foldwise.plans.tweets.jobs import TextClassifier
from foldwise.plans.tweets.logistic import TokenWeights
from foldwise.plans.tweets.table import NEW_TWEETS, TWEETS
from foldwise.plans.tweets.winners import LABELS, load_labeller
from foldwise.runtime import cached
from foldwise.sources.outputs import Outputs
from foldwise.streaming.upserts import (
    UpsertTable,
    await_all,
    read_stream,
    rocksdb_state_store,
)


def train_model(spark: SparkSession, labelled: str, output: str) -> None:
    """Fit the logistic classifier on all labelled posts and save it under `model`."""
    TokenWeights.fit(table.as_examples(TWEETS.read(spark, labelled))).save(
        f"{output}/model"
    )


def score_post_stream(
    spark: SparkSession,
    model: str,
    arriving: str,
    output: str,
    keep_running: bool = False,
) -> DataFrame:
    """Score a Parquet file stream of posts with a saved model and upsert one prediction per post.

    The query is stateless: a redelivered post gets the same prediction, so the upsert is idempotent.
    """
    classifier = TokenWeights.load(spark, model)
    sink = UpsertTable(
        spark,
        f"{output}/predictions",
        "id bigint, probability double, prediction int",
        ["id"],
    )
    return _upsert_stream_predictions(sink, arriving, classifier.score, keep_running)


def classify_post_stream(
    spark: SparkSession,
    model: str,
    arriving: str,
    output: str,
    keep_running: bool = False,
) -> DataFrame:
    """Classify a Parquet file stream of posts and upsert one label per post.

    Accepts the best model saved by any text search or job. Each post's score, threshold and prediction match
    those of a batch export from the same model.
    """
    sink = UpsertTable(spark, f"{output}/predictions", LABELS, ["id"])
    return _upsert_stream_predictions(
        sink, arriving, load_labeller(spark, model), keep_running
    )


def count_stream_terms(
    spark: SparkSession, arriving: str, output: str, keep_running: bool = False
) -> DataFrame:
    """Incrementally update the term frequencies of labelled posts from a Parquet file stream.

    A post can be redelivered at any time, so the deduplication state retains every id and is stored on disk.
    """
    posts = (
        read_stream(spark, arriving, TWEETS.schema)
        .filter(table.IS_LABELLED)
        .select("id", "text")
    )
    frequencies = token_frequencies(
        posts.dropDuplicates(["id"]).select(terms("text").alias("terms")), "terms"
    )
    sink = UpsertTable(
        spark,
        f"{output}/vocabulary",
        "term string, n_tweets bigint, n_occurrences bigint",
        ["term"],
    )
    with rocksdb_state_store(spark):
        query = sink.follow(
            frequencies.toDF("term", "n_tweets", "n_occurrences"), keep_running
        )
    await_all([query])
    return sink.read()


def stream_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `train_model` on the labelled posts in `data_dir`, then `score_post_stream` on the new posts.

    A resumed run reuses the saved model so that all posts are scored consistently.
    """
    outputs = Outputs.at(spark, output, "tweet-scoring")
    if not outputs.is_complete("model/intercept"):
        train_model(spark, TWEETS.path(data_dir), outputs.folder)
    return score_post_stream(
        spark, outputs.path("model"), NEW_TWEETS.path(data_dir), outputs.folder
    )


def stream_tuned_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the kernel classifier with its tuned threshold, then run `classify_post_stream` on the new posts.

    A resumed run reuses the saved model.
    """
    outputs = Outputs.at(spark, output, "tweet-labels")
    if not outputs.is_complete("model"):
        with cached(table.load_examples(spark, data_dir)) as examples:
            TextClassifier.fit(examples).save(outputs)
    return classify_post_stream(
        spark, outputs.path("model"), NEW_TWEETS.path(data_dir), outputs.folder
    )


def stream_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `count_stream_terms` on the posts in `data_dir`."""
    return count_stream_terms(
        spark,
        TWEETS.path(data_dir),
        Outputs.at(spark, output, "tweet-vocabulary").folder,
    )


def _upsert_stream_predictions(
    sink: UpsertTable,
    arriving: str,
    score_fn: Callable[[DataFrame], DataFrame],
    keep_running: bool,
) -> DataFrame:
    posts = read_stream(sink.spark, arriving, NEW_TWEETS.schema).select(
        "id", "keyword", "text"
    )
    await_all(
        [
            sink.follow(
                posts,
                keep_running,
                lambda batch_df: score_fn(batch_df.dropDuplicates(["id"])),
            )
        ]
    )
    return sink.read()
