"""Text preprocessing and sparse feature extraction for raw posts."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.features.columns import ColumnEncoder, NumericFeature
from foldwise.features.stages import Derive
from foldwise.features.vocabulary import Vocabulary
from foldwise.functions.text import stems, terms, words
from foldwise.plans.tweets import table
from foldwise.plans.tweets.table import NEW_TWEETS, TWEETS
from foldwise.runtime import cached, ensure_parallelism, deduplicate_by_key
from foldwise.sources.outputs import Outputs


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all posts to CSV with a header and read them back.

    Empty strings and `NA` become null. All other values are preserved.
    """
    export_path = Outputs.at(spark, output, "tweet-csv").export(
        ensure_parallelism(TWEETS.load(spark, data_dir))
    )
    return TWEETS.read(spark, export_path)


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each post to lowercase words, masking tags, URLs, addresses, numbers and dollar signs."""
    posts = deduplicate_by_key(TWEETS.load(spark, data_dir)).select(
        "id", words("text").alias("words")
    )
    return posts.selectExpr(
        "id", "array_join(words, ' ') AS clean_text", "size(words) AS n_tokens"
    )


def stemming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each post and stem its words."""
    posts = deduplicate_by_key(TWEETS.load(spark, data_dir)).select(
        "id", stems(words("text")).alias("stems")
    )
    return posts.selectExpr(
        "id", "array_join(stems, ' ') AS stemmed_text", "size(stems) AS n_tokens"
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary of the labelled posts, indexed alphabetically, with document and term frequencies."""
    posts = table.labelled(TWEETS.load(spark, data_dir)).select(
        terms("text").alias("tokens")
    )
    vocab_df = Vocabulary().fit(posts).table
    return vocab_df.selectExpr(
        "token AS term",
        "token_index AS term_index",
        "n_rows AS n_tweets",
        "n_occurrences",
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-zero term counts and keyword indicators for new posts, using the labelled posts' vocabulary."""
    vocab_model = Vocabulary().fit(table.load_examples(spark, data_dir))
    counts = vocab_model.counts(
        table.with_tokens(deduplicate_by_key(NEW_TWEETS.load(spark, data_dir)))
    )
    features_df = counts.withColumn("feature", table.feature_name())
    return features_df.selectExpr(
        "id", "feature", "token_index AS feature_index", "int(count) AS value"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled posts to three cross-validation folds, contiguous by id within each class."""
    with cached(
        TWEETS.load(spark, data_dir)
        .filter(table.IS_LABELLED)
        .selectExpr("id", "target AS label")
        .distinct()
    ) as labels_df:
        return table.with_folds(labels_df).withColumnRenamed("label", "target")


def custom_transform_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute style features for each post with a pipeline of custom stages and the built-in encoder.

    `n_words` uses one column, `names_keyword` uses several columns and `relative_length` uses a fitted mean.
    The encoder then imputes and standardises all three.
    """
    posts = deduplicate_by_key(
        TWEETS.load(spark, data_dir).select("id", "keyword", "text")
    )
    custom_stages = [
        Derive("n_words", lambda: F.regexp_count("text", F.lit(r"(?U)\S+"))),
        Derive(
            "names_keyword",
            lambda: F.expr(
                "int(contains(lower(text), lower(replace(keyword, '%20', ' '))))"
            ),
        ),
        Derive(
            "relative_length",
            lambda usual: F.try_divide(F.length("text"), F.lit(usual)),
            learn={"usual": F.avg(F.length("text"))},
        ),
    ]
    feature_cols = [stage.output for stage in custom_stages]
    with cached(posts):
        model = Pipeline(
            stages=[
                *custom_stages,
                ColumnEncoder([NumericFeature(name) for name in feature_cols]),
            ]
        ).fit(posts)
    scaled_exprs = [
        f"features[{i}] AS scaled_{name}" for i, name in enumerate(feature_cols)
    ]
    return model.transform(posts).selectExpr("id", *feature_cols, *scaled_exprs)
