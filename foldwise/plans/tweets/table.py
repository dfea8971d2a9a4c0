"""Table schemas and tokenisation for posts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import terms
from foldwise.operators.splits import assign_contiguous_folds
from foldwise.runtime import deduplicate_by_key
from foldwise.sources.tables import Table

TWEETS = Table(
    "tweets",
    {
        "id": "bigint",
        "keyword": "string",
        "location": "string",
        "text": "string",
        "target": "int",
    },
)
NEW_TWEETS = TWEETS.unlabelled("target")

IS_LABELLED = "target IN (0, 1)"
N_FOLDS = 3

# A post's keyword is treated as an extra token. These markers sort after a-z, so a vocabulary
# lists text terms first, then keywords, then the missing-keyword token.
KEYWORD_MARKER = "|"
NO_KEYWORD = "~"


def labelled(tweets: DataFrame) -> DataFrame:
    """Return the posts with a valid target, deduplicated by id."""
    return deduplicate_by_key(tweets.filter(IS_LABELLED))


def unlabelled(tweets: DataFrame) -> DataFrame:
    """Return the posts with a null or invalid target, deduplicated by id."""
    return tweets.filter(f"({IS_LABELLED}) IS NOT TRUE").dropDuplicates(["id"])


def with_tokens(posts: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `id`, the given SQL expressions and a `tokens` array of the text's stems plus the keyword."""
    keyword = F.expr(f"coalesce(concat('{KEYWORD_MARKER}', keyword), '{NO_KEYWORD}')")
    return posts.select(
        "id",
        *map(F.expr, extra_exprs),
        F.array_append(terms(F.expr("coalesce(text, '')")), keyword).alias("tokens"),
    )


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled posts in `data_dir` as `(id, label, tokens)`."""
    return as_examples(TWEETS.load(spark, data_dir))


def as_examples(tweets: DataFrame) -> DataFrame:
    return with_tokens(labelled(tweets), "target AS label")


def with_folds(examples: DataFrame) -> DataFrame:
    return assign_contiguous_folds(examples, N_FOLDS, stratify=["label"])


def is_term() -> Column:
    """Return a predicate that is true when `token` is a text term rather than a keyword."""
    return F.col("token") < KEYWORD_MARKER


def feature_name() -> Column:
    """Format `token` as a feature name, such as `term=fire`, `keyword=fire` or `no_keyword`."""
    keyword = F.expr(
        f"IF(token = '{NO_KEYWORD}', 'no_keyword', concat('keyword=', substring(token, 2)))"
    )
    return F.when(is_term(), F.expr("concat('term=', token)")).otherwise(keyword)
