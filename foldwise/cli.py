"""Command-line interface: `python -m foldwise <job> --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from foldwise.plans.digits import jobs as digits
from foldwise.plans.faces import anomalies, clustering
from foldwise.plans.faces.table import SIDE
from foldwise.plans.flowers import boundary
from foldwise.plans.houses import jobs as houses
from foldwise.plans.houses import streams as house_streams
from foldwise.plans.houses import winners as house_winners
from foldwise.plans.passengers import preparation, survival
from foldwise.plans.points import classifiers
from foldwise.plans.students import jobs as students
from foldwise.plans.tweets import jobs as tweets
from foldwise.plans.tweets import pairs
from foldwise.plans.tweets import streams as tweet_streams
from foldwise.plans.tweets import winners as tweet_winners

JOBS = {
    "house-prices": houses.predict_prices,
    "house-train": houses.train_model,
    "house-tune": house_winners.train_winners,
    "house-score": houses.score_houses,
    "house-monitor": house_streams.track_monthly_error,
    "tweet-classify": tweets.classify_posts,
    "tweet-pairs": pairs.classify_by_pairs,
    "tweet-tune": tweet_winners.train_winners,
    "tweet-label": tweet_winners.label_posts,
    "tweet-train": tweet_streams.train_model,
    "tweet-score": tweet_streams.score_post_stream,
    "tweet-follow": tweet_streams.classify_post_stream,
    "tweet-count": tweet_streams.count_stream_terms,
    "passenger-ingest": preparation.ingest,
    "passenger-survival": survival.predict_survival,
    "student-ratings": students.predict_ratings,
    "digit-split": digits.split_images,
    "digit-vote": digits.vote,
    "digit-stack": digits.stack,
    "digit-reduce": digits.compare_reduction,
    "face-clusters": clustering.cluster_faces,
    "face-recognition": clustering.compare_inputs,
    "face-anomalies": anomalies.score_anomalies,
    "flower-boundary": boundary.compute_decision_boundary,
    "point-trees": classifiers.evaluate_tree_ensemble,
}

# Each job parameter after the Spark session maps to the CLI option of the same name.
OPTIONS = {
    "source": {
        "required": True,
        "help": "the input, as Parquet or, if it has no arrays, as headed CSV",
    },
    "labelled": {
        "required": True,
        "help": "the rows to learn from, as Parquet or headed CSV",
    },
    "new": {"required": True, "help": "the rows to score, as Parquet or headed CSV"},
    "arriving": {"required": True, "help": "the folder in which Parquet files arrive"},
    "model": {
        "required": True,
        "help": "the `model` folder that a search or a training job wrote",
    },
    "output": {
        "required": True,
        "help": "the folder to write to; a rerun replaces this job's results in it",
    },
    "store": {"help": "the folder of the typed image copy, to share it between jobs"},
    "side": {
        "type": int,
        "default": SIDE,
        "help": "how many pixels wide and high a portrait is",
    },
    "keep_running": {
        "action": "store_true",
        "help": "wait for more files instead of stopping once caught up",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldwise", description="Machine-learning jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters)[1:]:
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}", **OPTIONS[parameter]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Master, memory and the shared directory come from `spark-submit` or Spark's defaults."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    spark = SparkSession.builder.appName("foldwise").getOrCreate()
    logger = logging.getLogger("foldwise")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    try:
        options.pop("job")(spark, **options)
    finally:
        logger.setLevel(previous_level)
