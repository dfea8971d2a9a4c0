"""Machine-learning workflows on Spark: prepare tables, split, tune, evaluate, cluster and export."""

__version__ = "0.1.0"
