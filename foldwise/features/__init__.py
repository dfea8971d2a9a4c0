"""Fitted feature transforms. Each is a `pyspark.ml` stage and can be used in a `Pipeline`."""
