"""Predefined jobs and queries, with one package per dataset.

A query takes `(spark, data_dir)`, reads `<data_dir>/<table>.parquet` and returns a DataFrame. A job's
`run` function takes input and output paths instead. The `sql` directories contain DuckDB reference
implementations of the exact queries; the tests compare the two results.
"""
