"""Handwritten digits: ingestion into a typed table, ensembles, PCA and 2D embeddings."""
