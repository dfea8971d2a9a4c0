"""2D embeddings of high-dimensional vectors. Each takes `(id, label, features)` and returns `(id, label, x, y)`."""
