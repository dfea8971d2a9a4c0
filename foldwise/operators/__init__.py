"""DataFrame operators: ranks, quantiles, splits, metrics, neighbour joins and block-wise NumPy computation."""
