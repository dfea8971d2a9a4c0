"""House sales: price regression on a wide table of numeric and categorical columns."""
