"""Text features and classifiers that predict whether a short post reports a real disaster."""
