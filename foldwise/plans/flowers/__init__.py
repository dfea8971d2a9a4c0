"""Flower measurements: feature scaling, a linear decision boundary and a Gaussian mixture model."""
