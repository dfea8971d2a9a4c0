"""Passenger records: raw field parsing and logistic regression of survival on interaction features."""
