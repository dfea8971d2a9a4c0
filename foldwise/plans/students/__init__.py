"""Student questionnaires: feature selection by type and value, and prediction of a five-point rating."""
