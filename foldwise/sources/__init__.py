"""Reading inputs and writing tables, reports, exports and fitted models."""
