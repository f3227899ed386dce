"""Joins, aggregations, the feature table, reports and the model."""
