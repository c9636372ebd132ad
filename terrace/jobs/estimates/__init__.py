"""Approximate metrics for planning, at a fraction of the cost of exact aggregations."""
