"""Queries on the metrics table."""
