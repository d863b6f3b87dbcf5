"""Queries on typed batches."""
