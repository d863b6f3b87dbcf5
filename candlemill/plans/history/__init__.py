"""Queries that merge batches into the bar history."""
