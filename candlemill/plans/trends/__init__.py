"""Queries on prices and trends."""
